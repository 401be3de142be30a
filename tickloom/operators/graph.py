"""Root resolution and connected components in O(log n) iterations for a graph of size n."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickloom.scratch import Store, materialize, workspace


def resolve_roots(links: DataFrame, store: Store = materialize) -> DataFrame:
    """Resolve the ``Target`` of every ``Node`` in ``links`` to its root by pointer jumping.

    Each node must have at most one target, and the graph must be acyclic. Each iteration replaces
    a target with that target's own target, doubling the distance covered.
    """
    while True:
        next_hops = links.select(
            F.col("Node").alias("Target"), F.col("Target").alias("Onward")
        )
        observation = Observation()
        links = store(
            links.join(next_hops, "Target", "left")
            .observe(observation, F.count("Onward").alias("Moved"))
            .select("Node", F.coalesce("Onward", "Target").alias("Target"))
        )
        if not observation.get["Moved"]:
            return links


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``Node`` with its ``Component``, the smallest node reachable through ``edges``.

    Edges are undirected, with endpoints ``NodeA`` and ``NodeB``. Each iteration links every node to
    its smallest neighbour, if smaller than itself, and contracts the resulting trees to their
    roots. Only min aggregations and joins are used, so no task has to hold the adjacency list of a
    high-degree node.
    """
    labels = nodes.select("Node", F.col("Node").alias("Component"))
    with workspace(nodes.sparkSession) as store:
        while True:
            edges = store(
                edges.where(F.col("NodeA") != F.col("NodeB"))
                .select(
                    F.least("NodeA", "NodeB").alias("NodeA"),
                    F.greatest("NodeA", "NodeB").alias("NodeB"),
                )
                .distinct()
            )
            if edges.isEmpty():
                return materialize(labels)
            parents = edges.groupBy(F.col("NodeB").alias("Node")).agg(
                F.min("NodeA").alias("Target")
            )
            # Materialize first: Spark only splits skewed join partitions if neither side is an aggregate.
            roots = resolve_roots(store(parents), store)
            labels = _relabel(labels, "Component", roots)
            edges = _relabel(_relabel(edges, "NodeA", roots), "NodeB", roots)


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    lookup = roots.select(F.col("Node").alias(column), "Target")
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("Target", column)).select(*df.columns)
