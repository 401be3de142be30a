"""Cluster stocks by their intraday volume profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.cleaning import trade_hour
from tickloom.operators.copies import deduplicate_trades
from tickloom.scratch import materialize

_PROFILES_PER_TASK = 100_000


def build_volume_profiles(ticks: DataFrame, min_trades: int) -> DataFrame:
    """Build each active symbol's ``Profile``: its fraction of volume in each of 24 UTC hours."""
    hourly_volumes = F.array(
        *(F.expr(f"sum(if(HourOfDay = {hour}, Volume, 0))") for hour in range(24))
    )
    return (
        deduplicate_trades(ticks, "Symbol", trade_hour(), "Quantity")
        .groupBy("Symbol", "HourOfDay")
        .agg(F.count("*").alias("Trades"), F.sum("Quantity").alias("Volume"))
        .groupBy("Symbol")
        .agg(
            F.sum("Trades").alias("TradeCount"),
            F.transform(hourly_volumes, lambda volume: volume / F.sum("Volume")).alias(
                "Profile"
            ),
        )
        .where(F.col("TradeCount") >= min_trades)
    )


def cluster_profiles(
    ticks: DataFrame, num_clusters: int = 6, min_trades: int = 20, seed: int = 0
) -> DataFrame:
    """Assign each symbol a k-means ``ClusterId`` and its ``SquaredDistance`` to the centroid.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are too few distinct
    profiles.
    """
    profiles = materialize(build_volume_profiles(ticks, min_trades))
    num_symbols, num_distinct_profiles = profiles.agg(
        F.count("*"), F.count_distinct("Profile")
    ).first()
    num_clusters = min(num_clusters, num_distinct_profiles)
    if num_clusters < 2:
        assignments = profiles.withColumn("ClusterId", F.lit(0))
    else:
        # K-means initialization depends on partitioning and row order, so derive both from the
        # symbols alone to keep results reproducible.
        features_df = (
            profiles.repartition(num_symbols // _PROFILES_PER_TASK + 1, "Symbol")
            .sortWithinPartitions("Symbol")
            .withColumn("features", array_to_vector(F.col("Profile")))
        )
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=100, predictionCol="ClusterId"
        ).fit(features_df)
        assignments = model.transform(features_df).drop("features")
        non_empty_ids = {
            cluster_id
            for cluster_id, size in enumerate(model.summary.clusterSizes)
            if size
        }
        for empty_cluster_id in sorted(set(range(num_clusters)) - non_empty_ids):
            assignments = _reseed_empty_cluster(assignments, empty_cluster_id)
    return _with_centroid_distance(assignments).select(
        "Symbol", "TradeCount", "ClusterId", "SquaredDistance"
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    centroid = F.array(*(F.expr(f"avg(Profile[{hour}])") for hour in range(24)))
    squared_diffs = F.zip_with(
        "Profile", "Mean", lambda value, mean: (value - mean) ** 2
    )
    squared_distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    centroids = assignments.groupBy("ClusterId").agg(centroid.alias("Mean"))
    return assignments.join(centroids, "ClusterId").withColumn(
        "SquaredDistance", squared_distance
    )


def _reseed_empty_cluster(assignments: DataFrame, empty_cluster_id: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to a cluster that k-means left empty."""
    farthest_row = (
        _with_centroid_distance(assignments)
        .orderBy(F.desc("SquaredDistance"), "Symbol")
        .first()
    )
    new_cluster_id = F.when(
        F.col("Profile") == F.lit(farthest_row["Profile"]), empty_cluster_id
    )
    return assignments.withColumn(
        "ClusterId", new_cluster_id.otherwise(F.col("ClusterId"))
    )
