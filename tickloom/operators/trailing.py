"""Sliding time window aggregates whose cost does not grow with the number of rows per window.

Spark recomputes a sliding frame for every row, which is quadratic on a heavily traded symbol.
Instead, time is split into blocks of the window duration. Each window is then a prefix of the
current block plus a suffix of the previous block: two running aggregates, one in each direction
(van Herk 1992; Gil and Werman 1993). Nothing is subtracted, so min, max and sum stay accurate.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.operators.ordered import OrderedGroups, RunningAggregate


def with_trailing_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id: Sequence[str],
    duration: int,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Add per-group ``aggregates`` over the trailing window ``(time_col - duration, time_col]``.

    Rows with the same ``row_id`` values are duplicates; they are counted and returned once.
    """
    is_replica = F.col("_guest")
    # Assign each row to its own block, and replicate it to the next if it contributes to an aggregate.
    has_value = reduce(or_, (agg.value.isNotNull() for agg in aggregates.values()))
    replica_flags = F.when(has_value, F.lit([False, True])).otherwise(F.lit([False]))
    exploded_df = df.withColumn("_guest", F.explode(replica_flags)).withColumns(
        {
            "_block": floor_div(time_col, duration) + is_replica.cast("long"),
            "_remaining": duration - F.pmod(time_col, F.lit(duration)),
        }
    )
    suffix_aggregates = {
        f"_tail{name}": agg._replace(value=F.when(is_replica, agg.value))
        for name, agg in aggregates.items()
    }
    # A replica sorts after the rows it ties with: it is exactly one duration older, so outside their window.
    aggregated_groups = (
        OrderedGroups.of(
            exploded_df, [*keys, "_block"], ["_remaining", "_guest"], row_id
        )
        .running(suffix_aggregates)
        .where(~is_replica)
        .running(aggregates, backwards=True)
    )
    combined_cols = [
        agg.combine(F.col(name), F.col(f"_tail{name}")).alias(name)
        for name, agg in aggregates.items()
    ]
    return aggregated_groups.rows.select(*df.columns, *combined_cols)
