"""Detect groups that are too large for one task and range-partition them into slices.

Slice boundaries are sampled from the data instead of set at fixed time intervals, so it makes no
difference whether a group's rows are concentrated in one day, one minute or one nanosecond. The
data collected and broadcast here is bounded regardless of the input row count.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE_GROUP_ROWS_SETTING = "spark.tickloom.wholeGroupRows"
DEFAULT_WHOLE_GROUP_ROWS = 200_000
TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Expected number of rows that a group at the size threshold contributes to each sample.
_SIZE_SAMPLE_ROWS = 100
_BOUNDARY_SAMPLE_ROWS = 16

# A cluster that is still scaling up may report very few cores.
_MIN_CORES = 8

# Groups above this multiple of wholeGroupRows (5 million rows by default) are sliced at any core count.
_CEILING_FACTOR = 25

# Caps on data collected to the driver. Up to 250 billion rows, every group over the ceiling is sliced.
_MAX_GROUPS = 50_000
_MAX_BOUNDARIES = 400_000


def get_whole_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not sliced, regardless of table size."""
    return int(spark.conf.get(WHOLE_GROUP_ROWS_SETTING, str(DEFAULT_WHOLE_GROUP_ROWS)))


def estimate_sort_tasks(spark: SparkSession, row_count: float) -> int | None:
    """Return the task count for sorting ``row_count`` rows, or None if Spark already uses enough."""
    num_tasks = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_tasks
        if num_tasks > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


@dataclass(frozen=True)
class OversizedGroups:
    """The ``groups`` of ``source`` with over ``limit`` rows each; ``rows`` is their estimated total."""

    source: DataFrame
    groups: DataFrame
    limit: float
    rows: float

    def has_piles(self, columns: Sequence[str]) -> bool:
        """Return whether the sample has duplicates on ``columns``, which indicates heavy duplication."""
        return self._most_sampled(columns) > 1

    def with_slice(self, df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
        """Add the slice ID as ``_slice`` and flag the rows of these groups as ``_oversized``.

        Rows between two boundaries get an even ID. Rows exactly on a boundary get the odd ID in
        between, so a heavily repeated sort key, which is almost certainly sampled, gets its own slice.
        """
        keys = self.groups.columns
        sort_key = F.struct(*order)
        sample_df = df.sparkSession.createDataFrame(self._sample, self.source.schema)
        boundaries_df = sample_df.groupBy(*keys).agg(
            F.sort_array(F.collect_set(sort_key)).alias("_cuts")
        )
        joined_df = df.join(F.broadcast(boundaries_df), keys, "left").withColumn(
            "_position", sort_key
        )

        boundary_index = F.col("_passed")
        is_on_boundary = F.get("_cuts", boundary_index).eqNullSafe(F.col("_position"))
        # A single-element explode acts as an optimizer barrier. Otherwise joins and filters would
        # be traced back through the binary search, tripling the expression size at each step.
        slice_id = F.explode(F.array(2 * boundary_index + is_on_boundary.cast("int")))
        return with_boundary_index(joined_df, self._most_sampled(keys)).select(
            *df.columns,
            slice_id.alias("_slice"),
            F.col("_cuts").isNotNull().alias("_oversized"),
        )

    def _most_sampled(self, columns: Sequence[str]) -> int:
        """Return the largest group size in the sample when grouped by ``columns``."""
        counts = self._sample.group_by(list(columns)).aggregate([([], "count_all")])
        return pc.max(counts["count_all"]).as_py() or 0

    @cached_property
    def _sample(self) -> pa.Table:
        """The boundary rows, collected so they are identical across plan branches and retries."""
        fraction = min(
            1.0, _BOUNDARY_SAMPLE_ROWS / self.limit, _MAX_BOUNDARIES / self.rows
        )
        sample_df = self.source.sample(fraction, seed=1)
        oversized_df = sample_df.join(
            F.broadcast(self.groups), self.groups.columns, "left_semi"
        )
        return oversized_df.select(*self.source.columns).toArrow()


def find_oversized_groups(df: DataFrame, keys: Sequence[str]) -> OversizedGroups | None:
    """Sample ``df`` for groups that exceed half the average rows per core, or the size ceiling."""
    return estimate_group_sizes(df, keys)[1]


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, OversizedGroups | None]:
    """Estimate the row count of ``df`` (0 if small) and find its oversized groups from one sample."""
    spark = df.sparkSession
    min_threshold = get_whole_group_rows(spark)
    target_partitions = 2 * max(spark.sparkContext.defaultParallelism, _MIN_CORES)
    fraction = min(1.0, _SIZE_SAMPLE_ROWS / min_threshold)
    # The empty grouping set adds a grand total row with null keys.
    largest_groups = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupingSets([list(keys), []], *keys)
        .agg((F.count("*") / fraction).alias("_size"))
        .where(F.col("_size") > min_threshold)
        .orderBy(F.desc("_size"))
        .limit(_MAX_GROUPS + 1)
        .toArrow()
    )
    row_count = pc.max(largest_groups["_size"]).as_py() or 0
    threshold = max(
        min_threshold,
        min(row_count / target_partitions, _CEILING_FACTOR * min_threshold),
        row_count / _MAX_GROUPS,
    )
    oversized = largest_groups.drop_null().filter(pc.field("_size") > threshold)
    if not oversized.num_rows:
        return row_count, None
    groups_df = spark.createDataFrame(oversized.drop_columns("_size"))
    return row_count, OversizedGroups(
        df, groups_df, threshold, pc.sum(oversized["_size"]).as_py()
    )


def with_boundary_index(df: DataFrame, max_boundaries: int) -> DataFrame:
    """Add ``_passed``, the number of boundaries in ``_cuts`` before ``_position``, by binary search."""
    boundary_index = F.col("_passed")
    df = df.withColumn("_passed", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = boundary_index + 2**bit
        is_after_boundary = F.get("_cuts", candidate_index - 1) < F.col("_position")
        df = df.withColumn(
            "_passed",
            F.when(is_after_boundary, candidate_index).otherwise(boundary_index),
        )
    return df
