"""Skew-resistant window functions over ordered groups.

A plain window processes each group in one task. :class:`OrderedGroups` first detects oversized
groups and range-partitions only those into slices. Windows then run per slice, and each result is
combined with the aggregate of the preceding slices. Results do not depend on the slice boundaries,
and without an oversized group the plan is an ordinary window with a single shuffle.
The task count scales with the row count to keep the sort size per task stable.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.functions.times import floor_div
from tickloom.operators.slices import (
    OversizedGroups,
    estimate_group_sizes,
    estimate_sort_tasks,
    get_whole_group_rows,
)
from tickloom.scratch import materialize

# The number of salt buckets used to distribute rows tied on a slice boundary.
_NUM_SALTS = 4096

_SLICE_COLUMNS = ("_oversized", "_slice", "_salt")


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over an ordered group. Null values are ignored.

    ``accumulate`` is the aggregate function. ``combine`` merges the partial aggregate of a range
    of rows with that of the preceding range.
    """

    value: Column
    accumulate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    depends_on_order: bool = False


def total(value: Column) -> RunningAggregate:
    """Build a running sum of ``value``."""
    return RunningAggregate(
        value, F.sum, lambda curr, prev: F.coalesce(curr + prev, curr, prev)
    )


def running_max(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value``."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value``."""
    return RunningAggregate(value, F.min, F.least)


def running_last(value: Column) -> RunningAggregate:
    """Build a forward fill of the last non-null ``value``. Requires an ordering without ties."""
    return RunningAggregate(
        value, lambda v: F.last(v, ignorenulls=True), F.coalesce, depends_on_order=True
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Distinct rows, grouped by ``keys`` and sorted by ``order``. Build one with :meth:`of`."""

    keys: Sequence[str]
    order: Sequence[Column | str]
    row_id: Sequence[str]
    _oversized: OversizedGroups | None
    _tasks: int | None
    _rows: DataFrame

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_id: Sequence[str] = (),
    ) -> Self:
        """Sample ``df``, slice its oversized groups and deduplicate it. Triggers a Spark job.

        ``keys`` and ``order`` must not be null. If distinct rows can tie in ``order``, pass the
        ``row_id`` columns that distinguish them.
        """
        row_count, oversized = estimate_group_sizes(df, keys)
        num_tasks = estimate_sort_tasks(df.sparkSession, row_count)
        dedup_cols = [*order, *row_id]
        if oversized and oversized.has_piles([*keys, *dedup_cols]):
            # Duplicates cannot be split across tasks; only an aggregation reduces them map-side.
            return (
                cls(keys, order, row_id, oversized, num_tasks, df.distinct())
                ._sliced()
                ._spread()
            )
        groups = cls(keys, order, row_id, oversized, num_tasks, df)._sliced()._spread()
        return replace(
            groups,
            _rows=_deduplicate_within_partition(
                groups._rows, groups._partition, dedup_cols
            ),
        )

    @property
    def is_sliced(self) -> bool:
        """Whether any group was split into slices."""
        return self._oversized is not None

    @property
    def rows(self) -> DataFrame:
        """The current DataFrame, without the internal slice columns."""
        return self._rows.drop(*_SLICE_COLUMNS)

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``."""
        return replace(self, _rows=self._rows.where(condition))

    def reordered(self, order: Sequence[Column | str]) -> Self:
        """Return the same groups sorted by other expressions over the original columns.

        A sliced window reads its input twice, so the intermediate result is materialized before
        re-slicing. Otherwise every reordering would double the number of source scans.
        """
        if not self.is_sliced:
            return replace(self, order=order)
        return (
            replace(self, order=order, _rows=materialize(self.rows))._sliced()._spread()
        )

    def _spread(self) -> Self:
        """Repartition a large table to the estimated task count; the windows reuse this shuffle."""
        if not self._tasks:
            return self
        # The optimizer drops a constant salt from the windows, which would then shuffle again.
        partition_cols = [
            name for name in self._partition if name != "_salt" or self.row_id
        ]
        return replace(self, _rows=self._rows.repartition(self._tasks, *partition_cols))

    def _sliced(self) -> Self:
        if not self._oversized:
            return self
        # Rows tied on a boundary use only the carry-over aggregate, so they are safe to salt.
        salt = (
            F.when(_is_on_boundary(), F.hash(*self.row_id) % _NUM_SALTS)
            if self.row_id
            else F.lit(0)
        )
        sliced_df = self._oversized.with_slice(self.rows, self.order)
        return replace(self, _rows=sliced_df.withColumn("_salt", salt))

    def running(
        self,
        aggregates: dict[str, RunningAggregate],
        *,
        backwards: bool = False,
        inclusive: bool = True
    ) -> Self:
        """Add one column per aggregate, accumulated from the group's start through each row's ties.

        ``backwards`` starts from the group's end instead. ``inclusive=False`` excludes the current
        row and requires an ordering without ties. Successive calls share one shuffle.
        """
        window = _expanding_window(self._partition, self.order, backwards, inclusive)
        df = self._rows.withColumns(
            {
                name: agg.accumulate(agg.value).over(window)
                for name, agg in aggregates.items()
            }
        )
        if not self.is_sliced:
            return replace(self, _rows=df)

        combined_cols = {
            name: agg.combine(
                F.when(~_is_on_boundary(), F.col(name)), F.col("_carried")[name]
            )
            for name, agg in aggregates.items()
        }
        # Safe to broadcast: there is one row per slice, and the number of boundaries is capped.
        carry_df = F.broadcast(self._carried(aggregates, backwards, inclusive))
        df = df.join(carry_df, [*self.keys, "_slice"], "left").withColumns(
            combined_cols
        )
        return replace(self, _rows=df.drop("_carried"))

    def with_surrounding(self, name: str, value: Column, radius: int) -> DataFrame:
        """Add an array of the values of each row and of up to ``radius`` rows on either side."""
        values = F.collect_list(value)
        if not self.is_sliced:
            window = (
                Window.partitionBy(*self.keys)
                .orderBy(*self.order)
                .rowsBetween(-radius, radius)
            )
            return self.rows.withColumn(name, values.over(window))

        # Partition into blocks by row number; rows near an edge are replicated to the adjacent block.
        block_size = max(get_whole_group_rows(self._rows.sparkSession) // 4, radius)
        row_number = F.col("_number")
        block_ids = F.sequence(
            floor_div(row_number - radius, block_size),
            floor_div(row_number + radius, block_size),
        )
        window = (
            Window.partitionBy(*self.keys, "_block")
            .orderBy(row_number)
            .rowsBetween(-radius, radius)
        )
        return (
            self.running({"_number": total(F.lit(1))})
            .rows.withColumn("_block", F.explode(block_ids))
            .withColumn(name, values.over(window))
            .where(F.col("_block") == floor_div(row_number, block_size))
            .drop("_number", "_block")
        )

    @property
    def _partition(self) -> Sequence[str]:
        """The window partition columns."""
        return [*self.keys, *_SLICE_COLUMNS] if self.is_sliced else self.keys

    def _carried(
        self, aggregates: dict[str, RunningAggregate], backwards: bool, inclusive: bool
    ) -> DataFrame:
        """Return one row per slice with the carry-over aggregates its own window cannot compute."""

        def aggregate_slice(agg: RunningAggregate) -> Column:
            if not agg.depends_on_order:
                return agg.accumulate(agg.value)
            sort_key = F.when(agg.value.isNotNull(), F.struct(*self.order))
            return (F.min_by if backwards else F.max_by)(agg.value, sort_key)

        def compute_carry(name: str, agg: RunningAggregate) -> Column:
            preceding_window = _expanding_window(
                self.keys, ["_slice"], backwards, inclusive=False
            )
            preceding_value = agg.accumulate(F.col(name)).over(preceding_window)
            boundary_value = F.when(_is_on_boundary(), F.col(name))
            return (
                agg.combine(boundary_value, preceding_value)
                if inclusive
                else preceding_value
            ).alias(name)

        carry_struct = F.struct(
            *(compute_carry(name, agg) for name, agg in aggregates.items())
        )
        return (
            self._rows.where("_oversized")
            .groupBy(*self.keys, "_slice")
            .agg(
                *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
            )
            .select(*self.keys, "_slice", carry_struct.alias("_carried"))
        )


def _deduplicate_within_partition(
    df: DataFrame, partition_cols: Sequence[str], dedup_cols: Sequence[str]
) -> DataFrame:
    """Keep one row per distinct combination of ``partition_cols`` and ``dedup_cols``."""
    window = Window.partitionBy(*partition_cols).orderBy(*dedup_cols)
    is_first = F.rank().over(window) == F.row_number().over(window)
    return df.withColumn("_first", is_first).where("_first").drop("_first")


def _is_on_boundary() -> Column:
    return F.expr("_slice % 2 = 1")


def _expanding_window(
    partition_cols: Sequence[str],
    order: Sequence[Column | str],
    backwards: bool,
    inclusive: bool,
) -> WindowSpec:
    """Build an expanding frame. Spark updates it incrementally but recomputes a shrinking one per row."""
    window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc if backwards else F.asc, order)
    )
    if inclusive:
        return window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return window.rowsBetween(Window.unboundedPreceding, -1)
