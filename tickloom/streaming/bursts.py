"""Sessionize each symbol's trades into bursts separated by more than a minute of inactivity.

Spark's session windows must either drop late rows or re-emit every session in each micro-batch.
Bursts are instead stored in date partitions, where late trades can still extend or merge them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    MICROSECOND,
    MINUTE,
    floor_div,
    micros_to_timestamp_ntz,
)
from tickloom.operators.cleaning import trade_date, filter_valid_trades
from tickloom.sinks.versioned import ChangeId, VersionedTable
from tickloom.streaming.runtime import start_foreach_batch
from tickloom.streaming.seen import SeenTicks

SESSION_GAP = MINUTE


def start_bursts(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain bursts per symbol, split at midnight so each date can be updated independently."""
    table = VersionedTable(ticks.sparkSession, f"{folder}/bursts", "TradeDate")
    seen_ticks = SeenTicks(ticks.sparkSession, folder)

    def merge_daily_spans(spans_df: DataFrame) -> DataFrame:
        return _merge_spans(spans_df, "Symbol", "TradeDate")

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        table.merge(
            _aggregate_into_spans(seen_ticks.admit(batch_df, change.sequence)),
            merge_daily_spans,
            change,
        )

    return start_foreach_batch(
        filter_valid_trades(ticks, trade_date()), process_batch, folder, every
    )


def read_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current bursts, merging those that were split at midnight."""
    bursts_df = _merge_spans(VersionedTable(spark, f"{folder}/bursts").read(), "Symbol")
    time_cols = ("FirstTime", "LastTime")
    return bursts_df.withColumns(
        {name: micros_to_timestamp_ntz(F.col(name)) for name in time_cols}
    )


def _burst_aggregates() -> list[Column]:
    return [
        F.min("FirstTime").alias("FirstTime"),
        F.max("LastTime").alias("LastTime"),
        F.sum("TradeCount").alias("TradeCount"),
        F.sum("TotalQuantity").alias("TotalQuantity"),
        F.max("MaxPrice").alias("MaxPrice"),
        F.min("MinPrice").alias("MinPrice"),
    ]


def _aggregate_into_spans(trades_df: DataFrame) -> DataFrame:
    """Pre-aggregate trades into ``SESSION_GAP``-wide buckets, which cannot contain a session break.

    This bounds the number of rows to sort per date, even for the most active symbol.
    """
    sale_micros = floor_div("SaleDateTime", MICROSECOND)
    single_trade_span = {
        "FirstTime": sale_micros,
        "LastTime": sale_micros,
        "TradeCount": F.lit(1),
        "TotalQuantity": F.col("Quantity"),
        "MaxPrice": F.col("Price"),
        "MinPrice": F.col("Price"),
    }
    time_bucket = floor_div("SaleDateTime", SESSION_GAP).alias("Slot")
    grouped = trades_df.withColumns(single_trade_span).groupBy(
        "Symbol", "TradeDate", time_bucket
    )
    return grouped.agg(*_burst_aggregates()).drop("Slot")


def _merge_spans(spans_df: DataFrame, *group_keys: str) -> DataFrame:
    """Merge spans within each group that overlap or are at most ``SESSION_GAP`` apart."""
    window = Window.partitionBy(*group_keys).orderBy("FirstTime")
    previous_max_end = F.max("LastTime").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_new_burst = F.col("FirstTime") - previous_max_end > SESSION_GAP // MICROSECOND
    return (
        spans_df.withColumn("AfterGap", is_new_burst)
        .withColumn("Burst", F.count_if("AfterGap").over(window))
        .groupBy(*group_keys, "Burst")
        .agg(*_burst_aggregates())
        .drop("Burst")
    )
