"""Streaming jobs on the raw tick feed: hourly summary, archiving and delay monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.analytics.summaries import summarize_by_hour
from tickloom.functions.times import (
    MICROSECOND,
    SECOND,
    UTC,
    timestamp_ntz_to_micros,
    floor_div,
)
from tickloom.operators.decode import decode_sale_time
from tickloom.sinks.csv import write_csv_file
from tickloom.sinks.versioned import ChangeId, VersionedTable
from tickloom.sources.csv import read_csv
from tickloom.sources.feeds import FEED_SCHEMAS
from tickloom.sources.parquet import empty_table
from tickloom.streaming.logs import DateLog
from tickloom.streaming.runtime import start_foreach_batch
from tickloom.streaming.seen import SeenTicks

_SUMMARY_SCHEMA = "HourOfDay int, TotalSaleValue double, TotalQuantity double, MaxPrice double, MinPrice double"


def start_hourly_summary(
    ticks: DataFrame, folder: str, every: str | None = None, zone: str = UTC
) -> StreamingQuery:
    """Maintain a running hour-of-day summary of all ticks as CSV in ``folder/summary``.

    The single output file is replaced by a rename, so readers never see a partial write. The
    streaming state is the summary itself, at most 25 rows.
    """

    def write_summary(summary_df: DataFrame, _: ChangeId) -> None:
        write_csv_file(summary_df, f"{folder}/summary/summary.csv", "HourOfDay")

    return start_foreach_batch(
        summarize_by_hour(ticks, zone), write_summary, folder, every, "complete"
    )


def read_hourly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest summary written by :func:`start_hourly_summary`."""
    return read_csv(spark, f"{folder}/summary", _SUMMARY_SCHEMA)


def start_archive(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each decoded tick exactly once to date-partitioned Parquet in ``folder/archive``."""
    archive = DateLog(ticks.sparkSession, f"{folder}/archive")
    seen_ticks = SeenTicks(ticks.sparkSession, folder)

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        deduped_df = seen_ticks.admit(batch_df, change.sequence)
        archive.append(deduped_df.hint("rebalance", "TradeDate"), change.sequence)

    return start_foreach_batch(
        _prepare_for_archive(ticks), process_batch, folder, every
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ticks written by :func:`start_archive`."""
    schema = _prepare_for_archive(empty_table(spark, FEED_SCHEMAS["ticks"])).schema
    return spark.read.schema(schema).parquet(f"{folder}/archive").drop("Batch")


def _prepare_for_archive(ticks: DataFrame) -> DataFrame:
    return decode_sale_time(ticks).withColumn(
        "TradeDate", F.col("SaleDateTime").cast("date")
    )


def start_feed_delay(
    ticks: DataFrame, folder: str, every: str | None = None, late_after: int = SECOND
) -> StreamingQuery:
    """Track sale-to-arrival delay per market in 15-minute windows that slide every 5 minutes.

    Each micro-batch's aggregates are merged into the stored table, so executors hold no state.
    """
    table = VersionedTable(ticks.sparkSession, f"{folder}/delays", "WindowStart")
    delay_micros = timestamp_ntz_to_micros("ReceivedAt") - floor_div(
        "SaleDateTime", MICROSECOND
    )
    tick_metrics_df = ticks.select(
        "Market",
        F.window("ReceivedAt", "15 minutes", "5 minutes")["start"].alias("WindowStart"),
        F.lit(1).alias("RowCount"),
        F.when(delay_micros > late_after // MICROSECOND, 1)
        .otherwise(0)
        .alias("LateCount"),
        delay_micros.alias("MaxDelayMicros"),
    )

    def aggregate_delays(metrics_df: DataFrame) -> DataFrame:
        return metrics_df.groupBy("Market", "WindowStart").agg(
            F.sum("RowCount").alias("RowCount"),
            F.sum("LateCount").alias("LateCount"),
            F.max("MaxDelayMicros").alias("MaxDelayMicros"),
        )

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        table.merge(aggregate_delays(batch_df), aggregate_delays, change)

    return start_foreach_batch(tick_metrics_df, process_batch, folder, every)


def read_feed_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Read the delay metrics written by :func:`start_feed_delay`. Empty windows are omitted."""
    return VersionedTable(spark, f"{folder}/delays").read()
