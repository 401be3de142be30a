"""Streaming price bars and a price board with the latest price per symbol."""

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    timestamp_ntz_to_micros,
    epoch_to_date,
    decode_nanos,
    floor_div,
)
from tickloom.operators.bars import bar_report_columns, merge_bars, build_price_bars
from tickloom.operators.cleaning import trade_date, filter_valid_trades
from tickloom.scratch import staged
from tickloom.sinks.parquet import write_parquet
from tickloom.sinks.versioned import ChangeId, VersionedTable
from tickloom.streaming.runtime import start_foreach_batch
from tickloom.streaming.seen import SeenTicks

BAR_WIDTH = 5 * MINUTE


def start_bars(
    ticks: DataFrame,
    folder: str,
    every: str | None = None,
    late_after: int = 10 * MINUTE,
) -> StreamingQuery:
    """Maintain five-minute bars per symbol and route late trades to ``folder/late``.

    Lateness is based on each trade's ``ReceivedAt`` rather than stream progress, so a backlog or
    restart never causes a trade to be marked late.
    """
    table = VersionedTable(ticks.sparkSession, f"{folder}/bars", "TradeDate")
    seen_ticks = SeenTicks(ticks.sparkSession, folder)
    delay_micros = timestamp_ntz_to_micros("ReceivedAt") - floor_div(
        "SaleDateTime", MICROSECOND
    )
    is_late = delay_micros > late_after // MICROSECOND
    on_time_dates = F.collect_set(
        F.when(~is_late, F.col("TradeDate").cast("string"))
    ).alias("Days")

    def add_trade_date(bars_df: DataFrame) -> DataFrame:
        return bars_df.withColumn("TradeDate", epoch_to_date("Bar", BAR_WIDTH))

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        observation = Observation()
        deduped_df = seen_ticks.admit(batch_df, change.sequence).observe(
            observation, on_time_dates
        )
        with staged(ticks.sparkSession, deduped_df) as trades_df:
            write_parquet(
                trades_df.where(is_late), f"{folder}/late/Batch={change.sequence}"
            )
            bars_df = add_trade_date(
                build_price_bars(trades_df.where(~is_late), BAR_WIDTH)
            )
            table.merge(
                bars_df,
                lambda df: add_trade_date(merge_bars(df)),
                change,
                observation.get["Days"],
            )

    return start_foreach_batch(
        filter_valid_trades(ticks, trade_date(), "ReceivedAt"),
        process_batch,
        folder,
        every,
    )


def read_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the bars written by :func:`start_bars`, including incomplete bars."""
    return (
        VersionedTable(spark, f"{folder}/bars")
        .read()
        .select(*bar_report_columns(BAR_WIDTH))
    )


def read_late_trades(spark: SparkSession, folder: str) -> DataFrame:
    """Read the late trades excluded by :func:`start_bars`, with their ``Batch`` ID."""
    return spark.read.parquet(f"{folder}/late")


def start_price_board(
    ticks: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per symbol containing the daily bar for its latest trade date."""
    table = VersionedTable(ticks.sparkSession, f"{folder}/board")
    seen_ticks = SeenTicks(ticks.sparkSession, folder)

    def get_latest_bars(bars_df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy("Symbol").orderBy(F.desc("Bar"))
        )
        return (
            merge_bars(bars_df)
            .withColumn("Age", recency_rank)
            .where(F.col("Age") == 1)
            .drop("Age")
        )

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        table.merge(
            build_price_bars(seen_ticks.admit(batch_df, change.sequence), DAY),
            get_latest_bars,
            change,
        )

    return start_foreach_batch(filter_valid_trades(ticks), process_batch, folder, every)


def read_price_board(spark: SparkSession, folder: str) -> DataFrame:
    """Read each symbol's latest trade by sale time, with that day's price range and volume."""
    board_df = VersionedTable(spark, f"{folder}/board").read()
    return board_df.select(
        "Symbol",
        F.col("Close.TickId").alias("LastTickId"),
        decode_nanos("Close.SaleDateTime").alias("LastTime"),
        F.col("Close.Price").alias("LastPrice"),
        F.col("MaxPrice").alias("DayMaxPrice"),
        F.col("MinPrice").alias("DayMinPrice"),
        F.col("TotalQuantity").alias("DayQuantity"),
    )
