"""Aggregate trades into OHLCV price bars, one row per symbol and time interval.

Most analyses start here. The number of bars per symbol is bounded by the time range regardless of
trade count, so window functions and arrays that are unsafe over trades are safe over bars. Spark
prunes any aggregates the caller does not use.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MICROSECOND, floor_div, micros_to_timestamp_ntz
from tickloom.operators.cleaning import filter_valid_trades


def build_price_bars(
    trades: DataFrame, interval_ns: int, *extra_aggs: Column
) -> DataFrame:
    """Aggregate trades by ``Symbol`` and ``Bar``, the number of intervals since the epoch.

    ``Open`` and ``Close`` hold the time, id and price of the first and last trade, ordered by
    time and then id. ``extra_aggs`` adds further aggregates.
    """
    trade = F.struct("SaleDateTime", "TickId", "Price")
    # Group by bar first: structs use sort-based aggregation, and ticks arrive nearly sorted by time.
    return trades.groupBy(
        floor_div("SaleDateTime", interval_ns).alias("Bar"), "Symbol"
    ).agg(
        F.min(trade).alias("Open"),
        F.max(trade).alias("Close"),
        F.max("Price").alias("MaxPrice"),
        F.min("Price").alias("MinPrice"),
        F.count("*").alias("TradeCount"),
        F.sum("Quantity").alias("TotalQuantity"),
        *extra_aggs,
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars that :func:`build_price_bars` computed from disjoint sets of trades."""
    return bars.groupBy("Bar", "Symbol").agg(
        F.min("Open").alias("Open"),
        F.max("Close").alias("Close"),
        F.max("MaxPrice").alias("MaxPrice"),
        F.min("MinPrice").alias("MinPrice"),
        F.sum("TradeCount").alias("TradeCount"),
        F.sum("TotalQuantity").alias("TotalQuantity"),
    )


def closing_prices(ticks: DataFrame, interval_ns: int) -> DataFrame:
    """Return each bar's last trade. Skips deduplication, as duplicates cannot affect the result."""
    return build_price_bars(filter_valid_trades(ticks), interval_ns).select(
        "Symbol", "Bar", "Close"
    )


def bar_start(interval_ns: int) -> Column:
    """Return the start of ``Bar`` as UTC wall-clock time."""
    return micros_to_timestamp_ntz(F.col("Bar") * (interval_ns // MICROSECOND))


def bar_report_columns(interval_ns: int) -> list[Column | str]:
    """Return the output columns for bar reports."""
    return [
        "Symbol",
        bar_start(interval_ns).alias("BarStart"),
        F.col("Open.Price").alias("OpenPrice"),
        "MaxPrice",
        "MinPrice",
        F.col("Close.Price").alias("ClosePrice"),
        "TradeCount",
        "TotalQuantity",
    ]


def log_returns(bars: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute each bar's close-to-close log ``Return`` from the symbol's previous bar.

    The window is partitioned by ``Symbol`` and ``partition_cols``. The first bar of each partition
    has no return and is dropped.
    """
    close = F.col("Close.Price")
    prev_close = F.lag(close).over(
        Window.partitionBy("Symbol", *partition_cols).orderBy("Bar")
    )
    returns = bars.select(
        "Symbol", "Bar", *partition_cols, F.log(close / prev_close).alias("Return")
    )
    return returns.where(F.col("Return").isNotNull())
