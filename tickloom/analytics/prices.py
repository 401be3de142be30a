"""Bar-level and trade-level price series, computed in UTC from deduplicated, valid trades.

Trades are ordered by ``SaleDateTime``, with ``TickId`` breaking ties within a nanosecond.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR, MINUTE, epoch_to_date, decode_nanos
from tickloom.operators.bars import bar_report_columns, bar_start, build_price_bars
from tickloom.operators.cleaning import trade_date, trade_hour, filter_valid_trades
from tickloom.operators.copies import deduplicate_trades
from tickloom.operators.ordered import OrderedGroups, running_max, running_min, total
from tickloom.operators.trailing import with_trailing_aggregates


def group_trades_by_symbol_date(ticks: DataFrame) -> OrderedGroups:
    """Group valid trades by ``Symbol`` and ``TradeDate``, ordered by time and tick ID."""
    trades = filter_valid_trades(ticks, trade_date())
    return OrderedGroups.of(trades, ["Symbol", "TradeDate"], ["SaleDateTime", "TickId"])


def time_bars(ticks: DataFrame, width: int = MINUTE) -> DataFrame:
    """Build OHLCV bars with VWAP for each symbol and time interval of length ``width``."""
    vwap = F.sum(F.col("Price") * F.col("Quantity")) / F.sum("Quantity")
    bars = build_price_bars(
        deduplicate_trades(ticks), width, vwap.alias("AveragePrice")
    )
    return bars.select(*bar_report_columns(width), "AveragePrice")


def find_high_low_trades(ticks: DataFrame) -> DataFrame:
    """Return the high and low price, and the first trade at each, per symbol and hour of day.

    Duplicates cannot affect a minimum or maximum, so deduplication is skipped.
    """
    high = F.min(F.struct((-F.col("Price")).alias("Negated"), "SaleDateTime", "TickId"))
    low = F.min(F.struct("Price", "SaleDateTime", "TickId"))
    return (
        filter_valid_trades(ticks)
        .groupBy("Symbol", trade_hour())
        .agg(
            (-high["Negated"]).alias("MaxPrice"),
            high["TickId"].alias("MaxTickId"),
            decode_nanos(high["SaleDateTime"]).alias("MaxTime"),
            low["Price"].alias("MinPrice"),
            low["TickId"].alias("MinTickId"),
            decode_nanos(low["SaleDateTime"]).alias("MinTime"),
        )
    )


def resample_trades(ticks: DataFrame, width: int = 5 * MINUTE) -> DataFrame:
    """Resample trades to fixed intervals, from each symbol's first to last trade of each date.

    Intervals without trades have zero volume and a forward-filled ``LastPrice``.
    """
    if DAY % width:
        raise ValueError("slots must divide a day evenly")
    day_window = Window.partitionBy("Symbol", epoch_to_date("Bar", width)).orderBy(
        "Bar"
    )
    gap_size = F.zeroifnull(F.lead("Bar").over(day_window) - F.col("Bar") - 1)
    resampled = (
        build_price_bars(deduplicate_trades(ticks), width)
        .withColumn("QuietSlots", gap_size)
        .withColumn("Step", F.explode(F.sequence(F.lit(0), "QuietSlots")))
        .withColumn("Bar", F.col("Bar") + F.col("Step"))
    )
    is_gap = F.col("Step") > 0
    return resampled.select(
        "Symbol",
        bar_start(width).alias("SlotStart"),
        F.when(is_gap, 0).otherwise(F.col("TradeCount")).alias("TradeCount"),
        F.when(is_gap, 0).otherwise(F.col("TotalQuantity")).alias("TotalQuantity"),
        F.col("Close.Price").alias("LastPrice"),
    )


def compute_running_daily_stats(ticks: DataFrame) -> DataFrame:
    """Compute the running count, volume, VWAP, high and low at each trade, per symbol and date."""
    price = F.col("Price")
    quantity = F.col("Quantity")
    aggs = {
        "TradeNumber": total(F.lit(1)),
        "TotalQuantity": total(quantity),
        "Turnover": total(price * quantity),
        "MaxPrice": running_max(price),
        "MinPrice": running_min(price),
    }
    trades = group_trades_by_symbol_date(ticks).running(aggs).rows
    return trades.select(
        "TickId",
        "Symbol",
        "TradeDate",
        "TradeNumber",
        "TotalQuantity",
        (F.col("Turnover") / F.col("TotalQuantity")).alias("AveragePrice"),
        "MaxPrice",
        "MinPrice",
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute the maximum drawdown per symbol and date, as a fraction of the preceding peak.

    Ties resolve to the earliest trough. ``Drawdown`` is 0 if the price never fell that day.
    """
    peak_ratio = (F.col("Price") / F.col("PeakPrice")).alias("Kept")
    trough = F.min(F.struct(peak_ratio, "SaleDateTime", "TickId", "Price", "PeakPrice"))
    trades = (
        group_trades_by_symbol_date(ticks)
        .running({"PeakPrice": running_max(F.col("Price"))})
        .rows
    )
    return trades.groupBy("Symbol", "TradeDate").agg(
        trough["PeakPrice"].alias("PeakPrice"),
        trough["Price"].alias("TroughPrice"),
        decode_nanos(trough["SaleDateTime"]).alias("TroughTime"),
        (1 - trough["Kept"]).alias("Drawdown"),
    )


def trailing_summary(ticks: DataFrame, span: int = HOUR) -> DataFrame:
    """Compute the symbol's count, volume, high and low over the trailing ``span`` at each trade.

    The window extends across midnight and includes all trades in the same nanosecond.
    """
    aggs = {
        "TradeCount": total(F.lit(1)),
        "TotalQuantity": total(F.col("Quantity")),
        "MaxPrice": running_max(F.col("Price")),
        "MinPrice": running_min(F.col("Price")),
    }
    trades = filter_valid_trades(ticks)
    summarized = with_trailing_aggregates(
        trades, ["Symbol"], "SaleDateTime", ["TickId"], span, aggs
    )
    return summarized.select("TickId", "Symbol", *aggs)
