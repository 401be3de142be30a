"""Volume analytics by symbol and time. All metrics use deduplicated, valid trades, in UTC."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, epoch_to_date, floor_div, epoch_to_hour
from tickloom.operators.cleaning import is_valid_trade, with_nanosecond_times
from tickloom.operators.copies import deduplicate_trades
from tickloom.operators.ordered import OrderedGroups, total
from tickloom.scratch import materialize


def hourly_volume(ticks: DataFrame) -> DataFrame:
    """Compute ``TotalQuantity`` for each symbol, date and hour with trades."""
    hour = floor_div("SaleDateTime", HOUR).alias("Hour")
    return (
        deduplicate_trades(ticks, "Symbol", hour, "Quantity")
        .groupBy("Symbol", "Hour")
        .agg(F.sum("Quantity").alias("TotalQuantity"))
        .select(
            "Symbol",
            epoch_to_date("Hour", HOUR).alias("TradeDate"),
            epoch_to_hour("Hour", HOUR).alias("HourOfDay"),
            "TotalQuantity",
        )
    )


def compute_volume_curves(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's mean and cumulative share of daily volume for all 24 hours.

    Traded dates are weighted equally, so one high-volume day does not dominate the curve.
    """
    day_window = Window.partitionBy("Symbol", "TradeDate")
    share = F.col("TotalQuantity") / F.sum("TotalQuantity").over(day_window)
    share_sums = F.array(
        *(F.expr(f"sum(if(HourOfDay = {hour}, Share, 0))") for hour in range(24))
    )
    curves = (
        hourly_volume(ticks)
        .repartition("Symbol")
        .withColumn("Share", share)
        .groupBy("Symbol")
        .agg(
            F.count_distinct("TradeDate").alias("DayCount"), share_sums.alias("Shares")
        )
        .select(
            "Symbol", "DayCount", F.posexplode("Shares").alias("HourOfDay", "Share")
        )
    )
    mean_share = F.col("Share") / F.col("DayCount")
    cumulative_window = Window.partitionBy("Symbol").orderBy("HourOfDay")
    return curves.select(
        "Symbol",
        "HourOfDay",
        "DayCount",
        mean_share.alias("MeanShare"),
        F.sum(mean_share).over(cumulative_window).alias("CumulativeShare"),
    )


def rank_symbols_by_volume(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` symbols by volume per date and hour, with their share of the total.

    Totals are aggregated separately from the ranking, so each task emits only its local top N.
    """
    keys = ["TradeDate", "HourOfDay"]
    volumes = hourly_volume(ticks)
    rank = F.row_number().over(
        Window.partitionBy(keys).orderBy(F.desc("TotalQuantity"), "Symbol")
    )
    top_symbols = volumes.withColumn("Place", rank).where(F.col("Place") <= top_n)
    totals = volumes.groupBy(keys).agg(F.sum("TotalQuantity").alias("HourQuantity"))
    share = (F.col("TotalQuantity") / F.col("HourQuantity")).alias("VolumeShare")
    return top_symbols.join(totals, keys).select(
        *keys, "Place", "Symbol", "TotalQuantity", share
    )


def compute_relative_volume(ticks: DataFrame, lookback_days: int = 5) -> DataFrame:
    """Compute hourly volume relative to that hour's mean over the symbol's previous traded dates.

    A lookback day on which the symbol traded only in other hours counts as zero.
    """
    day_number = F.dense_rank().over(Window.partitionBy("Symbol").orderBy("TradeDate"))
    hour_window = Window.partitionBy("Symbol", "HourOfDay").orderBy("DayNumber")
    lookback_volume = F.sum("TotalQuantity").over(
        hour_window.rangeBetween(-lookback_days, -1)
    )
    return (
        hourly_volume(ticks)
        .withColumn("DayNumber", day_number)
        .withColumn("BaseDays", F.least(F.col("DayNumber") - 1, F.lit(lookback_days)))
        .withColumn(
            "UsualQuantity", F.try_divide(F.zeroifnull(lookback_volume), "BaseDays")
        )
        .withColumn("RelativeVolume", F.try_divide("TotalQuantity", "UsualQuantity"))
        .drop("DayNumber")
    )


def compute_size_thresholds(ticks: DataFrame, quantile: Fraction) -> DataFrame:
    """Compute each symbol's exact nearest-rank trade size ``Threshold`` and ``SymbolQuantity``.

    The quantile comes from cumulative trade counts by size, so no task has to collect all of a
    symbol's sizes as Spark's exact ``percentile`` does.
    """
    sizes = deduplicate_trades(ticks, "Symbol", "Quantity")
    size_counts = materialize(sizes.groupBy("Symbol", "Quantity").count())
    trade_count = F.col("count")
    ranked = (
        OrderedGroups.of(size_counts, ["Symbol"], ["Quantity"])
        .running({"Larger": total(trade_count)}, backwards=True, inclusive=False)
        .running({"Rank": total(trade_count)})
        .rows
    )
    total_count = F.col("Rank") + F.zeroifnull("Larger")
    meets_quantile = (
        F.col("Rank") * quantile.denominator >= total_count * quantile.numerator
    )
    return ranked.groupBy("Symbol").agg(
        F.min(F.when(meets_quantile, F.col("Quantity"))).alias("Threshold"),
        F.sum(F.col("Quantity") * trade_count).alias("SymbolQuantity"),
    )


def find_block_trades(
    ticks: DataFrame, quantile: Fraction = Fraction(99, 100)
) -> DataFrame:
    """Return trades strictly larger than the given quantile of their symbol's trade sizes."""
    ticks = with_nanosecond_times(ticks)
    thresholds = materialize(compute_size_thresholds(ticks, quantile))
    size = F.col("Quantity")
    block_trades = (
        ticks.where(is_valid_trade())
        .join(thresholds, "Symbol")
        .where(size > F.col("Threshold"))
    )
    share = (size / F.col("SymbolQuantity")).alias("VolumeShare")
    result = block_trades.select(
        "TickId", "Symbol", "Price", "Quantity", "Threshold", share
    )
    # Deduplicate on TickId only: adding Symbol would stop Spark from splitting a skewed join.
    return result.dropDuplicates(["TickId"])
