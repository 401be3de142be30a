"""Traded value, volume and price range by hour of day, optionally grouped by additional keys.

Grouping by hour of day combines dates: 09:15 on two different dates falls in the same group.
Unless a function says otherwise, all rows are aggregated, including duplicates and invalid values,
and null keys form their own groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.measures import (
    MEASURES,
    summary_aggs_with_count,
    is_positive,
    merge_summary_aggs,
    summary_aggs,
)
from tickloom.functions.times import UTC
from tickloom.operators.cleaning import trade_date, trade_hour, with_nanosecond_times
from tickloom.operators.copies import deduplicate_ticks_with_counts
from tickloom.operators.decode import require_columns, with_hour_of_day


def summarize_by_hour(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Summarize ticks by ``HourOfDay`` in time zone ``zone``, across all dates and symbols.

    ``ticks`` is any batch or streaming DataFrame with ``SaleDateTime`` (raw or decoded), ``Price``,
    ``Quantity`` and ``SaleValue``. Each scan task emits at most 25 partially aggregated rows.
    """
    require_columns(ticks, "SaleDateTime", *MEASURES)
    return with_hour_of_day(ticks, zone).groupBy("HourOfDay").agg(*summary_aggs())


def summarize_deduplicated(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Summarize deduplicated ticks by hour, counting removed duplicates in ``DroppedRows``."""
    deduped = deduplicate_ticks_with_counts(
        with_hour_of_day(ticks, zone), "HourOfDay", *MEASURES
    )
    return deduped.groupBy("HourOfDay").agg(
        F.count("*").alias("TickCount"),
        F.sum(F.col("Rows") - 1).alias("DroppedRows"),
        *summary_aggs(),
    )


def summarize_by_symbol(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Summarize ticks by symbol and hour, with the volume-weighted ``AveragePrice`` (VWAP).

    The average uses only rows whose value and quantity are both finite and positive.
    """
    is_valid = is_positive("SaleValue") & is_positive("Quantity")
    value, quantity = (
        F.sum(F.when(is_valid, F.col(name))) for name in ("SaleValue", "Quantity")
    )
    return (
        with_hour_of_day(ticks, zone)
        .groupBy("Symbol", "HourOfDay")
        .agg(*summary_aggs_with_count(), (value / quantity).alias("AveragePrice"))
    )


def summarize_by_condition(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Summarize ticks by sale condition and hour.

    A tick counts once under each of its distinct codes, or under a null code if it has none.
    """
    codes = F.array_except("Conditions", F.array(F.lit(None).cast("string")))
    return (
        with_hour_of_day(ticks, zone)
        .withColumn("ConditionCode", F.explode_outer(codes))
        .groupBy("ConditionCode", "HourOfDay")
        .agg(*summary_aggs_with_count())
    )


def summarize_by_date_and_hour(ticks: DataFrame, *keys: str) -> DataFrame:
    """Summarize raw ticks by ``keys``, UTC ``TradeDate`` and ``HourOfDay``."""
    grouped = with_nanosecond_times(ticks).groupBy(*keys, trade_date(), trade_hour())
    return grouped.agg(*summary_aggs_with_count())


def roll_up_by_sector(
    ticks: DataFrame, instruments: DataFrame, zone: str = UTC
) -> DataFrame:
    """Summarize by sector and hour, with both subtotals and a grand total labeled by ``Level``.

    Ticks are pre-aggregated by symbol and hour, so the join and the cube's fourfold row expansion
    process only a few rows per symbol, regardless of skew.
    """
    by_symbol = (
        with_hour_of_day(ticks, zone)
        .groupBy("Symbol", "HourOfDay")
        .agg(*summary_aggs_with_count())
    )
    level = F.lit(["sector_hour", "sector", "hour", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        by_symbol.join(instruments.select("Symbol", "Sector"), "Symbol", "left")
        .cube("Sector", "HourOfDay")
        .agg(level.alias("Level"), F.struct(*merge_summary_aggs()).alias("Figures"))
        .select("Level", "Sector", "HourOfDay", "Figures.*")
    )
