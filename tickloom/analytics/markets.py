"""Enrich and summarize ticks using each market's time zone and trading calendar."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.measures import summary_aggs_with_count, merge_summary_aggs
from tickloom.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    SECOND,
    UTC,
    timestamp_ntz_to_micros,
    decode_nanos,
    floor_div,
    to_local_micros,
    micros_to_timestamp_ntz,
)
from tickloom.operators.cleaning import with_nanosecond_times

# IANA names that Spark accepts although the JVM does not list them.
_FIXED_OFFSET_ZONES = ("EST", "HST", "MST")

# 1973-01-01 UTC. Since then, all UTC offsets and offset transitions align to whole minutes.
_WHOLE_MINUTES_SINCE = 94_694_400 * SECOND

# Upper bound on the absolute epoch day of any epoch-nanosecond timestamp.
_MAX_EPOCH_DAY = 2**63 // DAY + 1


def with_local_time(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Add each raw tick's ``ZoneName``, ``LocalTime`` and local ``HourOfDay``.

    Falls back to UTC if the tick's market is unknown or has no valid IANA time zone.
    """
    return (
        _with_zone(with_nanosecond_times(ticks), markets)
        .withColumn("LocalTime", decode_nanos("SaleDateTime", F.col("ZoneName")))
        .withColumn("HourOfDay", F.hour("LocalTime"))
    )


def summarize_by_local_time(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Summarize ticks by market, local ``Weekday`` (Monday is 1) and local hour.

    Ticks are pre-aggregated by minute, so the time zone lookup runs per minute instead of per tick.
    """
    has_whole_minute_offset = F.col("SaleDateTime") >= _WHOLE_MINUTES_SINCE
    minute_start, second_start = (
        floor_div("SaleDateTime", unit) * (unit // MICROSECOND)
        for unit in (MINUTE, SECOND)
    )
    start = (
        F.when(has_whole_minute_offset, minute_start)
        .otherwise(second_start)
        .alias("Start")
    )
    partial_aggs = (
        with_nanosecond_times(ticks)
        .groupBy("Market", start)
        .agg(*summary_aggs_with_count())
    )

    local_time = micros_to_timestamp_ntz(
        to_local_micros(F.col("Start"), F.col("ZoneName"))
    )
    weekday = F.weekday(local_time.cast("date")) + 1
    return (
        _with_zone(partial_aggs, markets)
        .groupBy(
            "Market", weekday.alias("Weekday"), F.hour(local_time).alias("HourOfDay")
        )
        .agg(*merge_summary_aggs())
        .drop("TickCount")
    )


def with_phase(ticks: DataFrame, phases: DataFrame) -> DataFrame:
    """Add each raw tick's trading ``Phase`` (``outside`` if none matches) and ``TradingDay``.

    Calendar overlaps are resolved before the join, so each tick matches at most one interval and
    needs no deduplication. Using market and day as join keys leaves few intervals to check per tick.
    """
    intervals = _resolve_phase_overlaps(phases)
    sale_micros = floor_div("SaleDateTime", MICROSECOND)
    join_condition = [
        F.col("Market") == F.col("StretchMarket"),
        floor_div("SaleDateTime", DAY) == F.col("StretchDay"),
        sale_micros >= F.col("StretchStart"),
        sale_micros < F.col("StretchEnd"),
    ]
    phase = F.coalesce("Phase", F.lit("outside")).alias("Phase")
    joined = with_nanosecond_times(ticks).join(intervals, join_condition, "left")
    return joined.select(*ticks.columns, phase, "TradingDay")


def summarize_by_phase(ticks: DataFrame, phases: DataFrame) -> DataFrame:
    """Summarize ticks by market and trading phase across all dates."""
    return (
        with_phase(ticks, phases)
        .groupBy("Market", "Phase")
        .agg(*summary_aggs_with_count())
    )


def _with_zone(df: DataFrame, markets: DataFrame) -> DataFrame:
    is_valid = (
        F.find_in_set(
            "ZoneName", F.lit(",".join(_get_supported_zones(df.sparkSession)))
        )
        > 0
    )
    joined = df.join(
        markets.where(is_valid).select("Market", "ZoneName"), "Market", "left"
    )
    return joined.withColumn("ZoneName", F.coalesce("ZoneName", F.lit(UTC)))


def _get_supported_zones(spark: SparkSession) -> list[str]:
    """Return the IANA time zones that Spark supports."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return [name for name in zone_ids if not name.startswith("SystemV/")] + list(
        _FIXED_OFFSET_ZONES
    )


def _resolve_phase_overlaps(phases: DataFrame) -> DataFrame:
    """Split each market's day at every phase boundary and assign one phase to each interval.

    Where phases overlap, the latest start takes precedence, then the highest ``PhaseId``.
    """

    def to_epoch_day(micros: Column) -> Column:
        epoch_day = floor_div(micros, DAY // MICROSECOND)
        return F.greatest(
            F.least(epoch_day, F.lit(_MAX_EPOCH_DAY)), F.lit(-_MAX_EPOCH_DAY)
        )

    start = timestamp_ntz_to_micros("StartsAt")
    end = timestamp_ntz_to_micros("EndsAt")
    entry = F.struct(
        start.alias("Start"), "PhaseId", end.alias("End"), "Phase", "TradingDay"
    )
    daily_phases = phases.where(start < end).select(
        F.col("Market").alias("StretchMarket"),
        F.explode(F.sequence(to_epoch_day(start), to_epoch_day(end - 1))).alias(
            "StretchDay"
        ),
        entry.alias("Entry"),
    )
    boundary = F.col("StretchStart")
    day_window = Window.partitionBy("StretchMarket", "StretchDay").orderBy(boundary)
    started_phases = F.collect_set("Entry").over(day_window)
    active_phase = F.array_max(
        F.filter(started_phases, lambda phase: phase["End"] > boundary)
    )
    return (
        daily_phases.withColumn(
            "StretchStart", F.explode(F.array("Entry.Start", "Entry.End"))
        )
        .withColumns(
            {"StretchEnd": F.lead(boundary).over(day_window), "Ruling": active_phase}
        )
        .where(F.col("Ruling").isNotNull() & (boundary < F.col("StretchEnd")))
        .select("*", "Ruling.Phase", "Ruling.TradingDay")
        .drop("Entry", "Ruling")
    )
