"""Apply amendments, cancellations and missed trades to stored ticks and published summaries.

A stored tick table has two parts: ``ticks`` as delivered, and the much smaller ``notices``, the
corrections that supersede some of them. The table is merge-on-read, so merging a correction writes
only that correction and never reads or rewrites a tick.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.functions.measures import MEASURES, summary_aggs
from tickloom.functions.times import HOUR, build_period_pushdown_filter, floor_div
from tickloom.operators.cleaning import trade_date, trade_hour, with_nanosecond_times
from tickloom.operators.copies import deduplicate_ticks
from tickloom.operators.corrections import (
    CORRECTABLE_COLUMNS,
    get_latest_corrections,
    get_effective_versions,
)
from tickloom.scratch import materialize, workspace
from tickloom.sinks.versioned import VersionedTable


def store_ticks(ticks: DataFrame, table_path: str) -> None:
    """Insert deduplicated ticks into the date-partitioned table that corrections are merged into.

    Ticks already in the table, corrected or not, are left unchanged.
    """
    table = VersionedTable(ticks.sparkSession, f"{table_path}/ticks", "TradeDate")
    new_ticks = deduplicate_ticks(ticks, *CORRECTABLE_COLUMNS).select("*", trade_date())
    if table.version:
        new_ticks = new_ticks.join(
            _filter_by_id_range(table.read(), ticks), "TickId", "left_anti"
        )
    table.merge(new_ticks)


def is_tick_table(spark: SparkSession, table_path: str) -> bool:
    """Return whether :func:`store_ticks` has created a table at this path."""
    return VersionedTable(spark, f"{table_path}/ticks").version > 0


def read_stored_ticks(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table created by :func:`store_ticks`, with corrections applied."""
    ticks = (
        VersionedTable(spark, f"{table_path}/ticks")
        .read()
        .select("TickId", *CORRECTABLE_COLUMNS)
    )
    corrections = VersionedTable(spark, f"{table_path}/notices")
    if not corrections.version:
        return ticks
    amended = (
        get_effective_versions(corrections.read())
        .select("TickId", "Version.*")
        .where(~F.col("Cancelled"))
    )
    return ticks.join(corrections.read(), "TickId", "left_anti").union(
        amended.select(*ticks.columns)
    )


def merge_corrections(corrections: DataFrame, table_path: str) -> bool:
    """Upsert or cancel stored ticks, returning False if there are no new corrections.

    Corrections are stored by issue date, so they may arrive out of order, more than once, or before
    the tick they apply to.
    """
    table = VersionedTable(
        corrections.sparkSession, f"{table_path}/notices", "IssuedAt"
    )
    incoming = get_latest_corrections(corrections)
    previous_version = table.version
    if previous_version:
        existing = _filter_by_id_range(table.read(), corrections)
        existing = existing.selectExpr("TickId AS KnownId", "Version AS KnownVersion")
        is_stale = F.expr("KnownId = TickId AND KnownVersion >= Version")
        incoming = incoming.join(existing, is_stale, "left_anti")
    elif incoming.isEmpty():
        return False
    table.merge(incoming.select("*", "Version.IssuedAt"))
    return table.version > previous_version


def _filter_by_id_range(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``df`` to the ``TickId`` range of ``reference_df`` to enable Parquet data skipping."""
    min_id, max_id = reference_df.agg(F.min("TickId"), F.max("TickId")).first()
    return df.where(F.col("TickId").between(min_id or 0, max_id or 0))


def publish_hours(ticks: DataFrame, table_path: str) -> None:
    """Write the summary of the deduplicated, uncorrected ticks by date and hour."""
    hourly_summary = summarize_by_date_and_hour(
        deduplicate_ticks(ticks, "SaleDateTime", *MEASURES)
    )
    VersionedTable(ticks.sparkSession, table_path).replace(hourly_summary)


def restate_hours(
    ticks: DataFrame, corrections: DataFrame, table_path: str
) -> DataFrame:
    """Recompute the published hours affected by ``corrections``, the full correction history.

    Affected hours are replaced, or deleted if no ticks remain; other hours are unchanged. Returns
    the hours that lost or gained a tick, with ``OldTickCount`` alongside their new aggregates.
    """
    table = VersionedTable(ticks.sparkSession, table_path)
    published = table.read()
    ticks = with_nanosecond_times(ticks)
    with workspace(ticks.sparkSession) as stage:
        latest_corrections = stage(get_latest_corrections(corrections))
        affected = stage(_find_affected_hours(ticks, corrections, latest_corrections))

        # A min or max cannot be retracted incrementally, so re-aggregate just the affected hours.
        # They are safe to collect because there is at most one row per calendar hour.
        time_filter = build_period_pushdown_filter(
            "SaleDateTime", [hour for (hour,) in affected.collect()], HOUR
        )
        is_affected = floor_div("SaleDateTime", HOUR).eqNullSafe(F.col("Hour"))
        affected_ticks = ticks.where(time_filter).join(
            affected, is_affected, "left_semi"
        )
        restated = materialize(
            _summarize_restatement(affected_ticks, latest_corrections)
        )

        epoch_hour = F.unix_date("TradeDate") * 24 + F.col("HourOfDay")
        unaffected = published.join(
            affected, epoch_hour.eqNullSafe(F.col("Hour")), "left_anti"
        )
        non_empty_hours = restated.where(F.col("TickCount") > 0).select(
            *published.columns
        )
        table.replace(unaffected.union(non_empty_hours))
    return restated.where("Changed").drop("Changed")


def _find_affected_hours(
    ticks: DataFrame, corrections: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return each ``Hour`` that contains any version of a corrected tick.

    Superseded amendments are included, since an earlier restatement may have published them.
    """
    hour = floor_div("SaleDateTime", HOUR).alias("Hour")
    original_hours = (
        _filter_by_id_range(ticks, latest)
        .join(latest, "TickId", "left_semi")
        .select(hour)
    )
    return original_hours.union(
        corrections.where(F.col("Kind") == "AMEND").select(hour)
    ).distinct()


def _summarize_restatement(
    ticks: DataFrame, latest_corrections: DataFrame
) -> DataFrame:
    """Compute the original tick count and the corrected aggregates for each date and hour."""
    is_current = F.col("Superseded").isNull()
    originals = (
        deduplicate_ticks(ticks, "SaleDateTime", *MEASURES)
        .join(
            latest_corrections.select("TickId", F.lit(True).alias("Superseded")),
            "TickId",
            "left",
        )
        .select(
            "SaleDateTime",
            *(
                F.when(is_current, F.col(measure)).alias(measure)
                for measure in MEASURES
            ),
            F.lit(True).alias("Before"),
            is_current.alias("After"),
        )
    )
    amended = latest_corrections.select("Version.*").where(~F.col("Cancelled"))
    replacements = amended.select("SaleDateTime", *MEASURES, F.lit(False), F.lit(True))
    return (
        originals.union(replacements)
        .groupBy(trade_date(), trade_hour())
        .agg(
            F.count_if("Before").alias("OldTickCount"),
            F.count_if("After").alias("TickCount"),
            *summary_aggs(),
            F.bool_or(F.col("Before") != F.col("After")).alias("Changed"),
        )
    )
