"""Row-level reports that read, decode and store ticks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics.markets import with_local_time
from tickloom.functions.measures import MEASURES
from tickloom.jobs import ingest
from tickloom.operators import decode
from tickloom.plans.hourly import HOME_ZONE
from tickloom.scratch import new_scratch_path
from tickloom.sources.parquet import read_table, read_ticks, scan_parquet, table_path


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ticks with the sale time decoded to UTC wall-clock time.

    The starting point for ad hoc analysis, where raw nanoseconds are hard to read.
    """
    return read_ticks(spark, table_path(data_dir, "ticks"))


def scan_merged_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read current and legacy tick files with a merged schema, current columns first.

    Lets one query span a schema change; columns missing from a file are null.
    """
    current_cols = read_table(spark, data_dir, "ticks").columns
    paths = [table_path(data_dir, name) for name in ("ticks", "ticks_legacy")]
    merged_df = scan_parquet(spark, *paths)
    return merged_df.select(
        *current_cols, *(name for name in merged_df.columns if name not in current_cols)
    )


def format_sale_time(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Format each sale time as epoch seconds and as a local time string.

    For consumers that support neither nanoseconds nor timestamps.
    """
    formatted_df = decode.with_formatted_time(
        read_table(spark, data_dir, "ticks"), zone
    )
    return formatted_df.select("TickId", "EpochSeconds", "SaleDateTime")


def parse_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse sale time strings into timestamps and hours, or null if unparseable.

    The nulls identify the lines to report to the data provider.
    """
    ticks = read_ticks(spark, table_path(data_dir, "ticks_text"))
    return decode.with_hour_of_day(ticks).select("LineId", "SaleDateTime", "HourOfDay")


def tag_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's time and hour in its market's time zone.

    A market opens at the same local hour all year, but not at the same UTC hour.
    """
    ticks = read_table(spark, data_dir, "ticks")
    markets = read_table(spark, data_dir, "markets")
    localized_df = with_local_time(ticks, markets)
    return localized_df.select("TickId", "Market", "ZoneName", "LocalTime", "HourOfDay")


def preview_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest ticks with their raw and decoded times.

    A quick, deterministic check that a new source's times are in the expected unit.
    """
    ticks = read_table(spark, data_dir, "ticks").select(
        "TickId", "SaleDateTime", *MEASURES
    )
    return decode.preview(ticks).select("TickId", "RawTime", "SaleDateTime", *MEASURES)


def archive_ticks_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ticks to a Parquet archive partitioned by date and read them back.

    Standard timestamps make it readable by other tools, and date partitions enable pruning.
    """
    ticks = read_table(spark, data_dir, "ticks")
    archive_df = ingest.archive_ticks(ticks, new_scratch_path(spark, "archive"))
    return archive_df.select("TickId", "Symbol", "TradeDate", "SaleDateTime", *MEASURES)


def export_ticks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ticks and their remarks to CSV and read them back.

    A lossless export for systems that do not support Parquet.
    """
    ticks = read_table(spark, data_dir, "ticks")
    export_df = ticks.select("TickId", "Symbol", "SaleDateTime", *MEASURES, "Remark")
    return ingest.export_ticks(export_df, new_scratch_path(spark, "export"))


def unify_tick_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all four tick sources to one table with a unified schema and read it back.

    Downstream analyses then handle a single schema regardless of the source.
    """
    table_names = ("ticks", "ticks_legacy", "ticks_text", "ticks_typed")
    sources = {name: read_table(spark, data_dir, name) for name in table_names}
    return ingest.unify_schemas(sources, new_scratch_path(spark, "unified"))


def validate_ticks_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ticks into accepted and quarantine tables and return each validation result.

    A single NaN corrupts an hour's totals, so invalid rows are quarantined for inspection.
    """
    ticks = read_table(spark, data_dir, "ticks")
    output_dir = new_scratch_path(spark, "validated")
    valid_df, invalid_df = ingest.quarantine_ticks(
        ticks, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    )
    return invalid_df.select("TickId", "Verdict").union(
        valid_df.select("TickId", F.lit("ok"))
    )
