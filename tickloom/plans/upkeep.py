"""Plans for feed data quality checks and table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.analytics import gaps, quality
from tickloom.jobs import compaction, corrections
from tickloom.jobs.incremental import merge_load
from tickloom.scratch import new_scratch_path
from tickloom.sinks.versioned import VersionedTable
from tickloom.sources.loads import split_into_loads
from tickloom.sources.parquet import empty_table, read_table, read_tables

_ARCHIVE_LOADS = 5
_ARCHIVE_LISTING_SCHEMA = """
    TickId bigint, Symbol string, TradeDate date, SaleDateTime bigint, Price double,
    Quantity double, SaleValue double, FileName string
"""


def hourly_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge tick loads into a summary by symbol, date and hour, and return it.

    The cost of each merge scales with the size of the load rather than the full history.
    """
    table_path = new_scratch_path(spark, "summary")
    for load_index, load_df in enumerate(
        split_into_loads(read_table(spark, data_dir, "ticks"))
    ):
        merge_load(load_df, f"load-{load_index}", table_path)
    return VersionedTable(spark, table_path).read()


def apply_tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks after merging all amendments, cancellations and missed trades.

    The result is the exchange's final trade record.
    """
    ticks, corrections_df = read_tables(spark, data_dir, "ticks", "tick_corrections")
    table_path = new_scratch_path(spark, "ticks")
    corrections.store_ticks(ticks, table_path)
    corrections.merge_corrections(corrections_df, table_path)
    return corrections.read_stored_ticks(spark, table_path)


def hourly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recomputed aggregates for the published hours affected by corrections.

    Tells downstream consumers exactly which published values to replace.
    """
    ticks, corrections_df = read_tables(spark, data_dir, "ticks", "tick_corrections")
    table_path = new_scratch_path(spark, "published")
    corrections.publish_hours(ticks, table_path)
    return corrections.restate_hours(ticks, corrections_df, table_path)


def compact_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ticks in five loads, compact them, and return each tick with its file name.

    A few sorted files per date are much cheaper to list and scan than many small files.
    """
    ticks = read_table(spark, data_dir, "ticks")
    archive_path = new_scratch_path(spark, "archive")
    empty_df = empty_table(spark, _ARCHIVE_LISTING_SCHEMA)
    if ticks.isEmpty():
        return empty_df
    load_bucket = F.pmod(F.xxhash64("TickId"), F.lit(_ARCHIVE_LOADS))
    for load_index in range(_ARCHIVE_LOADS):
        compaction.append_load(ticks.where(load_bucket == load_index), archive_path)
    compaction.compact_archive(spark, archive_path)
    return compaction.read_archive(spark, archive_path).select(*empty_df.columns)


def missing_tick_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID ranges that were sent but never received, per feed session.

    Each row corresponds to one retransmission request.
    """
    return gaps.find_missing_id_ranges(
        *read_tables(spark, data_dir, "tick_receipts", "feed_sessions")
    )


def reconcile_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the deliveries declared by the sender with the data received.

    Identifies files to request again and files the sender never declared.
    """
    return quality.audit_deliveries(
        *read_tables(spark, data_dir, "ticks", "deliveries")
    )


def reconcile_sale_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported sale values with price times quantity, by market and date.

    Summaries use the reported value as is, so mismatches show where they are unreliable.
    """
    return quality.audit_sale_values(read_table(spark, data_dir, "ticks"))


def profile_tick_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of prices, quantities and sale values by arrival date.

    A sharp day-over-day shift shows when an upstream change occurred.
    """
    return quality.profile_measures(read_table(spark, data_dir, "ticks"))


def profile_quote_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid quotes by date and reason.

    The quote analyses drop these rows silently, so this report makes the loss visible.
    """
    return quality.profile_quotes(read_table(spark, data_dir, "quotes"))
