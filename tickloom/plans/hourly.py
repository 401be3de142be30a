"""Reports that run the hourly summary and the hourly job on each input format."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.summaries import summarize_by_hour
from tickloom.filesystem import as_uri
from tickloom.functions.times import UTC
from tickloom.jobs.backfill import backfill, read_backfill
from tickloom.jobs.hourly import run_hourly_job
from tickloom.scratch import new_scratch_path
from tickloom.sources.loads import compute_load_boundaries
from tickloom.sources.parquet import read_table, table_path

# The default time zone for reports that do not use UTC.
HOME_ZONE = "Australia/Sydney"


def hourly_summary(spark: SparkSession, data_dir: str, zone: str = UTC) -> DataFrame:
    """Summarize traded value, volume and price range by hour of day.

    Shows when in the day the market is active, without writing an output file.
    """
    return summarize_by_hour(read_table(spark, data_dir, "ticks"), zone)


def hourly_job_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job as on a cluster, reading from a URI and writing a CSV directory.

    A directory is the layout that object stores and other Spark jobs expect.
    """
    ticks_uri = as_uri(spark, table_path(data_dir, "ticks"))
    return run_hourly_job(spark, ticks_uri, new_scratch_path(spark, "hourly"))


def hourly_job_csv_file(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Run the hourly job in a local time zone and write a single named CSV file.

    A single file suits spreadsheets and email attachments.
    """
    output_path = f"{new_scratch_path(spark, 'hourly')}/output.csv"
    return run_hourly_job(
        spark, table_path(data_dir, "ticks"), output_path, zone, single_file=True
    )


def hourly_job_merged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job over current and legacy files with different schemas.

    Schema merging avoids rewriting the archive whenever the feed adds or drops a column.
    """
    input_paths = [table_path(data_dir, name) for name in ("ticks", "ticks_legacy")]
    return run_hourly_job(spark, input_paths, new_scratch_path(spark, "hourly"))


def hourly_job_text_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job on ticks whose sale times are strings.

    Unparseable times are grouped into a separate row instead of failing the job.
    """
    return run_hourly_job(
        spark, table_path(data_dir, "ticks_text"), new_scratch_path(spark, "hourly")
    )


def hourly_job_timestamp_input(
    spark: SparkSession, data_dir: str, zone: str = HOME_ZONE
) -> DataFrame:
    """Run the hourly job in a local time zone on native timestamps and decimal amounts.

    Totals keep full precision for accounting reconciliation.
    """
    output_path = new_scratch_path(spark, "hourly")
    return run_hourly_job(spark, table_path(data_dir, "ticks_typed"), output_path, zone)


def hourly_job_backfill_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hourly job for every market and date in two passes, older half first.

    The second pass skips the runs that the first pass recorded in the ledger.
    """
    ticks = read_table(spark, data_dir, "ticks")
    output_dir = new_scratch_path(spark, "backfill")
    for midpoint in compute_load_boundaries(ticks, 2):
        backfill(ticks, output_dir, before=midpoint.date())
    backfill(ticks, output_dir)
    return read_backfill(spark, output_dir)
