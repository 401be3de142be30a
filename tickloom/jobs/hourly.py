"""The hourly job, which reads tick files and writes an hour-of-day summary as CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics.summaries import summarize_by_hour
from tickloom.filesystem import require_no_path_overlap
from tickloom.functions.times import UTC
from tickloom.sinks.csv import write_csv_file, write_csv_report
from tickloom.sources.csv import read_csv
from tickloom.sources.parquet import scan_parquet


def run_hourly_job(
    spark: SparkSession,
    input_paths: str | Sequence[str],
    output_path: str,
    zone: str = UTC,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Summarize Parquet ticks by hour of day in ``zone``, overwriting the CSV at ``output_path``.

    The output is a folder with one part file or, with ``single_file``, a plain file. Existing
    output is not modified until the summary has been computed. Returns a DataFrame backed by the
    written CSV.
    """
    paths = [input_paths] if isinstance(input_paths, str) else input_paths
    require_no_path_overlap(spark, paths, output_path)
    summary = summarize_by_hour(scan_parquet(spark, *paths), zone)
    write = write_csv_file if single_file else write_csv_report
    write(summary, output_path, "HourOfDay")
    return read_csv(spark, output_path, summary.schema)
