"""Batch and streaming analytics for stock trade ticks, on any Spark session.

The exports below cover the hourly job. See the README for the rest of the package.
"""

from tickloom.analytics.summaries import summarize_by_hour
from tickloom.jobs.hourly import run_hourly_job
from tickloom.operators.decode import decode_sale_time, preview, with_hour_of_day
from tickloom.sinks.csv import write_csv, write_csv_file, write_csv_report
from tickloom.sinks.parquet import write_parquet
from tickloom.sources.parquet import read_ticks, scan_parquet

__all__ = [
    "decode_sale_time",
    "preview",
    "read_ticks",
    "run_hourly_job",
    "scan_parquet",
    "summarize_by_hour",
    "with_hour_of_day",
    "write_csv",
    "write_csv_file",
    "write_csv_report",
    "write_parquet",
]
