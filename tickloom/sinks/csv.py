"""CSV writers that produce either a folder of part files or a single named file."""

from pyspark.sql import DataFrame, DataFrameWriter

from tickloom import filesystem
from tickloom.sinks.staging import ready_to_replace
from tickloom.sources.csv import CSV_DIALECT

# Multiline CSV files are not splittable on read, so cap the number of rows per file.
ROWS_PER_EXPORT_FILE = 2_000_000

# Spark's default formats truncate to milliseconds. Its reader parses these without a format option.
_MICROSECOND_TIMESTAMP_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX",
}


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer configured for lossless CSV output."""
    return rows.write.mode("overwrite").options(
        **CSV_DIALECT, **_MICROSECOND_TIMESTAMP_FORMATS
    )


def write_csv(rows: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with a table of any size, in parallel. Each part file has a header."""
    with ready_to_replace(rows, folder) as staged_df:
        csv_writer(staged_df).option("maxRecordsPerFile", ROWS_PER_EXPORT_FILE).csv(
            folder
        )


def write_csv_report(rows: DataFrame, folder: str, *order_by: str) -> None:
    """Overwrite ``folder`` with one part file. Runs as a single task, so use only for summaries."""
    with ready_to_replace(rows, folder) as staged_df:
        single_partition_df = staged_df.repartition(1)
        if order_by:
            single_partition_df = single_partition_df.sortWithinPartitions(*order_by)
        csv_writer(single_partition_df).option("maxRecordsPerFile", 0).csv(folder)


def write_csv_file(rows: DataFrame, path: str, *order_by: str) -> None:
    """Write a summary to a single CSV file at ``path``, creating parent folders as needed.

    The file is staged in a hidden sibling folder and then renamed, so a failed run leaves the
    existing file intact.
    """
    spark = rows.sparkSession
    filesystem.require_readable_name(spark, path)
    if filesystem.is_folder(spark, path):
        raise IsADirectoryError(f"{path} is a folder, not a file")
    with filesystem.temporary_folder(
        spark, filesystem.parent(spark, path), "_staging"
    ) as staging_dir:
        report_dir = f"{staging_dir}/report"
        write_csv_report(rows, report_dir, *order_by)
        (part_file,) = filesystem.list_names(spark, report_dir)
        staged_path = filesystem.detach_checksum(spark, f"{report_dir}/{part_file}")
        filesystem.move(spark, staged_path, path, replace=True)
