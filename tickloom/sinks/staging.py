"""Staging for overwrites, preserving existing output until its replacement is computed."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tickloom import filesystem


@contextmanager
def ready_to_replace(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Yield ``rows``, staged if needed so a read or compute failure cannot destroy existing output.

    Spark clears the target of an overwrite before computing the new data. If ``folder`` exists,
    the rows are first materialized in a hidden sibling folder. New outputs skip staging.
    """
    spark = rows.sparkSession
    filesystem.require_readable_name(spark, folder)
    if not filesystem.exists(spark, folder):
        yield rows
        return
    parent_dir = filesystem.parent(spark, folder)
    with filesystem.temporary_folder(spark, parent_dir, "_staging") as staging_dir:
        rows.write.parquet(f"{staging_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(
            filesystem.escape_glob(f"{staging_dir}/rows")
        )
