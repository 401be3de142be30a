"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Results that are used twice, or that feed a loop, are written there as Parquet. They survive the
loss of any executor, and Spark learns their true size, so it broadcasts them in a join only when
they are under ``spark.sql.autoBroadcastJoinThreshold``.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.filesystem import temporary_folder
from tickloom.session import runs_locally, settings

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Store = Callable[[DataFrame], DataFrame]

# A table's shuffle files are no longer needed once it has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not runs_locally(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tickloom"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for data that must outlive the current call."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back to truncate the lineage."""
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark, "intermediate"))


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the data back in ``spark`` and delete it on exit."""
    with temporary_folder(spark, get_shared_folder(spark), "staged") as temp_dir:
        yield _write_and_read(spark, rows, f"{temp_dir}/rows")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like :func:`materialize` whose tables are deleted on exit."""
    with temporary_folder(spark, get_shared_folder(spark), "workspace") as temp_dir:
        yield lambda df: _write_and_read(spark, df, f"{temp_dir}/{uuid.uuid4().hex}")


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
