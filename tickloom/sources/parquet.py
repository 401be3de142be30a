"""Batch readers for Parquet tick data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import filesystem
from tickloom.functions.times import UTC
from tickloom.operators.decode import decode_sale_time


def accept_nanosecond_timestamps(spark: SparkSession) -> None:
    """Configure the session to read Parquet nanosecond timestamps as bigints instead of failing.

    The setting is not restored because scans are lazy. It only affects files that Spark could not
    otherwise read.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")


def scan_parquet(
    spark: SparkSession, *paths: str, merge_schema: bool = True
) -> DataFrame:
    """Read Parquet files, folders or globs, by path or URI, into one DataFrame.

    Schemas are merged, with nulls for missing columns; conflicting column types raise an error.
    Schema merging reads every file footer up front, so disable it for large tables known to have
    a uniform schema.
    """
    if not paths:
        raise ValueError("at least one input path is required")
    accept_nanosecond_timestamps(spark)
    return spark.read.option("mergeSchema", merge_schema).parquet(*paths)


def read_ticks(spark: SparkSession, *paths: str, zone: str = UTC) -> DataFrame:
    """Read tick files, with ``SaleDateTime`` decoded to wall-clock time in ``zone``."""
    return decode_sale_time(scan_parquet(spark, *paths), zone)


def read_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet folders with an explicit schema, returning an empty DataFrame if none are given."""
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_struct = F.lit(None).cast(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return spark.range(0).select(null_struct.alias("Row")).select("Row.*").limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``, which may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_paths(spark: SparkSession, data_dir: str) -> list[str]:
    """List the paths of all tables in ``data_dir``."""
    names = filesystem.list_names(spark, data_dir)
    return [
        f"{data_dir.rstrip('/')}/{name}" for name in names if name.endswith(".parquet")
    ]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` without transforming it."""
    return scan_parquet(spark, table_path(data_dir, name), merge_schema=False)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
