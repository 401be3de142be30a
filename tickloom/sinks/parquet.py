"""Interoperable Parquet output and helpers for date partition names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.filesystem import escape_glob
from tickloom.session import settings
from tickloom.sinks.staging import ready_to_replace

# The value Spark uses for a null date in a partition path.
NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def write_parquet(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` and return the written table.

    Timestamps are stored as 64-bit microseconds rather than Spark's legacy INT96. Partitioned
    output is rebalanced first: small partitions get one file each, and skewed partitions are
    split across tasks.
    """
    spark = df.sparkSession
    timestamp_conf = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    with settings(spark, timestamp_conf), ready_to_replace(df, folder) as staged_df:
        rebalanced_df = (
            staged_df.hint("rebalance", *partition_by) if partition_by else staged_df
        )
        writer = rebalanced_df.write.option("partitionOverwriteMode", "static")
        writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(escape_glob(folder))


def collect_partition_dates(*date_cols: Column | str) -> Column:
    """Return a ``Days`` aggregate of the distinct dates, formatted as partition values.

    Dates have low cardinality, so the result stays small. Pass it to ``DataFrame.observe`` to
    find the partitions affected by a write without a second scan.
    """
    dates = F.array_distinct(F.flatten(F.collect_set(F.array(*date_cols))))
    values = F.transform(
        dates, lambda day: F.coalesce(day.cast("string"), F.lit(NULL_DATE_PARTITION))
    )
    return values.alias("Days")
