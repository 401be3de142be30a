"""Append-only Parquet logs that let streaming jobs look up rows from earlier micro-batches.

Both logs are plain partitioned tables, ``<path>/<column>=<value>/Batch=<number>/``. Lookups read
explicit partition paths to avoid listing the full history. Appends are idempotent: a batch retried
after a failure overwrites only its own partitions.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import filesystem
from tickloom.sources.parquet import empty_table

# A batch may have only a few files. Small row groups preserve read parallelism, and small pages
# let a filter on a sorted column skip most of a file.
SMALL_ROW_GROUPS = {
    "parquet.block.row.count.limit": 125_000,
    "parquet.page.row.count.limit": 2_000,
}

BLOCK_IDS_SETTING = "spark.tickloom.idsPerBlock"
_BLOCK_IDS_RANGE = 2**12, 2**24
# Block numbers wrap around, which bounds the partition count even when IDs are sparse.
_NUM_BLOCKS = 65_521


@dataclass(frozen=True)
class DateLog:
    """An append-only log partitioned by ``TradeDate``."""

    spark: SparkSession
    path: str

    def append(self, df: DataFrame, batch_id: int, *sort_cols: str) -> None:
        """Append a batch, sorting each file by ``sort_cols``."""
        _write_batch(df, self.path, "TradeDate", batch_id, *sort_cols)

    def read(self, schema: StructType, dates: Collection[str]) -> DataFrame:
        """Read the given date partitions, skipping any that do not exist."""
        partition_paths = (f"{self.path}/TradeDate={day}" for day in dates)
        existing_paths = (
            path for path in partition_paths if filesystem.is_folder(self.spark, path)
        )
        return _read_partitions(self.spark, self.path, schema, existing_paths).drop(
            "Batch"
        )


class LoggedBatch(NamedTuple):
    """A stored batch and the earlier rows in the same ``blocks``, both with a ``Block`` column."""

    arrived: DataFrame
    earlier: DataFrame
    blocks: list[int]


@dataclass(frozen=True)
class IdLog:
    """An append-only log partitioned into blocks of consecutive bigint IDs.

    IDs follow arrival order, so a batch spans a few recent blocks, and an old ID adds one more.
    Block size roughly matches the first batch, unless ``BLOCK_IDS_SETTING`` is set beforehand.
    """

    spark: SparkSession
    path: str
    id_column: str
    ids_per_row: int = 1

    def append(self, df: DataFrame, batch_id: int) -> LoggedBatch:
        """Append a batch and return it along with the earlier rows in the affected blocks."""
        block_expr = F.pmod(
            F.shiftright(self.id_column, self._block_bits(df)), F.lit(_NUM_BLOCKS)
        )
        df = df.withColumn("Block", block_expr)
        observation = Observation()
        rebalanced_df = df.hint("rebalance", "Block")
        observed_df = rebalanced_df.observe(
            observation, F.collect_set("Block").alias("Blocks")
        )
        _write_batch(observed_df, self.path, "Block", batch_id)
        affected_blocks = observation.get["Blocks"]
        partition_paths = (f"{self.path}/Block={block}" for block in affected_blocks)
        log_df = _read_partitions(self.spark, self.path, df.schema, partition_paths)
        batch_col = F.col("Batch")
        new_df = log_df.where(batch_col == batch_id)
        history_df = log_df.where(batch_col < batch_id)
        return LoggedBatch(
            new_df.drop("Batch"), history_df.drop("Batch"), affected_blocks
        )

    def _block_bits(self, df: DataFrame) -> int:
        """Return how many low-order ID bits vary within a block. Computed once and persisted."""
        metadata_path = f"{self.path}/_block_bits"
        if not filesystem.exists(self.spark, metadata_path):
            min_ids, max_ids = _BLOCK_IDS_RANGE
            configured_size = self.spark.conf.get(BLOCK_IDS_SETTING, None)
            ids_per_block = int(
                configured_size
                or min(max(df.count() * self.ids_per_row, min_ids), max_ids)
            )
            bits = ((ids_per_block - 1) // self.ids_per_row).bit_length()
            filesystem.write_text_atomic(self.spark, metadata_path, str(bits))
        return int(filesystem.read_text(self.spark, metadata_path))


def _write_batch(
    df: DataFrame, path: str, partition_col: str, batch_id: int, *sort_cols: str
) -> None:
    sorted_df = df.withColumn("Batch", F.lit(batch_id)).sortWithinPartitions(
        partition_col, "Batch", *sort_cols
    )
    writer = sorted_df.write.options(
        **SMALL_ROW_GROUPS, partitionOverwriteMode="dynamic"
    )
    writer.parquet(path, mode="overwrite", partitionBy=[partition_col, "Batch"])


def _read_partitions(
    spark: SparkSession, path: str, schema: StructType, folders: Iterable[str]
) -> DataFrame:
    schema = StructType(list(schema)).add("Batch", "long")
    folders = sorted(folders)
    if not folders:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*folders)[schema.names]
    )
