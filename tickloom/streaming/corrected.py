"""A streaming hour-of-day summary that reflects trade amendments and cancellations.

All tick versions are appended to a log partitioned by ID block, with partial aggregates per block.
Each micro-batch recomputes the affected blocks, then merges all blocks into the published summary.
Values are never subtracted, so a cancelled high or a huge erroneous value leaves no residual error.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.measures import summary_aggs_with_count, merge_summary_aggs
from tickloom.operators.cleaning import trade_hour
from tickloom.operators.corrections import (
    corrected_versions,
    get_effective_versions,
    original_versions,
)
from tickloom.sinks.versioned import ChangeId, VersionedTable
from tickloom.streaming.logs import IdLog
from tickloom.streaming.runtime import start_foreach_batch


def start_corrected_summary(
    ticks: DataFrame, corrections: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a summary of the effective tick versions. A correction may arrive before its tick."""
    spark = ticks.sparkSession
    version_log = IdLog(spark, f"{folder}/versions", "TickId")
    block_table = VersionedTable(spark, f"{folder}/blocks")
    summary_table = VersionedTable(spark, f"{folder}/summary")

    def process_batch(batch_df: DataFrame, change: ChangeId) -> None:
        new_df, history_df, affected_blocks = version_log.append(
            batch_df, change.sequence
        )
        block_aggs_df = (
            get_effective_versions(new_df.union(history_df), "Block")
            .select("Block", "Version.*")
            .where(~F.col("Cancelled"))
            .groupBy("Block", trade_hour())
            .agg(*summary_aggs_with_count())
        )
        if block_table.version:
            block_aggs_df = block_aggs_df.union(
                block_table.read().where(~F.col("Block").isin(affected_blocks))
            )
        block_table.replace(block_aggs_df.hint("rebalance"), change=change)
        summary_table.replace(
            block_table.read().groupBy("HourOfDay").agg(*merge_summary_aggs()),
            change=change,
        )

    versions_df = original_versions(ticks).unionByName(corrected_versions(corrections))
    without_symbol_df = versions_df.withColumn(
        "Version", F.col("Version").dropFields("Symbol")
    )
    return start_foreach_batch(without_symbol_df, process_batch, folder, every)


def read_corrected_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the summary as of the latest completed micro-batch."""
    return VersionedTable(spark, f"{folder}/summary").read()
