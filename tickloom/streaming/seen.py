"""Deduplicate a feed, regardless of how late the duplicates arrive.

``dropDuplicates`` would keep every ID in executor state indefinitely, and it shuffles all
duplicates of a key to one task. Instead, IDs are logged in Parquet as packed sets, 64 per row, and
each batch reads only the log blocks that cover its own IDs.
"""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.copies import deduplicate_full_rows
from tickloom.operators.id_sets import is_in_packed_set, pack_ids
from tickloom.streaming.logs import IdLog


class SeenTicks:
    """Tracks every ``TickId`` received by the job in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._log = IdLog(spark, f"{folder}/seen", "Word", ids_per_row=64)

    def admit(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's tick IDs and return its previously unseen ticks, deduplicated."""
        seen_ids = self._log.append(
            pack_ids(batch, "TickId").drop("Rows"), batch_id
        ).earlier
        deduplicated = deduplicate_full_rows(batch).drop("Rows")
        return deduplicated.join(seen_ids, is_in_packed_set("TickId"), "left_anti")
