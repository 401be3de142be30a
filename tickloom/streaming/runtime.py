"""Start a streaming query that passes each micro-batch to a ``foreachBatch`` handler."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import filesystem
from tickloom.session import settings
from tickloom.sinks.versioned import ChangeId

# Spark's state store only holds small aggregates, and each state partition adds a task and several
# files per batch. Using few partitions does not reduce the parallelism of the upstream scan.
_STATE_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "4"}

# Records the ID of the query that wrote a folder's outputs and the last batch it started.
_PROGRESS_FILE = "progress.json"

_FILE_MANAGER_SETTING = "spark.sql.streaming.checkpointFileManagerClass"
_FILESYSTEM_CHECKPOINT_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, ChangeId], None],
    folder: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_handler`` with each micro-batch and its change ID.

    ``stream_df`` is unaggregated in ``append`` mode and aggregated in any other mode. After a
    failure, Spark retries the same batch with the same ID. A new checkpoint would reuse those IDs
    for different rows, so a folder whose original checkpoint is missing is rejected.
    """
    spark = stream_df.sparkSession
    _validate_checkpoint(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = json.dumps(
            {"query": _read_query_id(spark, folder), "batch": batch_id}
        )
        filesystem.write_text_atomic(
            spark, f"{folder}/{_PROGRESS_FILE}", progress, replace=True
        )
        batch_handler(batch, ChangeId("stream", batch_id))

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    state_conf = {} if output_mode == "append" else _STATE_PARTITIONS_CONF
    with settings(spark, state_conf | _checkpoint_conf(spark, folder)):
        return writer.start(checkpointLocation=f"{folder}/checkpoint")


def _read_query_id(spark: SparkSession, folder: str) -> str:
    return json.loads(filesystem.read_text(spark, f"{folder}/checkpoint/metadata"))[
        "id"
    ]


def _validate_checkpoint(spark: SparkSession, folder: str) -> None:
    if not filesystem.exists(spark, f"{folder}/{_PROGRESS_FILE}"):
        return
    progress = json.loads(filesystem.read_text(spark, f"{folder}/{_PROGRESS_FILE}"))
    required_files = "metadata", f"offsets/{progress['batch']}"
    is_complete = all(
        filesystem.exists(spark, f"{folder}/checkpoint/{name}")
        for name in required_files
    )
    if not is_complete or _read_query_id(spark, folder) != progress["query"]:
        raise RuntimeError(
            f"the checkpoint that wrote {folder} is missing or out of date; "
            "restore it, or build the job up again in a new folder"
        )


def _checkpoint_conf(spark: SparkSession, folder: str) -> dict[str, str]:
    """Select the FileSystem-based checkpoint manager for local disks, unless one is configured.

    On a mounted disk, Spark's default manager spawns several processes per file rename.
    """
    is_local = filesystem.is_on_local_disk(spark, folder)
    if is_local and not spark.conf.get(_FILE_MANAGER_SETTING, None):
        return {_FILE_MANAGER_SETTING: _FILESYSTEM_CHECKPOINT_MANAGER}
    return {}
