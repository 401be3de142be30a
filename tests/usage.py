"""Helpers for collecting per-stage metrics from Spark's status store."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write bytes of the block's stages."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    stage_bytes = []
    sc.addJobTag(job_tag)
    try:
        yield stage_bytes
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    for stage_id in sorted({stage_id for job in jobs for stage_id in job.stageIds}):
        # Long-running sessions evict skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage_bytes.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )
