"""Replay recorded tables through the streaming jobs as incremental loads, in arrival order.

Use this to backfill a job before going live, or to test a change on real data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom import filesystem
from tickloom.functions.times import decode_nanos
from tickloom.sources.loads import compute_load_boundaries, load_number
from tickloom.streaming.catalog import StreamingJob
from tickloom.streaming.logs import SMALL_ROW_GROUPS


def replay(
    job: StreamingJob,
    recorded_feeds: Mapping[str, DataFrame],
    folder: str,
    loads: int = 3,
    columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Replay ``recorded_feeds`` in loads through the job in ``folder`` and return its result.

    All feeds are split at the same time boundaries. After each load, the job resumes from its
    checkpoint, processes the available data and stops, as it would under a scheduler. To copy less
    data, use ``columns`` to select each feed's columns. The temporary copies are deleted at the end.
    """
    spark = recorded_feeds["ticks"].sparkSession
    boundaries = compute_load_boundaries(recorded_feeds["ticks"], loads)
    with filesystem.temporary_folder(spark, folder, "replay") as temp_dir:
        staging_dir = f"{temp_dir}/waiting"
        input_dir = f"{temp_dir}/inbox"
        for feed in job.feeds:
            load_column = load_number(_arrival_time(feed), boundaries).alias("Load")
            with_load = recorded_feeds[feed].select(
                *(columns[feed] if columns else ["*"]), load_column
            )
            writer = with_load.write.options(**SMALL_ROW_GROUPS)
            writer.parquet(f"{staging_dir}/{feed}", partitionBy="Load")

        for load_index in range(len(boundaries) + 1):
            for feed in job.feeds:
                partition_dir = f"{staging_dir}/{feed}/Load={load_index}"
                if not filesystem.is_folder(spark, partition_dir):
                    recorded_feeds[feed].limit(0).write.parquet(partition_dir)
                filesystem.move(
                    spark,
                    partition_dir,
                    f"{input_dir}/{feed}/load-{load_index}",
                    replace=False,
                )
            job.start_on(spark, input_dir, folder).awaitTermination()
    return job.read(spark, folder)


def _arrival_time(feed: str) -> Column:
    """Return the feed's arrival time column. Quotes have none, so their event time is used."""
    if feed == "quotes":
        return decode_nanos("QuoteDateTime")
    return F.col({"ticks": "ReceivedAt", "tick_corrections": "IssuedAt"}[feed])
