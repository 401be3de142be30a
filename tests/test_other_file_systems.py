"""Jobs work on a non-local file system, tested with a Hadoop ViewFs mount table."""

import pytest

from tests.tables import collect_sorted_rows, tick, write_file
from tickloom import run_hourly_job
from tickloom.session import settings
from tickloom.streaming.catalog import STREAMING_JOBS


@pytest.fixture(scope="module")
def mounted(spark, tmp_path_factory):
    """Yield a local directory mounted at ``viewfs://ticks/data``."""
    local_dir = tmp_path_factory.mktemp("mounted")
    with settings(spark, {"fs.viewfs.mounttable.ticks.link./data": local_dir.as_uri()}):
        yield local_dir


@pytest.mark.parametrize(
    ("output", "single_file"), [("folder", False), ("file.csv", True)]
)
def test_hourly_job_writes_and_overwrites_output(spark, mounted, output, single_file):
    for price in (10.0, 12.0):
        write_file(mounted / "in.parquet", [tick(1, "2024-10-01 09:00", price)])
        paths = (f"viewfs://ticks/data/{name}" for name in ("in.parquet", output))
        summary = run_hourly_job(spark, *paths, single_file=single_file)
        assert collect_sorted_rows(summary) == [(9, price, 1.0, price, price)]


def test_stream_resumes_and_deduplicates_ticks(spark, mounted):
    job = STREAMING_JOBS["bars"]
    job_dir = "viewfs://ticks/data/job"
    for tick_id in (1, 2):
        write_file(
            mounted / "inbox" / "ticks" / f"{tick_id}.parquet",
            [tick(0, 0), tick(tick_id, 0)],
        )
        job.start_on(spark, "viewfs://ticks/data/inbox", job_dir).awaitTermination()
    assert collect_sorted_rows(job.read(spark, job_dir).select("TradeCount")) == [(3,)]
