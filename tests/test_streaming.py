"""Streaming results do not depend on arrival order, batch boundaries, failures or restarts."""

import math
import os
import shutil
from dataclasses import dataclass, field
from datetime import datetime
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from tests.tables import (
    get_file_mtimes,
    create_df,
    to_epoch_nanos,
    make_correction,
    make_quote,
    collect_sorted_rows,
    tick,
    write_file,
)
from tickloom.session import settings
from tickloom.sinks.versioned import VersionedTable
from tickloom.streaming import feed
from tickloom.streaming.bars import read_late_trades
from tickloom.streaming.catalog import STREAMING_JOBS, StreamingJob
from tickloom.streaming.logs import BLOCK_IDS_SETTING, DateLog, IdLog
from tickloom.streaming.replay import replay

# Maps each job to the report defining its expected result and the final write of a micro-batch.
JOBS = {
    "hourly-summary": ("stream_hourly_summary", (feed, "write_csv_file")),
    "archive": ("stream_archive_ticks", (DateLog, "append")),
    "feed-delay": ("stream_feed_delay", (VersionedTable, "replace")),
    "bars": ("stream_five_minute_bars", (VersionedTable, "replace")),
    "price-board": ("stream_latest_prices", (VersionedTable, "replace")),
    "bursts": ("stream_trading_bursts", (VersionedTable, "replace")),
    "quote-alerts": ("stream_trades_outside_quotes", (VersionedTable, "replace")),
    "corrected-summary": ("stream_corrected_summary", (VersionedTable, "replace", 2)),
}


@dataclass
class StreamingJobHarness:
    """Test harness that writes input files to a streaming job's inbox and runs the job."""

    spark: SparkSession
    job: StreamingJob
    folder: Path
    deliveries: count = field(default_factory=count)

    def deliver(self, **rows: list[dict]) -> None:
        delivery_id = next(self.deliveries)
        for feed_name in self.job.feeds:
            inbox = self.folder / "inbox" / feed_name
            write_file(inbox / "_incomplete", rows.get(feed_name, []), feed_name)
            (inbox / "_incomplete").rename(inbox / f"{delivery_id}.parquet")

    def start(self, every: str | None = None):
        return self.job.start_on(
            self.spark, f"{self.folder}/inbox", str(self.folder), every
        )

    def run(self, **rows: list[dict]) -> DataFrame:
        """Write any ``rows`` to the inbox, process all available input, and return the result."""
        if rows:
            self.deliver(**rows)
        self.start().awaitTermination()
        return self.job.read(self.spark, str(self.folder))

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit files to simulate a crash between its writes and its commit."""
        for name in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / name).unlink()


@pytest.fixture
def rig_for(spark, tmp_path):
    return lambda name: StreamingJobHarness(spark, STREAMING_JOBS[name], tmp_path)


def test_stale_checkpoint_is_rejected(rig_for):
    harness = rig_for("archive")
    harness.run(ticks=[tick(1, 0)])
    shutil.copytree(harness.folder / "checkpoint", harness.folder / "backup")
    harness.run(ticks=[tick(2, 0)])
    (harness.folder / "checkpoint").rename(harness.folder / "mislaid")
    (harness.folder / "backup").rename(harness.folder / "checkpoint")
    with pytest.raises(RuntimeError, match="missing or out of date"):
        harness.run(ticks=[tick(3, 0)])


def test_running_job_updates_csv_output(rig_for):
    harness = rig_for("hourly-summary")
    harness.deliver(ticks=[tick(1, "2024-10-01 09:00")])
    query = harness.start(every="50 milliseconds")
    try:
        query.processAllAvailable()
        harness.deliver(ticks=[tick(2, "2020-01-01 09:30", 12.0)])
        query.processAllAvailable()
    finally:
        query.stop()
    (part_file,) = harness.folder.glob("summary/*.csv")
    assert part_file.read_text().splitlines()[1:] == ["9,22.0,2.0,12.0,10.0"]


def test_file_with_old_modification_time_is_processed(rig_for):
    harness = rig_for("hourly-summary")
    harness.run(ticks=[tick(1, 0)])
    harness.deliver(ticks=[tick(2, 0)])
    os.utime(harness.folder / "inbox" / "ticks" / "1.parquet", (10**9, 10**9))
    assert harness.run().first()["TotalQuantity"] == 2


def test_live_stream_resumes_from_replayed_history(rig_for):
    harness = rig_for("price-board")
    history = [tick(n, f"2024-10-01 0{n}:00") for n in range(4)]
    replay(
        harness.job,
        {"ticks": create_df(harness.spark, history)},
        str(harness.folder),
        loads=2,
    )
    latest_prices = harness.run(
        ticks=[*history[:1] * 2000, tick(9, "2024-10-01 09:00")]
    )
    assert collect_sorted_rows(latest_prices.select("LastTickId", "DayQuantity")) == [
        (9, 5.0)
    ]


def test_archive_writes_date_partitioned_parquet_and_deduplicates(rig_for):
    harness = rig_for("archive")
    ticks = [tick(1, 1723629599999999999, Conditions=["X"])] * 2
    harness.run(ticks=ticks)
    assert harness.run(ticks=ticks).count() == 1
    (part_file,) = harness.folder.glob("archive/TradeDate=2024-08-14/*/*.parquet")
    (stored,) = pq.ParquetFile(part_file).read().to_pylist()
    assert stored["SaleDateTime"] == datetime(2024, 8, 14, 9, 59, 59, 999999)
    assert stored["Conditions"] == ["X"]


def test_only_trades_over_ten_minutes_late_are_quarantined_without_duplicates(rig_for):
    harness = rig_for("bars")
    on_time = tick(1, "2024-10-01 09:00", ReceivedAt=datetime(2024, 10, 1, 9, 10))
    late = tick(2, "2024-10-01 09:00", ReceivedAt=datetime(2024, 10, 1, 9, 10, 0, 1))
    harness.run(ticks=[late, tick(3, "2024-10-09 09:00")])
    bars = harness.run(ticks=[on_time, late]).select("BarStart", "TradeCount")
    assert collect_sorted_rows(bars) == [
        (datetime(2024, 10, 1, 9), 1),
        (datetime(2024, 10, 9, 9), 1),
    ]
    assert collect_sorted_rows(
        read_late_trades(harness.spark, str(harness.folder)).select("TickId")
    ) == [(2,)]

    mtimes_before = get_file_mtimes(harness.folder / "bars")
    harness.run(ticks=[late | {"TickId": 4}])
    assert get_file_mtimes(harness.folder / "bars") == mtimes_before


def test_late_trade_merges_two_bursts_across_midnight(rig_for):
    harness = rig_for("bursts")
    assert (
        harness.run(
            ticks=[tick(1, "2024-10-01 23:59:00"), tick(2, "2024-10-02 00:01")]
        ).count()
        == 2
    )
    (burst,) = harness.run(ticks=[tick(3, "2024-10-02 00:00")]).collect()
    assert burst[1:4] == (datetime(2024, 10, 1, 23, 59), datetime(2024, 10, 2, 0, 1), 3)


def test_late_quote_from_previous_day_retracts_alert(rig_for):
    harness = rig_for("quote-alerts")
    minute_before = to_epoch_nanos("2024-10-01 23:59:30")
    quotes = [
        make_quote(1, minute_before, 9.0, 9.5),
        make_quote(2, minute_before - 1, 9.0, 11.0),
    ]
    alerts = harness.run(ticks=[tick(1, "2024-10-02 00:00:30", 10.0)], quotes=quotes)
    assert collect_sorted_rows(alerts) == [(1, "AAA", 10.0, 1, 9.0, 9.5)]
    assert harness.run(quotes=[make_quote(3, minute_before, 9.5, 10.0)]).isEmpty()


def test_cancelling_extreme_and_non_finite_prices_restores_exact_totals(rig_for):
    harness = rig_for("corrected-summary")
    bad_prices = [1e300, math.nan, math.inf, -math.inf, 5e-324]
    ticks = [tick(i, 0, price) for i, price in enumerate([0.1, *bad_prices])]
    assert math.isnan(harness.run(ticks=ticks).first()["TotalSaleValue"])
    cancellations = [
        make_correction(i, "CANCEL", "2024-10-01", {"TickId": i}) for i in range(1, 6)
    ]
    assert collect_sorted_rows(harness.run(tick_corrections=cancellations)) == [
        (0, 1, 0.1, 1.0, 0.1, 0.1)
    ]


def test_id_log_read_cost_per_batch_does_not_grow_with_history(spark, tmp_path):
    log = IdLog(spark, str(tmp_path), "id")
    read_costs = []
    with settings(spark, {BLOCK_IDS_SETTING: "128"}):
        for batch_id in range(30):
            # Besides its own ID range, each batch includes one old ID and one previously unseen ID.
            extra_ids_sql = (
                f"VALUES ({128 * (batch_id // 2) - 1}L), ({2**29 + 64 * batch_id}L)"
            )
            batch_df = (
                spark.range(128 * batch_id, 128 * (batch_id + 1))
                .union(spark.sql(extra_ids_sql))
                .coalesce(1)
            )
            files = log.append(batch_df, batch_id).earlier.inputFiles()
            row_counts = [
                pq.read_metadata(file.removeprefix("file://")).num_rows
                for file in files
            ]
            read_costs.append((len(files), sum(row_counts)))
    assert max(read_costs[15:]) == max(read_costs[:15]) == (6, 2 * 128 + 4)
    assert log.append(spark.range(0), 30).earlier.isEmpty()
    assert log.append(spark.range(1), 31).earlier.count() == 128 + 2
