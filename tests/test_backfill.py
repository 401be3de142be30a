"""Tests that a backfill can be interrupted at any point and resumes with only the pending runs."""

from datetime import date

import pytest

from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import get_file_mtimes, create_df, collect_sorted_rows, tick
from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.jobs import backfill as job
from tickloom.jobs.backfill import backfill, read_completed_runs, read_backfill


@pytest.fixture
def ticks(spark):
    sales = [
        ("M1", "2024-10-01 09:00"),
        ("M1", "2024-10-01 10:00"),
        ("M2", "2024-10-01 23:59"),
        ("M1", "2024-10-02 00:00"),
        ("M1", None),
        *(
            (market, "2024-10-02 09:00")
            for market in (None, "", "m1", "no-market", "../" * 200)
        ),
    ]
    return create_df(
        spark, [tick(1, sale_time, Market=market) for market, sale_time in sales]
    )


def compute_expected_summary(ticks_df):
    return summarize_by_date_and_hour(ticks_df, "Market").drop("TickCount")


def test_backfill_skips_completed_runs_and_is_idempotent(ticks, tmp_path):
    spark = ticks.sparkSession
    output_dir = str(tmp_path)
    assert read_backfill(spark, output_dir).isEmpty()
    assert backfill(ticks, output_dir, before=date(2024, 10, 2)) == 2
    completed_runs_df = read_completed_runs(spark, output_dir).drop("FinishedAt")
    assert collect_sorted_rows(completed_runs_df) == [
        ("M1", "2024-10-01"),
        ("M2", "2024-10-01"),
    ]
    (part_file,) = tmp_path.glob("summaries/RunMarket=M1/RunDate=2024-10-01/*.csv")
    assert part_file.read_text().startswith("Market,TradeDate,HourOfDay,")
    initial_mtimes = get_file_mtimes(tmp_path / "summaries")

    assert backfill(ticks, output_dir) == 7
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert_same_rows(read_backfill(spark, output_dir), compute_expected_summary(ticks))

    final_mtimes = get_file_mtimes(tmp_path)
    assert backfill(ticks, output_dir) == 0
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_adjacent_date_ranges_process_each_run_once(ticks, tmp_path):
    assert backfill(ticks, str(tmp_path), since=date(2024, 10, 2)) == 7
    assert backfill(ticks, str(tmp_path), before=date(2024, 10, 2)) == 2
    assert_same_rows(
        read_backfill(ticks.sparkSession, str(tmp_path)),
        compute_expected_summary(ticks),
    )


def test_runs_interrupted_before_ledger_commit_are_recomputed(ticks, tmp_path):
    with stopped_at(job, "_enter_in_ledger"), pytest.raises(RuntimeError):
        backfill(ticks, str(tmp_path))
    (part_file,) = tmp_path.glob("summaries/RunMarket=M2/*/*.csv")
    part_file.write_text("Market,Tra")

    assert backfill(ticks, str(tmp_path)) == 9
    assert_same_rows(
        read_backfill(ticks.sparkSession, str(tmp_path)),
        compute_expected_summary(ticks),
    )


def test_interrupted_backfill_preserves_completed_runs(ticks, tmp_path):
    with stopped_at(job, "_write_runs", call=2), pytest.raises(RuntimeError):
        backfill(ticks, str(tmp_path), dates_per_step=1)
    completed_mtimes = get_file_mtimes(tmp_path / "summaries" / "RunMarket=M2")

    assert backfill(ticks, str(tmp_path), dates_per_step=1) == 7
    assert (
        completed_mtimes
        and completed_mtimes.items() <= get_file_mtimes(tmp_path).items()
    )
    assert_same_rows(
        read_backfill(ticks.sparkSession, str(tmp_path)),
        compute_expected_summary(ticks),
    )
