"""Table loads and corrections are atomic and idempotent, and rewrite only the affected data."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, run_sql
from tests.faults import stopped_at
from tests.tables import (
    get_file_mtimes,
    create_df,
    to_epoch_nanos,
    make_correction,
    collect_sorted_rows,
    tick,
)
from tickloom import filesystem
from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.jobs import corrections
from tickloom.jobs.incremental import merge_load
from tickloom.operators.cleaning import trade_date
from tickloom.plans.definitions import load_report_sql
from tickloom.sinks.versioned import ChangeId, VersionedTable
from tickloom.sources.loads import split_into_loads
from tickloom.sources.parquet import read_table, read_tables


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def create_dated_ticks_df(spark, *ticks):
    return create_df(spark, list(ticks)).select(
        "TickId", "Symbol", "Price", trade_date()
    )


def test_reader_snapshot_is_isolated_from_later_writes(spark, path):
    writer = VersionedTable(spark, path, "TradeDate")
    writer.replace(
        create_dated_ticks_df(
            spark, tick(1, "2024-10-01"), tick(2, "2024-10-02"), tick(3, None)
        )
    )
    snapshot = VersionedTable(spark, path).read()

    writer.replace(create_dated_ticks_df(spark, tick(4, "2024-10-02")), ["2024-10-02"])

    assert collect_sorted_rows(snapshot.select("TickId")) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(VersionedTable(spark, path).read().select("TickId")) == [
        (1,),
        (3,),
        (4,),
    ]
    (obsolete,) = writer.obsolete_folders()
    assert obsolete.endswith("Day=2024-10-02")


def test_invalid_writes_are_rejected_and_leave_table_unchanged(spark, path):
    writer, stale_writer = (VersionedTable(spark, path, "TradeDate") for _ in range(2))
    with pytest.raises(FileNotFoundError):
        writer.read()
    writer.replace(create_dated_ticks_df(spark, tick(1, "2024-10-01")))
    with pytest.raises(FileExistsError):
        stale_writer.replace(create_dated_ticks_df(spark, tick(2, "2024-10-01")))
    with pytest.raises(ValueError, match="not being replaced"):
        writer.replace(
            create_dated_ticks_df(spark, tick(3, "2024-10-01")), ["2024-10-02"]
        )
    assert collect_sorted_rows(VersionedTable(spark, path).read().select("TickId")) == [
        (1,)
    ]


def test_merge_rewrites_only_affected_partitions_and_skips_duplicate_change(
    spark, path
):
    table = VersionedTable(spark, path, "TradeDate")
    table.merge(
        create_dated_ticks_df(spark, tick(1, 0), tick(2, None)),
        change=ChangeId("feed", 0),
    )
    table.merge(create_dated_ticks_df(spark, tick(3, None)), change=ChangeId("feed", 1))
    table.merge(create_dated_ticks_df(spark, tick(4, 0)), change=ChangeId("feed", 0))
    assert collect_sorted_rows(table.read().select("TickId")) == [(1,), (2,), (3,)]
    assert len(table.obsolete_folders()) == 1


def test_merging_corrections_does_not_rewrite_ticks(spark, path, tmp_path):
    corrections.store_ticks(create_df(spark, [tick(i, 0) for i in range(500)]), path)
    mtimes_before = get_file_mtimes(tmp_path)
    amendments = [
        make_correction(i, "AMEND", "2024-10-02", tick(i, 0, 20.0)) for i in range(7)
    ]
    corrections.merge_corrections(
        create_df(spark, amendments, "tick_corrections"), path
    )
    written_files = [
        file for file, _ in get_file_mtimes(tmp_path).items() - mtimes_before.items()
    ]
    assert (
        sum(
            pq.read_metadata(f).num_rows
            for f in written_files
            if f.suffix == ".parquet"
        )
        == 7
    )


def test_incremental_loads_are_order_independent_and_idempotent(
    spark, awkward_dir, path
):
    loads = split_into_loads(read_table(spark, awkward_dir, "ticks"), 4)
    merged = [merge_load(loads[i], f"load-{i}", path) for i in (2, 0, 2, 3, 1, 0)]
    assert merged == [True, True, False, True, True, False]
    expected = run_sql(awkward_dir, load_report_sql("hourly_incremental_merge"))
    assert_same_rows(VersionedTable(spark, path).read(), expected)


def test_failed_merge_preserves_previous_summary(spark, path):
    first_load = create_df(
        spark, [tick(1, "2024-10-01 09:00"), tick(2, "2024-10-02 09:00")]
    )
    late_load = create_df(spark, [tick(3, "2024-10-01 09:30", 12.0)])
    merge_load(first_load, "first", path)
    with stopped_at(filesystem, "move"), pytest.raises(RuntimeError):
        merge_load(late_load, "late", path)
    before = VersionedTable(spark, path)
    assert_same_rows(before.read(), summarize_by_date_and_hour(first_load, "Symbol"))

    assert merge_load(late_load, "late", path)
    after = VersionedTable(spark, path)
    assert_same_rows(
        after.read(), summarize_by_date_and_hour(first_load.union(late_load), "Symbol")
    )
    assert (
        after.read(["2024-10-02"]).inputFiles()
        == before.read(["2024-10-02"]).inputFiles()
    )


def test_corrections_are_order_independent_and_idempotent(
    spark, awkward_dir, path, tmp_path
):
    ticks, tick_corrections = read_tables(
        spark, awkward_dir, "ticks", "tick_corrections"
    )
    corrections.store_ticks(ticks, path)
    for predicate in ("IssuedAt >= '2024-10-10'", "IssuedAt < '2024-10-10'"):
        assert corrections.merge_corrections(tick_corrections.where(predicate), path)
    expected = run_sql(awkward_dir, load_report_sql("apply_tick_corrections"))
    assert_same_rows(corrections.read_stored_ticks(spark, path), expected)

    mtimes_before = get_file_mtimes(tmp_path)
    assert not corrections.merge_corrections(tick_corrections, path)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_later_amendment_restores_cancelled_tick_with_new_timestamp(spark, path):
    def apply_corrections(*tick_corrections):
        corrections.merge_corrections(
            create_df(spark, list(tick_corrections), "tick_corrections"), path
        )
        return collect_sorted_rows(
            corrections.read_stored_ticks(spark, path).select("TickId", "SaleDateTime")
        )

    corrections.store_ticks(
        create_df(spark, [tick(1, "2024-10-01"), tick(1, "2024-10-01")]), path
    )
    assert (
        apply_corrections(make_correction(7, "CANCEL", "2024-10-03", {"TickId": 1}))
        == []
    )
    assert (
        apply_corrections(
            make_correction(8, "AMEND", "2024-10-02", tick(1, "2024-10-02"))
        )
        == []
    )
    assert apply_corrections(
        make_correction(6, "AMEND", "2024-10-04", tick(1, "2024-09-30"))
    ) == [(1, to_epoch_nanos("2024-09-30"))]


def test_existing_corrections_apply_to_late_arriving_ticks(spark, path):
    corrections.store_ticks(create_df(spark, [tick(1, 0), tick(2, 0)]), path)
    tick_corrections = [
        make_correction(1, "AMEND", "2024-10-02", tick(2, 0, 20.0)),
        make_correction(2, "CANCEL", "2024-10-02", {"TickId": 3}),
    ]
    corrections.merge_corrections(
        create_df(spark, tick_corrections, "tick_corrections"), path
    )
    corrections.store_ticks(
        create_df(spark, [tick(tick_id, 0) for tick_id in (1, 2, 3, 4, 4)]), path
    )
    stored = corrections.read_stored_ticks(spark, path).select("TickId", "Price")
    assert collect_sorted_rows(stored) == [(1, 10.0), (2, 20.0), (4, 10.0)]


def test_second_restatement_clears_hour_populated_by_first(spark, path):
    ticks = create_df(spark, [tick(1, "2024-10-01 09:00")])
    amendments = [
        make_correction(n, "AMEND", "2024-10-02", tick(1, f"2024-10-01 {n}:00"))
        for n in (10, 11)
    ]
    corrections.publish_hours(ticks, path)
    for received_amendments in (amendments[:1], amendments):
        restated = corrections.restate_hours(
            ticks, create_df(spark, received_amendments, "tick_corrections"), path
        )
    assert collect_sorted_rows(restated.select("HourOfDay", "TickCount")) == [
        (9, 0),
        (11, 1),
    ]
    assert collect_sorted_rows(
        VersionedTable(spark, path).read().select("HourOfDay")
    ) == [(11,)]


def test_restatement_upserts_only_affected_hours_and_deletes_empty_ones(spark, path):
    ticks = create_df(
        spark,
        [
            tick(1, "2024-10-01 09:00", 10.0),
            tick(2, "2024-10-01 09:30", 99.0),
            tick(3, "2024-10-01 10:00", 11.0),
            tick(4, "2024-10-01 11:00", 12.0),
        ],
    )
    tick_corrections = [
        make_correction(1, "CANCEL", "2024-10-02", {"TickId": 2}),
        make_correction(2, "AMEND", "2024-10-02", tick(3, "2024-10-01 12:00", 13.0)),
        make_correction(3, "REVIEW", "2024-10-02", {"TickId": 4}),
    ]
    corrections.publish_hours(ticks, path)
    restated = corrections.restate_hours(
        ticks, create_df(spark, tick_corrections, "tick_corrections"), path
    )

    counts = restated.select("HourOfDay", "OldTickCount", "TickCount")
    assert collect_sorted_rows(counts) == [(9, 2, 1), (10, 1, 0), (12, 0, 1)]
    published = (
        VersionedTable(spark, path).read().select("TradeDate", "HourOfDay", "MaxPrice")
    )
    day = date(2024, 10, 1)
    assert collect_sorted_rows(published) == [
        (day, 9, 10.0),
        (day, 11, 12.0),
        (day, 12, 13.0),
    ]
