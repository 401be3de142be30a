"""Tests that compaction writes a bounded number of sorted files and preserves all rows, even if interrupted."""

import math
from collections import Counter
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.tables import get_file_mtimes, create_df, tick
from tickloom.jobs import compaction
from tickloom.jobs.compaction import append_load, compact_archive, read_archive
from tickloom.plans.upkeep import compact_tick_archive
from tickloom.sources.parquet import read_table

FILE_ROWS = 40
TICKS = (
    awkward.generate_tables(seed=3, size=300)["ticks"]
    + [tick(9_999, "2024-10-05 09:00")] * 500
)


@pytest.fixture
def archive(spark, tmp_path):
    for load_index in range(3):
        append_load(create_df(spark, TICKS[load_index::3]).coalesce(1), str(tmp_path))
    return tmp_path


def assert_archive_matches(spark, archive_dir, expected_ticks):
    expected_df = create_df(spark, expected_ticks)
    assert_same_rows(
        read_archive(spark, str(archive_dir)).select(*expected_df.columns), expected_df
    )


def test_compaction_writes_few_sorted_files_per_partition_and_is_idempotent(
    spark, archive
):
    assert compact_archive(spark, str(archive), FILE_ROWS) > 1
    assert_archive_matches(spark, archive, TICKS)
    for partition_dir in archive.glob("TradeDate=*"):
        tables = (
            pq.ParquetFile(path).read(["Symbol", "SaleDateTime"])
            for path in partition_dir.glob("part-*")
        )
        keys_per_file = sorted(
            [
                [(value is not None, value) for value in row.values()]
                for row in table.to_pylist()
            ]
            for table in tables
        )
        row_count = sum(map(len, keys_per_file))
        assert len(keys_per_file) <= (
            1 if row_count <= FILE_ROWS else math.ceil(2 * row_count / FILE_ROWS)
        )
        assert max(map(len, keys_per_file)) <= FILE_ROWS
        assert all(
            max(keys) <= min(next_keys) for keys, next_keys in pairwise(keys_per_file)
        )

    mtimes_before = get_file_mtimes(archive)
    assert compact_archive(spark, str(archive), FILE_ROWS) == 0
    assert get_file_mtimes(archive) == mtimes_before


def test_rows_sorted_per_task_do_not_exceed_max_rows_per_file(spark, archive):
    compact_archive(spark, str(archive), FILE_ROWS)
    rows_by_task = Counter()
    for part_file in archive.glob("TradeDate=*/part-*"):
        rows_by_task[part_file.name.split("-")[1]] += pq.read_metadata(
            part_file
        ).num_rows
    assert rows_by_task.total() == len(TICKS)
    assert max(rows_by_task.values()) <= FILE_ROWS


def test_partition_corrupted_by_interruption_is_recovered_before_next_load(
    spark, archive
):
    with stopped_at(compaction, "_overwrite_from"), pytest.raises(RuntimeError):
        compact_archive(spark, str(archive), FILE_ROWS)
    next(archive.glob("TradeDate=2024-10-05/part-*")).write_bytes(b"")

    late_ticks = [tick(10_000, "2024-10-05 10:00")]
    append_load(create_df(spark, late_ticks), str(archive))
    compact_archive(spark, str(archive), FILE_ROWS)
    assert_archive_matches(spark, archive, TICKS + late_ticks)


def test_compaction_report_lists_all_ticks_with_one_file_per_date(spark, small_dir):
    report_df = compact_tick_archive(spark, small_dir)
    ticks_df = report_df.drop("TradeDate", "FileName")
    assert_same_rows(
        ticks_df, read_table(spark, small_dir, "ticks").select(*ticks_df.columns)
    )
    date_file_pairs = report_df.select("TradeDate", "FileName").distinct().collect()
    assert len(date_file_pairs) == len(dict(date_file_pairs))
