"""Tests that the archive, export and quarantine jobs preserve all rows and values."""

import math
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from tests.awkward import EDGE_CASE_STRINGS, EDGE_CASE_TIMES
from tests.comparison import assert_same_rows
from tests.tables import get_file_mtimes, create_df, collect_sorted_rows, tick
from tickloom import decode_sale_time, write_csv
from tickloom.jobs.ingest import archive_ticks, export_ticks, quarantine_ticks
from tickloom.session import settings
from tickloom.sinks.parquet import NULL_DATE_PARTITION
from tickloom.sources.csv import read_csv
from tickloom.sources.parquet import read_table


def test_archive_is_partitioned_by_date_with_microsecond_timestamps(spark, tmp_path):
    ticks_df = create_df(
        spark, [tick(1, 1723629599999999999), tick(2, -1), tick(3, None)]
    )
    archive_df = archive_ticks(ticks_df, str(tmp_path))

    assert archive_df.columns == [*ticks_df.columns, "TradeDate"]
    partition_values = sorted(
        path.name.removeprefix("TradeDate=") for path in tmp_path.glob("TradeDate=*")
    )
    assert partition_values == ["1969-12-31", "2024-08-14", NULL_DATE_PARTITION]
    (part_file,) = tmp_path.glob("TradeDate=2024-08-14/*.parquet")
    stored_timestamps = pq.ParquetFile(part_file).read()["SaleDateTime"]
    assert stored_timestamps.type.unit == "us"
    assert stored_timestamps.to_pylist() == [
        datetime(2024, 8, 14, 9, 59, 59, 999999, UTC)
    ]
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_archive_overwrites_all_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        archive_ticks(create_df(spark, [tick(1, "2024-10-01")]), str(tmp_path))
        archive_df = archive_ticks(
            create_df(spark, [tick(2, "2024-10-02")]), str(tmp_path)
        )
    assert collect_sorted_rows(archive_df.select("TickId")) == [(2,)]


def test_csv_export_round_trips_edge_case_values(spark, tmp_path):
    # The malformed remarks are synthetic test data.
    remarks = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        " ",
        "\n",
        "\r",
        "\t",
        "null",
        "\ufeffx",
        "a\0b",
    ]
    remarks.append("é," * 600_000)
    prices = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        -0.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [tick(0, sale_time) for sale_time in EDGE_CASE_TIMES]
    rows += [tick(0, 0, Symbol=text, Remark=text) for text in remarks]
    rows += [tick(0, 0, price) for price in prices]
    ticks_df = create_df(
        spark, [row | {"TickId": tick_id} for tick_id, row in enumerate(rows)]
    )
    ticks_df = ticks_df.drop("Conditions")

    exported_df = export_ticks(ticks_df.repartition(3), tmp_path.as_uri())

    expected_df = decode_sale_time(ticks_df).replace("", None)
    assert [repr(row) for row in collect_sorted_rows(exported_df)] == [
        repr(row) for row in collect_sorted_rows(expected_df)
    ]
    headers = [
        part_file.read_bytes().split(b"\n")[0].decode()
        for part_file in tmp_path.glob("*.csv")
    ]
    assert headers == [",".join(ticks_df.columns)] * 3


def test_timestamps_and_decimals_round_trip_through_csv(spark, tmp_path, awkward_dir):
    reports_df = read_table(spark, awkward_dir, "ticks_typed").drop("Brokers")
    write_csv(reports_df, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path), reports_df.schema), reports_df.replace("", None)
    )


def test_nested_columns_are_exported_as_json(spark, tmp_path):
    ticks_df = create_df(spark, [tick(1, 0, Conditions=["X", None])])
    assert export_ticks(ticks_df, str(tmp_path)).first()["Conditions"] == '["X",null]'


def test_quarantine_routes_each_tick_unchanged_to_exactly_one_output(
    spark, tmp_path, awkward_dir
):
    ticks_df = read_table(spark, awkward_dir, "ticks")
    accepted_df, rejected_df = quarantine_ticks(
        ticks_df, f"{tmp_path}/accepted", f"{tmp_path}/rejected"
    )
    assert_same_rows(accepted_df.union(rejected_df.drop("Verdict")), ticks_df)
    rejection_reasons = {
        reason for (reason,) in rejected_df.select("Verdict").collect()
    }
    assert rejection_reasons == {
        "no_time",
        "bad_time",
        "bad_price",
        "bad_quantity",
        "bad_value",
    }


def test_quarantine_validates_arguments_before_writing(spark, tmp_path):
    ticks_df = create_df(spark, [tick(1, 0)])
    with pytest.raises(
        ValueError, match="missing required columns: Quantity, ReceivedAt"
    ):
        quarantine_ticks(
            ticks_df.drop("Quantity", "ReceivedAt"), f"{tmp_path}/a", f"{tmp_path}/b"
        )
    with pytest.raises(ValueError, match="would replace"):
        quarantine_ticks(ticks_df, f"{tmp_path}/a", f"{tmp_path}/a/b")
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize("write", [archive_ticks, export_ticks])
def test_task_failure_preserves_existing_output(spark, tmp_path, write):
    ticks_df = create_df(
        spark, [tick(1, "2024-10-01"), tick(2, "2024-10-02")]
    ).coalesce(1)
    write(ticks_df, str(tmp_path / "out"))
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(Exception, match="on purpose"):
        write(
            ticks_df.selectExpr("*", "string(raise_error('on purpose')) AS X"),
            f"{tmp_path}/out",
        )
    assert get_file_mtimes(tmp_path) == mtimes_before
