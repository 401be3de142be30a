"""End-to-end tests for the hourly job using real files."""

import math
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from tests.tables import (
    get_file_mtimes,
    create_df,
    to_epoch_nanos,
    collect_sorted_rows,
    tick,
    write_file,
)
from tickloom import read_ticks, run_hourly_job, scan_parquet, summarize_by_hour
from tickloom.session import settings

HEADER = "HourOfDay,TotalSaleValue,TotalQuantity,MaxPrice,MinPrice\n"

# Five (time, price, quantity) sales across two dates, followed by their expected summary.
SALES = [
    ("2024-08-14 09:15:00", 25.5, 100.0),
    ("2024-08-14 09:45:00", 26.0, 200.0),
    ("2024-08-14 10:20:00", 26.5, 150.0),
    ("2024-08-14 10:45:00", 27.0, 300.0),
    ("2024-08-15 09:30:00", 27.5, 250.0),
]
EXPECTED_SUMMARY = [(9, 14625.0, 550.0, 27.5, 25.5), (10, 12075.0, 450.0, 27.0, 26.5)]
EXPECTED_SUMMARY_CSV = (
    HEADER + "9,14625.0,550.0,27.5,25.5\n10,12075.0,450.0,27.0,26.5\n"
)

TICKS = [tick(tick_id, *sale) for tick_id, sale in enumerate(SALES)]
SALE_TIMESTAMPS = pa.array(
    [datetime.fromisoformat(sale_time) for sale_time, _, _ in SALES]
)
TIME_COLUMNS = {
    "bigint": pa.array([to_epoch_nanos(sale_time) for sale_time, _, _ in SALES]),
    "text": pa.array([sale_time for sale_time, _, _ in SALES]),
    "digits": pa.array([str(to_epoch_nanos(sale_time)) for sale_time, _, _ in SALES]),
    **{
        f"{unit}-{zone}": SALE_TIMESTAMPS.cast(pa.timestamp(unit, zone))
        for unit in ("ns", "us", "ms")
        for zone in ("UTC", None)
    },
}


def write_sales(path, sale_times=TIME_COLUMNS["bigint"], **column_overrides):
    measures = {
        name: [row[name] for row in TICKS]
        for name in ("Price", "Quantity", "SaleValue")
    }
    columns = {"SaleDateTime": sale_times} | measures | column_overrides
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({k: v for k, v in columns.items() if v is not None}), path)
    return str(path)


def read_single_part_file(output_dir):
    (part_file,) = output_dir.glob("*.csv")
    return part_file.read_text()


@pytest.mark.parametrize("time_type", TIME_COLUMNS)
def test_all_timestamp_types_produce_same_csv(spark, tmp_path, time_type):
    input_path = write_sales(tmp_path / "in.parquet", TIME_COLUMNS[time_type])
    assert (
        collect_sorted_rows(run_hourly_job(spark, input_path, str(tmp_path / "out")))
        == EXPECTED_SUMMARY
    )
    assert read_single_part_file(tmp_path / "out") == EXPECTED_SUMMARY_CSV


@pytest.mark.parametrize(
    ("time_type", "hours"),
    [
        ("bigint", [19, 20]),
        ("us-UTC", [19, 20]),
        ("us-None", [9, 10]),
        ("text", [9, 10]),
    ],
)
def test_time_zone_converts_instants_but_not_naive_timestamps(
    spark, tmp_path, time_type, hours
):
    input_path = write_sales(tmp_path / "in.parquet", TIME_COLUMNS[time_type])
    zone = "Australia/Sydney"
    for ticks_df in (
        scan_parquet(spark, input_path),
        read_ticks(spark, input_path, zone=zone),
    ):
        assert [
            row[0] for row in collect_sorted_rows(summarize_by_hour(ticks_df, zone))
        ] == hours


def test_sums_reported_sale_value_without_recomputing(spark):
    ticks_df = create_df(
        spark, [tick(1, 1723629600000000000, 17.65, 476.0, SaleValue=8401.0)]
    )
    assert collect_sorted_rows(summarize_by_hour(ticks_df)) == [
        (10, 8401.0, 476.0, 17.65, 17.65)
    ]


def test_csv_distinguishes_null_from_nan_and_keeps_integer_hours(spark, tmp_path):
    ticks = [
        tick(1, 0, 1.0),
        tick(2, 0, math.nan),
        tick(3, 0, None),
        tick(4, None, None, -2.0),
    ]
    input_path = write_file(tmp_path / "in.parquet", ticks)
    output_path = tmp_path / "out.csv"
    run_hourly_job(spark, input_path, str(output_path), single_file=True)
    assert output_path.read_text() == HEADER + ",,-2.0,,\n0,NaN,3.0,NaN,1.0\n"


def test_decimal_and_integer_totals_preserve_precision(spark, tmp_path):
    sale_value = Decimal("9999999999999999.99")
    input_path = write_sales(
        tmp_path / "in.parquet",
        SaleValue=pa.array([sale_value] * 5, pa.decimal128(18, 2)),
        Quantity=pa.array([2**31 - 1] * 5, pa.int32()),
    )
    summary = collect_sorted_rows(
        run_hourly_job(spark, input_path, str(tmp_path / "out"))
    )
    assert summary[0][:3] == (9, 3 * sale_value, 3 * (2**31 - 1))


def test_reads_nanosecond_timestamps_losslessly_in_unconfigured_session(
    spark, tmp_path
):
    epoch_nanos = [-(2**62), -1, 0, 1723629599999999999, None]
    for zone in ("UTC", None):
        write_sales(
            tmp_path / f"{zone}.parquet",
            pa.array(epoch_nanos, pa.timestamp("ns", zone)),
        )
    ticks_df = scan_parquet(spark.newSession(), str(tmp_path))
    counts_df = ticks_df.groupBy("SaleDateTime").count()
    assert dict(counts_df.collect()) == dict.fromkeys(epoch_nanos, 2)


def test_merges_schemas_of_files_with_different_columns(spark, tmp_path):
    write_sales(tmp_path / "a.parquet", Price=None, Broker=["B1"] * 5)
    write_sales(tmp_path / "b.parquet", Symbol=["AAA"] * 5)
    ticks_df = scan_parquet(spark, f"{tmp_path.as_uri()}/*.parquet")
    actual_df = ticks_df.selectExpr("Price IS NOT NULL", "Broker", "Symbol").distinct()
    assert collect_sorted_rows(actual_df) == [(False, "B1", None), (True, None, "AAA")]


def test_rejects_files_with_conflicting_column_types(spark, tmp_path):
    input_paths = [
        write_sales(tmp_path / "a"),
        write_sales(tmp_path / "b", Price=[1] * 5),
    ]
    with pytest.raises(Py4JJavaError, match="CANNOT_MERGE_SCHEMAS"):
        run_hourly_job(spark, input_paths, str(tmp_path / "out"))


def test_overwrites_existing_output_directory(spark, tmp_path):
    input_path = write_sales(tmp_path / "in.parquet")
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "stale.csv").write_text("left over")
    for _ in range(2):
        run_hourly_job(spark, input_path, output_dir.as_uri())
        assert read_single_part_file(output_dir) == EXPECTED_SUMMARY_CSV


def test_single_file_output_creates_parent_directories_and_preserves_siblings(
    spark, tmp_path
):
    output_path = tmp_path / "new" / "with space" / "output.csv"
    run_hourly_job(
        spark,
        write_file(tmp_path / "none.parquet", []),
        str(output_path),
        single_file=True,
    )
    assert output_path.read_text() == HEADER

    sibling_path = output_path.with_name("notes.txt")
    sibling_path.write_text("keep me")
    run_hourly_job(
        spark, write_sales(tmp_path / "in.parquet"), str(output_path), single_file=True
    )
    assert output_path.read_text() == EXPECTED_SUMMARY_CSV
    assert sibling_path.read_text() == "keep me"
    assert sorted(output_path.parent.iterdir()) == [sibling_path, output_path]


def test_manually_edited_output_file_is_overwritten_and_readable(spark, tmp_path):
    input_path = write_sales(tmp_path / "in.parquet")
    output_path = tmp_path / "output.csv"
    for _ in range(2):
        output_path.write_text("edited")
        assert (
            collect_sorted_rows(
                run_hourly_job(spark, input_path, str(output_path), single_file=True)
            )
            == EXPECTED_SUMMARY
        )


def test_empty_input_writes_header_only(spark, tmp_path):
    input_path = write_file(tmp_path / "in.parquet", [])
    assert run_hourly_job(spark, input_path, str(tmp_path / "out")).collect() == []
    assert read_single_part_file(tmp_path / "out") == HEADER


@pytest.fixture(params=["true", "false"])
def with_and_without_adaptive_execution(spark, request):
    with settings(spark, {"spark.sql.adaptive.enabled": request.param}):
        yield


@pytest.mark.usefixtures("with_and_without_adaptive_execution")
@pytest.mark.parametrize("single_file", [False, True])
@pytest.mark.parametrize(
    ("changed", "zone", "message"),
    [
        (
            {"Price": None, "SaleValue": None},
            "UTC",
            "missing required columns: Price, SaleValue",
        ),
        (
            {"SaleDateTime": [1.5] * 5},
            "UTC",
            "SaleDateTime has unsupported type double",
        ),
        ({}, "Mars/Olympus", "Mars/Olympus"),
    ],
)
def test_failure_preserves_existing_output(
    spark, tmp_path, changed, zone, message, single_file
):
    input_path = write_sales(tmp_path / "in.parquet", **changed)
    results_dir = tmp_path / "results"
    existing_file = (
        results_dir / "out" if single_file else results_dir / "out" / "part.csv"
    )
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text(EXPECTED_SUMMARY_CSV)
    mtimes_before = get_file_mtimes(results_dir)
    with pytest.raises(Exception, match=message):
        run_hourly_job(
            spark, input_path, str(results_dir / "out"), zone, single_file=single_file
        )
    assert get_file_mtimes(results_dir) == mtimes_before


def test_rejects_output_that_overwrites_input_or_replaces_directory_with_file(
    spark, tmp_path
):
    input_path = write_sales(tmp_path / "data" / "in.parquet")
    with pytest.raises(ValueError, match="would replace the input"):
        run_hourly_job(spark, input_path, (tmp_path / "data").as_uri())
    (tmp_path / "folder").mkdir()
    with pytest.raises(IsADirectoryError):
        run_hourly_job(spark, input_path, str(tmp_path / "folder"), single_file=True)


@pytest.mark.parametrize("source", ["g/*/in.parquet", "g/{2023,2024}", "g"])
def test_rejects_overlapping_input_and_output_paths(spark, tmp_path, source):
    write_sales(tmp_path / "g" / "2024" / "in.parquet")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="would replace the input"):
        run_hourly_job(spark, f"{tmp_path}/{source}", f"{tmp_path}/g/2024")
    assert get_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("single_file", [False, True])
def test_output_names_with_special_characters_round_trip_or_fail_fast(
    spark, tmp_path, single_file
):
    def run_job(output_name):
        return run_hourly_job(
            spark, input_path, f"{tmp_path}/{output_name}", single_file=single_file
        )

    input_path = write_sales(tmp_path / "in.parquet")
    for invalid_name in ("_out.csv", ".out.csv", "out-2024-10-01T09:00.csv"):
        with pytest.raises(ValueError, match="output's name"):
            run_job(invalid_name)
    assert len(get_file_mtimes(tmp_path)) == 1
    assert [collect_sorted_rows(run_job("{a,b}/out[1]*.csv")) for _ in range(2)] == [
        EXPECTED_SUMMARY
    ] * 2
