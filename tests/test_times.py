"""Timestamps decode exactly, regardless of input type or session settings."""

from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow as pa
import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tests.awkward import EDGE_CASE_TIMES
from tests.comparison import assert_same_rows
from tests.tables import EPOCH, create_df, collect_sorted_rows, tick
from tickloom import decode_sale_time, preview, with_hour_of_day
from tickloom.functions import times
from tickloom.operators.decode import with_formatted_time
from tickloom.session import settings

SYDNEY = "Australia/Sydney"


@pytest.fixture(
    params=[("UTC", "true"), ("America/Los_Angeles", "false"), (SYDNEY, "true")]
)
def any_session(spark, request):
    zone, ansi = request.param
    with settings(
        spark, {"spark.sql.session.timeZone": zone, "spark.sql.ansi.enabled": ansi}
    ):
        yield spark


def create_ticks_at_times(spark, *sale_times):
    return create_df(
        spark, [tick(tick_id, time) for tick_id, time in enumerate(sale_times)]
    )


def collect_column(df, name):
    return df.select(name).toArrow()[name].to_pylist()


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=200))
@example([time for time in EDGE_CASE_TIMES if time is not None])
def test_time_arithmetic_matches_python_over_full_bigint_range(spark, values):
    decoded = spark.createDataFrame(pa.table({"Nanos": values})).select(
        "Nanos",
        times.floor_div("Nanos", times.SECOND),
        times.decode_nanos("Nanos"),
        times.epoch_to_date("Nanos"),
        times.epoch_to_hour("Nanos"),
    )
    timestamps = [
        (nanos, EPOCH + timedelta(microseconds=nanos // 1000))
        for nanos in sorted(values)
    ]
    expected = [
        (nanos, nanos // 10**9, ts, ts.date(), ts.hour) for nanos, ts in timestamps
    ]
    assert collect_sorted_rows(decoded) == expected


def test_last_nanosecond_of_hour_is_not_rounded_up(any_session):
    ticks = create_ticks_at_times(any_session, 1723629599999999999, -1, None)
    assert collect_column(decode_sale_time(ticks), "SaleDateTime") == [
        datetime(2024, 8, 14, 9, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        None,
    ]
    assert collect_column(with_hour_of_day(ticks), "HourOfDay") == [9, 23, None]


def test_local_hours_follow_dst_transitions(any_session):
    dst_end = ["2024-04-06 15:30", "2024-04-06 16:30"]
    dst_start = ["2024-10-05 15:30", "2024-10-05 16:30"]
    ticks = create_ticks_at_times(any_session, *dst_end, *dst_start)
    assert collect_column(with_hour_of_day(ticks, SYDNEY), "HourOfDay") == [2, 2, 1, 3]


@pytest.mark.parametrize(
    "zone", [SYDNEY, "Asia/Kathmandu", "Australia/Lord_Howe", "Europe/London"]
)
def test_local_times_match_zoneinfo_over_full_year(spark, zone):
    timestamps = [
        datetime(2024, 1, 1) + timedelta(minutes=29 * step) for step in range(18_200)
    ]
    ticks = create_ticks_at_times(spark, *(ts.isoformat() for ts in timestamps))
    local_timestamps = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)) for ts in timestamps
    ]
    expected = [ts.replace(tzinfo=None) for ts in local_timestamps]
    assert collect_column(decode_sale_time(ticks, zone), "SaleDateTime") == expected


def test_decoding_is_idempotent(any_session):
    ticks = create_ticks_at_times(
        any_session, "2024-03-10 02:30", "2024-10-05 16:30", *EDGE_CASE_TIMES
    )
    decoded = decode_sale_time(ticks, SYDNEY)
    assert decoded.columns == ticks.columns
    assert_same_rows(decode_sale_time(decoded, SYDNEY), decoded)


def test_formatted_times_truncate_to_seconds_and_ignore_session_settings(any_session):
    ticks = create_ticks_at_times(
        any_session, 1723629600000000000, -1, "2024-03-10 02:30", None
    )
    assert collect_column(with_formatted_time(ticks), "EpochSeconds")[:2] == [
        1723629600,
        -1,
    ]
    assert (
        collect_column(with_formatted_time(ticks, SYDNEY), "SaleDateTime")[0]
        == "2024-08-14 20:00:00"
    )
    assert collect_column(with_formatted_time(ticks), "SaleDateTime") == [
        "2024-08-14 10:00:00",
        "1969-12-31 23:59:59",
        "2024-03-10 02:30:00",
        None,
    ]


def test_timestamp_parsing_is_strict_and_returns_null_for_malformed_strings(
    any_session,
):
    # The malformed timestamps are synthetic examples written for this test.
    cases = {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        " 2024-10-06T23:59:59.999999999Z ": datetime(2024, 10, 6, 23, 59, 59, 999999),
        "2024-10-06 12:00:00.5-03:30": datetime(2024, 10, 6, 12, 0, 0, 500000),
        "1723629599999999999": datetime(2024, 8, 14, 9, 59, 59, 999999),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999999),
        **dict.fromkeys(
            ["9223372036854775808", "+5", "1.5", "2024-02-30 10:00:00", "2024-10-06"]
        ),
        **dict.fromkeys(
            ["2024-10-06 24:00:00", "2024-10-06 1:02:03", "junk", "", None]
        ),
    }
    text_ticks = create_df(
        any_session, [{"SaleDateTime": text} for text in cases], "ticks_text"
    )
    assert collect_column(decode_sale_time(text_ticks), "SaleDateTime") == list(
        cases.values()
    )


def test_unsupported_time_type_raises_descriptive_error(spark):
    with pytest.raises(TypeError, match="SaleDateTime has unsupported type double"):
        decode_sale_time(spark.sql("SELECT 1.5D AS SaleDateTime"))


def test_preview_returns_earliest_ticks_regardless_of_input_order(spark):
    ticks = [
        tick(5, None),
        tick(4, 1002),
        tick(3, 1001),
        tick(2, 1002),
        tick(1, -7),
        tick(1, -7),
    ]
    for rows in (ticks, ticks[::-1]):
        earliest = preview(create_df(spark, rows)).select("TickId", "RawTime").collect()
        assert earliest == [(1, -7), (1, -7), (3, 1001), (2, 1002), (4, 1002)]
