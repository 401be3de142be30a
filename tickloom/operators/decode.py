"""Decode the ``SaleDateTime`` column of a tick table from any supported storage type.

==============  ===========================================================
bigint          epoch nanoseconds; nanosecond files are also read this way
timestamp       an instant
timestamp_ntz   already wall-clock time; not shifted by the zone argument
string          see :func:`tickloom.functions.times.parse_timestamp`
==============  ===========================================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampNTZType, TimestampType

from tickloom.functions import times
from tickloom.functions.times import MICROSECOND, SECOND, UTC


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise a ``ValueError`` listing all required columns that are missing from ``df``."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in present]:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def local_micros(
    df: DataFrame, time_col: str = "SaleDateTime", zone: str = UTC
) -> Column:
    """Convert ``time_col`` to wall-clock microseconds since 1970 in ``zone``."""
    require_columns(df, time_col)
    match df.select(time_col).schema[0].dataType:
        case LongType():
            return times.to_local_micros(times.floor_div(time_col, MICROSECOND), zone)
        case TimestampType():
            return times.to_local_micros(F.unix_micros(time_col), zone)
        case TimestampNTZType():
            return times.timestamp_ntz_to_micros(time_col)
        case StringType():
            return times.timestamp_ntz_to_micros(times.parse_timestamp(time_col, zone))
        case other:
            raise TypeError(
                f"column {time_col} has unsupported type {other.simpleString()}; "
                "expected bigint, timestamp, timestamp_ntz or string"
            )


def decode_sale_time(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Replace ``SaleDateTime`` with wall-clock time in ``zone``. Decoding is idempotent."""
    return ticks.withColumn(
        "SaleDateTime", times.micros_to_timestamp_ntz(local_micros(ticks, zone=zone))
    )


def with_hour_of_day(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Add ``HourOfDay``: the local hour (0-23) in ``zone``, or null if the time is unknown."""
    return ticks.withColumn(
        "HourOfDay", times.epoch_to_hour(local_micros(ticks, zone=zone), MICROSECOND)
    )


def with_formatted_time(ticks: DataFrame, zone: str = UTC) -> DataFrame:
    """Convert raw sale times to ``EpochSeconds`` and local ``yyyy-MM-dd HH:mm:ss`` strings."""
    return ticks.withColumns(
        {
            "EpochSeconds": times.floor_div("SaleDateTime", SECOND),
            "SaleDateTime": times.format_timestamp_ntz(
                times.decode_nanos("SaleDateTime", zone)
            ),
        }
    )


def preview(ticks: DataFrame, num_rows: int = 5, zone: str = UTC) -> DataFrame:
    """Return the earliest ticks with both the stored ``RawTime`` and decoded ``SaleDateTime``.

    Ties are broken by the remaining columns from left to right, so the result is deterministic.
    """
    other_cols = [name for name in ticks.columns if name != "SaleDateTime"]
    decoded = decode_sale_time(ticks.withColumn("RawTime", F.col("SaleDateTime")), zone)
    return decoded.orderBy(
        F.asc_nulls_last("SaleDateTime"), "RawTime", *other_cols
    ).limit(num_rows)
