"""Exact time arithmetic that never depends on the session's time zone.

Raw timestamps are epoch nanoseconds. A double cannot represent them exactly, so every conversion
uses integer floor division: the last nanosecond of an hour stays in that hour, even before 1970.
Decoded timestamps are ``timestamp_ntz`` values holding the wall-clock time in a named zone.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"

# Durations in nanoseconds.
MICROSECOND = 1_000
SECOND = 1_000_000 * MICROSECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"

_MAX_RANGES = 48
_BIGINT_LIMIT = 2**63

# The two accepted timestamp formats. Spark's own cast is too lenient: it accepts a bare date.
_EPOCH_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = (
    r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?)"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Floor-divide an integer column without overflow at either end of the bigint range."""
    value = F.col(value) if isinstance(value, str) else value
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def to_local_micros(micros: Column, zone: Column | str) -> Column:
    """Convert epoch microseconds to local time in ``zone``, accounting for daylight saving."""
    if isinstance(zone, str) and zone == UTC:
        return micros
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(micros), zone))


def micros_to_timestamp_ntz(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00:00 to a ``timestamp_ntz``."""
    return F.expr(_EPOCH) + micros * F.expr(_ONE_MICROSECOND)


def timestamp_ntz_to_micros(timestamp: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds, inverting :func:`micros_to_timestamp_ntz`."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.call_function("div", timestamp - F.expr(_EPOCH), F.expr(_ONE_MICROSECOND))


def decode_nanos(nanos: Column | str, zone: Column | str = UTC) -> Column:
    """Convert epoch nanoseconds to wall-clock time in ``zone``, floored to the microsecond."""
    return micros_to_timestamp_ntz(to_local_micros(floor_div(nanos, MICROSECOND), zone))


def epoch_to_hour(epoch_time: Column | str, unit: int = 1) -> Column:
    """Return the hour of day (0-23) of an epoch time measured in units of ``unit`` nanoseconds."""
    since_midnight = F.pmod(epoch_time, F.lit(DAY // unit))
    return F.call_function("div", since_midnight, F.lit(HOUR // unit)).cast("int")


def epoch_to_date(epoch_time: Column | str, unit: int = 1) -> Column:
    """Return the date of an epoch time measured in units of ``unit`` nanoseconds."""
    return F.date_from_unix_date(floor_div(epoch_time, DAY // unit).cast("int"))


def date_to_epoch_nanos(day: date) -> int:
    """Return the start of a UTC date in epoch nanoseconds."""
    return (day - date(1970, 1, 1)).days * DAY


def build_period_pushdown_filter(
    column_name: str, periods: Collection[int | None], period_ns: int
) -> Column:
    """Build a Parquet pushdown predicate that matches all raw timestamps in ``periods``.

    Periods are ``period_ns`` nanoseconds long and indexed from the epoch; None matches a null
    timestamp. If they form too many disjoint ranges, only the widest gaps are preserved, so the
    predicate may also match other timestamps.
    """
    sorted_periods = sorted(set(periods) - {None})
    gaps = [
        (previous, current)
        for previous, current in pairwise(sorted_periods)
        if current - previous > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
    bounds = sorted(
        [
            *sorted_periods[:1],
            *sorted_periods[-1:],
            *(bound for gap in widest_gaps for bound in gap),
        ]
    )
    nanos = F.col(column_name)
    range_filters = (
        nanos.between(
            max(first * period_ns, -_BIGINT_LIMIT),
            min((last + 1) * period_ns, _BIGINT_LIMIT) - 1,
        )
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    )
    return reduce(
        or_, range_filters, nanos.isNull() if None in periods else F.lit(False)
    )


def parse_timestamp(text: Column | str, zone: str = UTC) -> Column:
    """Parse a timestamp string, returning null for invalid input.

    Integers are treated as epoch nanoseconds and converted to ``zone``. ``yyyy-MM-dd HH:mm:ss``,
    with a space or ``T`` separator and optional fractional seconds, is treated as wall-clock time;
    a trailing offset is ignored.
    """
    trimmed = F.trim(text)
    from_iso = F.regexp_extract(trimmed, _TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    from_epoch = decode_nanos(trimmed.try_cast("long"), zone)
    return F.coalesce(from_iso, F.when(trimmed.rlike(_EPOCH_PATTERN), from_epoch))


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``.

    ``date_format`` would convert the value through the session time zone and shift timestamps that
    fall in one of that zone's daylight-saving gaps.
    """
    return F.substring(timestamp.cast("string"), 1, 19)
