"""Split a historical tick table into incremental loads by arrival time."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    MICROSECOND,
    MINUTE,
    timestamp_ntz_to_micros,
    floor_div,
)


def compute_load_boundaries(ticks: DataFrame, num_loads: int) -> list[datetime]:
    """Return minute-aligned arrival times that split ``ticks`` into similarly sized loads."""
    if num_loads < 2:
        return []
    arrival_minute = floor_div(
        timestamp_ntz_to_micros("ReceivedAt"), MINUTE // MICROSECOND
    )
    quantiles = [load_index / num_loads for load_index in range(1, num_loads)]
    counts_df = ticks.groupBy(arrival_minute.alias("Minute")).count()
    boundary_minutes = counts_df.agg(
        F.percentile("Minute", quantiles, F.col("count"))
    ).first()[0]
    return [
        datetime(1970, 1, 1) + timedelta(minutes=int(minute))
        for minute in boundary_minutes or []
    ]


def split_into_loads(ticks: DataFrame, num_loads: int = 3) -> list[DataFrame]:
    """Split ``ticks`` into consecutive loads by ``ReceivedAt``, allowing predicate pushdown."""
    loads, remaining_df = [], ticks
    for boundary in compute_load_boundaries(ticks, num_loads):
        loads.append(
            remaining_df.where(F.col("ReceivedAt") < _timestamp_ntz_literal(boundary))
        )
        remaining_df = ticks.where(
            F.col("ReceivedAt") >= _timestamp_ntz_literal(boundary)
        )
    return [*loads, remaining_df]


def load_number(arrival: Column, boundaries: list[datetime]) -> Column:
    """Return the zero-based load index for an ``arrival`` timestamp, or 0 if it is null."""
    return F.zeroifnull(
        sum(
            ((arrival >= _timestamp_ntz_literal(ts)).cast("int") for ts in boundaries),
            F.lit(0),
        )
    )


def _timestamp_ntz_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
