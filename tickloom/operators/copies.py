"""Deduplicate feed records by ``TickId``.

Deduplication uses an aggregate, so map-side partial aggregation reduces even a heavily duplicated
tick to one row per scan task before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.cleaning import (
    TRADE_COLUMNS,
    is_valid_trade,
    with_nanosecond_times,
)


def deduplicate_ticks(ticks: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``TickId``, selecting ``columns`` first to avoid shuffling the rest."""
    return deduplicate_ticks_with_counts(ticks, *columns).drop("Rows")


def deduplicate_trades(ticks: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate valid trades by ``TickId``, keeping ``columns`` (default: ``TRADE_COLUMNS``)."""
    trades = with_nanosecond_times(ticks).where(is_valid_trade())
    return deduplicate_ticks(trades, *(columns or TRADE_COLUMNS))


def deduplicate_ticks_with_counts(
    ticks: DataFrame, *columns: Column | str
) -> DataFrame:
    """Deduplicate like :func:`deduplicate_ticks`, adding each tick's input row count as ``Rows``."""
    return deduplicate_full_rows(
        with_nanosecond_times(ticks).select("TickId", *columns)
    )


def deduplicate_full_rows(ticks: DataFrame) -> DataFrame:
    """Return one row per ``TickId`` with all columns, plus its input row count as ``Rows``."""
    first_values = (
        F.first(name).alias(name) for name in ticks.columns if name != "TickId"
    )
    return ticks.groupBy("TickId").agg(*first_values, F.count("*").alias("Rows"))
