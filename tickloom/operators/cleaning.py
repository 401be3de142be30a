"""Validation rules and timestamp normalisation for trades and quotes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tickloom.functions.measures import is_positive
from tickloom.functions.times import MICROSECOND, epoch_to_date, epoch_to_hour
from tickloom.operators.decode import local_micros

TRADE_COLUMNS = ("Symbol", "SaleDateTime", "Price", "Quantity")


def with_nanosecond_times(df: DataFrame) -> DataFrame:
    """Normalise sale and quote times of any supported type to epoch nanoseconds for analysis.

    Wall-clock times are not shifted, so ticks decoded for a time zone are analysed in local time.
    Times that cannot be represented as epoch nanoseconds become null.
    """
    converted = {
        field.name: F.try_multiply(local_micros(df, field.name), F.lit(MICROSECOND))
        for field in df.schema
        if field.name in ("SaleDateTime", "QuoteDateTime")
        and field.dataType != LongType()
    }
    return df.withColumns(converted) if converted else df


def trade_date() -> Column:
    """Return the UTC date of a raw tick as ``TradeDate``."""
    return epoch_to_date("SaleDateTime").alias("TradeDate")


def trade_hour() -> Column:
    """Return the UTC hour of a raw tick as ``HourOfDay``."""
    return epoch_to_hour("SaleDateTime").alias("HourOfDay")


def is_valid_trade() -> Column:
    """Check that a tick has a symbol, a time, and a finite positive price and quantity."""
    has_symbol_and_time = (
        F.col("Symbol").isNotNull() & F.col("SaleDateTime").isNotNull()
    )
    return has_symbol_and_time & is_positive("Price") & is_positive("Quantity")


def is_usable_quote() -> Column:
    """Check that a quote has a symbol, a time, and finite prices with 0 < bid < ask."""
    has_symbol_and_time = (
        F.col("Symbol").isNotNull() & F.col("QuoteDateTime").isNotNull()
    )
    has_valid_prices = is_positive("BidPrice") & is_positive("AskPrice")
    return (
        has_symbol_and_time & has_valid_prices & (F.col("BidPrice") < F.col("AskPrice"))
    )


def filter_valid_trades(ticks: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``TickId``, ``TRADE_COLUMNS`` and ``extra_cols`` of valid trades, keeping duplicates."""
    return (
        with_nanosecond_times(ticks)
        .where(is_valid_trade())
        .select("TickId", *TRADE_COLUMNS, *extra_cols)
    )
