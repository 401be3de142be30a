"""Aggregate expressions shared by all summaries, and predicates for validating numeric values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("Price", "Quantity", "SaleValue")


def is_finite(col_name: str) -> Column:
    """Check for finite values. Spark orders NaN above infinity, so one bound excludes both."""
    return F.abs(col_name) < math.inf


def is_positive(col_name: str) -> Column:
    """Check for finite, positive values, using two comparisons that push down to Parquet."""
    value = F.col(col_name)
    return (value > 0) & (value < math.inf)


def summary_aggs() -> list[Column]:
    """Return aggregate expressions for traded value, traded quantity and price range.

    The value is summed as reported, never recomputed. Nulls are skipped; NaN propagates through
    sums and sorts above all numbers. Result types follow the input, so decimal amounts stay exact.
    """
    return [
        F.sum("SaleValue").alias("TotalSaleValue"),
        F.sum("Quantity").alias("TotalQuantity"),
        F.max("Price").alias("MaxPrice"),
        F.min("Price").alias("MinPrice"),
    ]


def summary_aggs_with_count() -> list[Column]:
    """Return a row count followed by :func:`summary_aggs`."""
    return [F.count("*").alias("TickCount"), *summary_aggs()]


def merge_summary_aggs() -> list[Column]:
    """Return expressions that merge partial aggregates from :func:`summary_aggs_with_count`."""
    return [
        F.sum("TickCount").alias("TickCount"),
        F.sum("TotalSaleValue").alias("TotalSaleValue"),
        F.sum("TotalQuantity").alias("TotalQuantity"),
        F.max("MaxPrice").alias("MaxPrice"),
        F.min("MinPrice").alias("MinPrice"),
    ]
