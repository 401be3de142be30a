"""Data quality checks for the feed: invalid rows, missing deliveries and inconsistent values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.measures import MEASURES, is_finite, is_positive
from tickloom.functions.times import (
    MICROSECOND,
    SECOND,
    timestamp_ntz_to_micros,
    epoch_to_date,
)
from tickloom.operators.cleaning import trade_date, with_nanosecond_times
from tickloom.operators.copies import deduplicate_ticks
from tickloom.operators.decode import local_micros, require_columns
from tickloom.operators.id_sets import count_ids

# 2000-01-01 UTC. Earlier sale times are placeholders or were sent in the wrong unit.
EARLIEST_PLAUSIBLE_TIME = 946_684_800 * SECOND


def with_verdict(ticks: DataFrame) -> DataFrame:
    """Add a ``Verdict`` column with each tick's first failed validation check, or ``ok``."""
    require_columns(ticks, "SaleDateTime", *MEASURES, "ReceivedAt")
    sale_micros = local_micros(ticks)
    received_micros = timestamp_ntz_to_micros("ReceivedAt")
    is_plausible = sale_micros.between(
        EARLIEST_PLAUSIBLE_TIME // MICROSECOND, received_micros
    )
    verdict = F.when(sale_micros.isNull(), "no_time").when(~is_plausible, "bad_time")
    for measure, reason in zip(
        MEASURES, ("bad_price", "bad_quantity", "bad_value"), strict=True
    ):
        verdict = verdict.when(F.col(measure).isNull() | ~is_positive(measure), reason)
    return ticks.withColumn("Verdict", verdict.otherwise("ok"))


def profile_quotes(quotes: DataFrame) -> DataFrame:
    """Count rows and distinct quotes by date and ``Verdict`` (first failed check, or ``ok``).

    The analyses use only ``ok`` quotes, so this shows how many are excluded and why.
    """
    bid, ask = F.col("BidPrice"), F.col("AskPrice")
    verdict = (
        F.when(F.isnull("Symbol"), "no_symbol")
        .when(F.isnull("QuoteDateTime"), "no_time")
        .when(bid.isNull() | ask.isNull(), "one_sided")
        .when(~(is_positive("BidPrice") & is_positive("AskPrice")), "bad_price")
        .when(bid == ask, "locked")
        .when(bid > ask, "crossed")
        .otherwise("ok")
    )
    quotes = with_nanosecond_times(quotes)
    labeled = quotes.withColumns(
        {"QuoteDate": epoch_to_date("QuoteDateTime"), "Verdict": verdict}
    )
    counts = count_ids(labeled, "QuoteId", "QuoteDate", "Verdict")
    return counts.withColumnsRenamed({"Rows": "RowCount", "Ids": "QuoteCount"})


def audit_deliveries(ticks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reconcile each delivery's received and declared tick counts, and assign a ``Status``."""
    counts = count_ids(ticks, "TickId", "DeliveryId")
    received = counts.withColumnsRenamed(
        {"Rows": "ReceivedRows", "Ids": "ReceivedTicks"}
    )
    manifest = deliveries.select(
        "DeliveryId", "DeclaredTicks", F.lit(True).alias("Listed")
    )
    declared_count = F.col("DeclaredTicks")
    received_count = F.col("ReceivedTicks")
    status = (
        F.when(F.col("Listed").isNull(), "unlisted")
        .when((received_count == 0) & ~declared_count.eqNullSafe(0), "lost")
        .when(declared_count.isNull(), "undeclared")
        .when(received_count < declared_count, "short")
        .when(received_count > declared_count, "excess")
        .otherwise("complete")
    )
    return (
        manifest.join(received, "DeliveryId", "full")
        .fillna(0, ["ReceivedRows", "ReceivedTicks"])
        .withColumn("Status", status)
        .drop("Listed")
    )


def audit_sale_values(ticks: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Count distinct ticks whose value differs from price times quantity, per market and date.

    Only ticks with three finite measures can be checked. The default ``tolerance`` allows for
    values reported in whole currency units.
    """
    is_checkable = is_finite("Price") & is_finite("Quantity") & is_finite("SaleValue")
    abs_diff = F.abs(F.col("SaleValue") - F.col("Price") * F.col("Quantity"))
    return (
        deduplicate_ticks(
            ticks, "Market", trade_date(), F.when(is_checkable, abs_diff).alias("Gap")
        )
        .groupBy("Market", "TradeDate")
        .agg(
            F.count("*").alias("TickCount"),
            F.count("Gap").alias("CheckedCount"),
            F.count_if(F.col("Gap") > tolerance).alias("MismatchCount"),
            F.max("Gap").alias("MaxGap"),
        )
    )


def profile_measures(ticks: DataFrame) -> DataFrame:
    """Count the null, invalid and distinct values of each measure, per received date.

    Rows are pre-aggregated by value, which spreads a skewed date across all tasks and reduces the
    exact distinct count to a plain count of the aggregated rows.
    """
    keys = ["ReceivedDate", "Measure"]
    value_counts = (
        ticks.withColumn("ReceivedDate", F.col("ReceivedAt").cast("date"))
        .unpivot("ReceivedDate", list(MEASURES), "Measure", "Value")
        .groupBy(*keys, "Value")
        .count()
    )
    finite_value = F.when(is_finite("Value"), F.col("Value"))
    count_conditions = {
        "RowCount": F.lit(True),
        "NullCount": F.col("Value").isNull(),
        "NonFiniteCount": ~is_finite("Value"),
        "NonPositiveCount": finite_value <= 0,
    }
    return value_counts.groupBy(*keys).agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ),
        F.count(finite_value).alias("DistinctCount"),
        F.min(finite_value).alias("MinValue"),
        F.max(finite_value).alias("MaxValue"),
    )
