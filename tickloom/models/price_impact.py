"""Estimate the hourly price impact of order imbalance for each stock."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.quotes import BASIS_POINTS
from tickloom.functions.times import HOUR
from tickloom.operators.bars import build_price_bars
from tickloom.operators.cleaning import TRADE_COLUMNS
from tickloom.operators.copies import deduplicate_trades


def fit_impact_regressions(ticks: DataFrame, min_hours: int = 10) -> DataFrame:
    """Fit a least-squares regression of hourly return on order imbalance for each symbol.

    The return is the open-to-close log return in basis points. The imbalance is buy volume minus
    sell volume, by disclosed aggressor side, as a fraction of the hour's total volume. Hours with
    one trade are excluded. The fit is null if the imbalance is constant, and ``RSquared`` is null
    if the return is constant.
    """

    def side_volume(side: str) -> Column:
        return F.sum(F.when(F.col("Aggressor") == side, F.col("Quantity")).otherwise(0))

    imbalance = ((side_volume("B") - side_volume("S")) / F.sum("Quantity")).alias(
        "Imbalance"
    )
    hourly_bars = (
        build_price_bars(
            deduplicate_trades(ticks, *TRADE_COLUMNS, "Aggressor"), HOUR, imbalance
        )
        .where(F.col("TradeCount") >= 2)
        .withColumn(
            "Move", BASIS_POINTS * F.log(F.col("Close.Price") / F.col("Open.Price"))
        )
    )

    # Detect constant columns with min/max: their variance may not be 0 after merging partitions.
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("Imbalance", "Move"))
    covariance = F.covar_pop("Imbalance", "Move")
    slope = F.when(
        y_varies, F.try_divide(covariance, F.var_pop("Imbalance"))
    ).otherwise(0.0)
    r_squared = F.try_divide(slope * covariance, F.var_pop("Move"))
    regressions = hourly_bars.groupBy("Symbol").agg(
        F.count("*").alias("HourCount"),
        F.when(x_varies, slope).alias("Slope"),
        F.when(x_varies, F.avg("Move") - slope * F.avg("Imbalance")).alias("Intercept"),
        F.when(x_varies & y_varies, r_squared).alias("RSquared"),
    )
    return regressions.where(F.col("HourCount") >= min_hours)
