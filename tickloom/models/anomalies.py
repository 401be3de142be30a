"""Rank anomalous trading hours relative to each stock's own baseline.

Each hour has four log-scaled metrics: volume, price range, mean trade size and quoted spread.
A robust baseline is estimated per stock: each metric's level by hour of day, its dispersion, and
its correlation with volume. The other metrics are scored conditional on the hour's volume, so a
wide range on low volume stands out even if neither is anomalous alone.

Windows run over one stock's hourly rows, at most 24 per day regardless of its trade count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.quotes import BASIS_POINTS, compute_time_weighted_spread
from tickloom.operators.cleaning import trade_date, trade_hour
from tickloom.operators.copies import deduplicate_trades

# Maps each hourly metric to the label used when it is the main cause of a high score.
_METRIC_CAUSES = {
    "TotalQuantity": "volume",
    "RangeBps": "range",
    "MeanTradeSize": "trade_size",
    "MeanSpreadBps": "spread",
}

# Shrinkage priors: at this many hours, an hour-of-day effect or volume correlation has half weight.
_SEASONAL_PRIOR_HOURS = 5
_CORRELATION_PRIOR_HOURS = 20

_MAX_CORRELATION = 0.9
_MIN_SCALE = 0.05
_WINSOR_LIMIT = 3.0

# 90% of normally distributed values lie within this many standard deviations of the mean.
_ABS_NORMAL_P90 = 1.645


def rank_unusual_hours(
    ticks: DataFrame, quotes: DataFrame, min_hours: int = 12, threshold: float = 3.0
) -> DataFrame:
    """Return each traded hour with its ``Score``, ``MainCause`` and per-date rank (``Place``).

    The score is approximately standard normal; ``Unusual`` flags scores above ``threshold``.
    Stocks with fewer than ``min_hours`` hours have no baseline and are left unscored.
    """
    hourly_metrics = compute_hourly_metrics(ticks, quotes)
    scored_hours = _adjust_for_volume(
        _with_robust_z_scores(hourly_metrics, min_hours)
    ).select(
        *hourly_metrics.columns,
        _anomaly_score().alias("Score"),
        _main_cause().alias("MainCause"),
    )
    rank_window = Window.partitionBy("TradeDate").orderBy(
        F.desc("Score"), "Symbol", "HourOfDay"
    )
    return scored_hours.withColumns(
        {
            "Unusual": F.coalesce(F.col("Score") > threshold, F.lit(False)),
            "Place": F.when(
                F.col("Score").isNotNull(), F.row_number().over(rank_window)
            ),
        }
    )


def compute_hourly_metrics(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute volume, range, mean trade size and spread per symbol, date and traded hour.

    The spread is null for hours without quotes, and the range is null for hours with one trade.
    """
    keys = ["Symbol", "TradeDate", "HourOfDay"]
    trades = deduplicate_trades(
        ticks, "Symbol", trade_date(), trade_hour(), "Price", "Quantity"
    )
    range_bps = BASIS_POINTS * (F.log(F.max("Price")) - F.log(F.min("Price")))
    trade_metrics = trades.groupBy(*keys).agg(
        F.sum("Quantity").alias("TotalQuantity"),
        F.when(F.count("*") > 1, range_bps).alias("RangeBps"),
        F.avg("Quantity").alias("MeanTradeSize"),
    )
    return trade_metrics.join(
        compute_time_weighted_spread(quotes, by_date=True).drop("QuotedNanos"),
        keys,
        "left",
    )


def _with_robust_z_scores(hourly_metrics: DataFrame, min_hours: int) -> DataFrame:
    """Add each metric's robust z-score against its baseline, in a column named after its cause.

    Scale is estimated from the 90th percentile of absolute residuals. The more common median
    absolute deviation is zero for an illiquid stock whose price is unchanged in most hours.
    """
    symbol_window = Window.partitionBy("Symbol")
    hour_window = Window.partitionBy("Symbol", "HourOfDay")

    def compute_residual(metric: str) -> Column:
        log_value = F.log1p(metric)
        symbol_median = F.median(log_value).over(symbol_window)
        hour_median = F.median(log_value).over(hour_window)
        other_days = F.count(log_value).over(hour_window) - 1
        baseline = symbol_median + (hour_median - symbol_median) * other_days / (
            other_days + _SEASONAL_PRIOR_HOURS
        )
        return F.when(
            F.count(log_value).over(symbol_window) >= min_hours, log_value - baseline
        )

    def standardize(cause: str) -> Column:
        scale = F.percentile(F.abs(cause), 0.9).over(symbol_window) / _ABS_NORMAL_P90
        return F.col(cause) / F.greatest(scale, F.lit(_MIN_SCALE))

    residuals = hourly_metrics.withColumns(
        {cause: compute_residual(metric) for metric, cause in _METRIC_CAUSES.items()}
    )
    return residuals.withColumns(
        {cause: standardize(cause) for cause in _METRIC_CAUSES.values()}
    )


def _adjust_for_volume(z_scores: DataFrame) -> DataFrame:
    """Replace each non-volume z-score with its standardized residual after regressing on volume."""
    symbol_window = Window.partitionBy("Symbol")

    def winsorize(cause: str) -> Column:
        return F.signum(cause) * F.least(F.abs(cause), F.lit(_WINSOR_LIMIT))

    def regress_out_volume(cause: str) -> Column:
        metric_z = winsorize(cause)
        volume_z = winsorize("volume")
        scale = F.sqrt(
            F.regr_sxx(metric_z, volume_z).over(symbol_window)
            * F.regr_syy(metric_z, volume_z).over(symbol_window)
        )
        correlation = F.zeroifnull(
            F.try_divide(F.regr_sxy(metric_z, volume_z).over(symbol_window), scale)
        )
        num_hours = F.count(cause).over(symbol_window)
        shrunk_corr = (
            _MAX_CORRELATION
            * correlation
            * num_hours
            / (num_hours + _CORRELATION_PRIOR_HOURS)
        )
        return (F.col(cause) - shrunk_corr * volume_z) / F.sqrt(
            1 - shrunk_corr * shrunk_corr
        )

    non_volume_causes = [
        cause for cause in _METRIC_CAUSES.values() if cause != "volume"
    ]
    return z_scores.withColumns(
        {cause: regress_out_volume(cause) for cause in non_volume_causes}
    )


def _anomaly_score() -> Column:
    """Normalize the sum of squared z-scores so that hours with missing metrics stay comparable.

    This is the cube-root transform of a chi-squared value (Wilson and Hilferty 1931).
    """
    causes = _METRIC_CAUSES.values()
    num_metrics = F.nullifzero(sum(F.isnotnull(cause).cast("int") for cause in causes))
    mean_square = sum(F.zeroifnull(cause) ** 2 for cause in causes) / num_metrics
    variance = 2 / (9 * num_metrics)
    return (F.cbrt(mean_square) - 1 + variance) / F.sqrt(variance)


def _main_cause() -> Column:
    """Return the label of the largest absolute z-score, e.g. ``high_volume`` or ``low_spread``."""

    def label_deviation(cause: str) -> Column:
        label = F.when(F.col(cause) >= 0, f"high_{cause}").when(
            F.col(cause) < 0, f"low_{cause}"
        )
        return F.struct(F.abs(cause).alias("Size"), label.alias("Name"))

    return F.greatest(*map(label_deviation, _METRIC_CAUSES.values()))["Name"]
