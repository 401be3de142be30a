"""Forecast a stock's hourly volume from its trading history on earlier dates."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.analytics.volume import hourly_volume
from tickloom.scratch import materialize

_RECENT_DAYS = 7
_RIDGE_PENALTY = 0.01


def forecast_volume(ticks: DataFrame, cutoff: date) -> DataFrame:
    """Train on the traded hours before ``cutoff`` and predict those on or after it.

    Fits a ridge regression on log volume using the symbol's baseline, hour-of-day effect and
    trailing-week effect. A prediction never uses trades from its own date or later, and is null
    only if the training set is empty.
    """
    volumes = materialize(
        hourly_volume(ticks).withColumnRenamed("TotalQuantity", "ActualQuantity")
    )
    log_volume = F.log("ActualQuantity")
    is_training = F.col("TradeDate") < F.lit(cutoff)
    train_stats = volumes.where(is_training).agg(
        F.avg(log_volume), F.min(log_volume), F.max(log_volume)
    )
    train_mean, train_min, train_max = train_stats.first()
    if train_mean is None:
        return volumes.withColumn("PredictedQuantity", F.lit(None).cast("double"))

    features_df = volumes.withColumn("Excess", log_volume - train_mean).withColumn(
        "Features", _features()
    )
    train_df = features_df.where(is_training).select(
        array_to_vector(F.col("Features")).alias("features"),
        F.col("Excess").alias("label"),
    )
    model = LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(train_df)

    terms = [
        F.col("Features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    log_prediction = sum(terms, F.lit(train_mean + model.intercept))
    clipped_prediction = F.least(
        F.greatest(log_prediction, F.lit(train_min)), F.lit(train_max)
    )
    forecast_df = features_df.where(~is_training)
    return forecast_df.select(
        *volumes.columns, F.exp(clipped_prediction).alias("PredictedQuantity")
    )


def _features() -> Column:
    """Average ``Excess`` over strictly earlier dates, shrinking to zero when history is sparse."""

    def lookback_window(*keys: str, days: int | None = None) -> WindowSpec:
        window = Window.partitionBy("Symbol", *keys).orderBy(F.unix_date("TradeDate"))
        return window.rangeBetween(
            Window.unboundedPreceding if days is None else -days, -1
        )

    def shrunk_mean(
        window: WindowSpec, baseline: Column, prior_weight: float
    ) -> Column:
        num_hours = F.count("*").over(window)
        return (F.zeroifnull(F.sum("Excess").over(window)) - num_hours * baseline) / (
            num_hours + prior_weight
        )

    symbol_baseline = shrunk_mean(lookback_window(), F.lit(0.0), prior_weight=1)
    hour_effect = shrunk_mean(
        lookback_window("HourOfDay"), symbol_baseline, prior_weight=4
    )
    recent_effect = shrunk_mean(
        lookback_window(days=_RECENT_DAYS), symbol_baseline, prior_weight=8
    )
    return F.array(symbol_baseline, hour_effect, recent_effect)
