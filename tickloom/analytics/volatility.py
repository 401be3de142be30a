"""Volatility estimates from intraday log returns between each symbol's one-minute bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, epoch_to_date, epoch_to_hour
from tickloom.operators.bars import bar_start, closing_prices, log_returns

# With a smaller decay factor, the weights for a day's 1,440 minutes exceed the range of a double.
MIN_DECAY = 0.7


def compute_minute_returns(ticks: DataFrame) -> DataFrame:
    """Compute log returns between consecutive traded minutes within each ``TradeDate``."""
    bars = closing_prices(ticks, MINUTE)
    return log_returns(
        bars.withColumn("TradeDate", epoch_to_date("Bar", MINUTE)), "TradeDate"
    )


def realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and hour of day.

    Squared returns are summed per date; volatility is the square root of the mean of those sums.
    """
    daily_variances = (
        compute_minute_returns(ticks)
        .groupBy("Symbol", "TradeDate", epoch_to_hour("Bar", MINUTE).alias("HourOfDay"))
        .agg(
            F.count("*").alias("Returns"), F.sum(F.col("Return") ** 2).alias("Variance")
        )
    )
    return daily_variances.groupBy("Symbol", "HourOfDay").agg(
        F.sum("Returns").alias("ReturnCount"),
        F.count("*").alias("DayCount"),
        F.sqrt(F.avg("Variance")).alias("Volatility"),
    )


def compute_ewma_volatility(ticks: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute each symbol's exponentially weighted ``Volatility`` after every minute return.

    The variance is seeded with the first squared return, and each update weights the previous
    value by ``decay``, including across dates. The recurrence is linear, so each date is solved
    independently and only one row per date is needed to propagate the variance through the
    symbol's full history.
    """
    if not MIN_DECAY <= decay < 1:
        raise ValueError(f"decay must be at least {MIN_DECAY} and below 1")
    day_window = Window.partitionBy("Symbol", "TradeDate").orderBy("Bar")
    squared_return = F.col("Return") ** 2
    weight = F.col("Retained")
    # After each minute, variance = Retained * (variance at the start of the date) + Added.
    minute_terms = (
        compute_minute_returns(ticks)
        .withColumn("Retained", F.pow(F.lit(decay), F.row_number().over(day_window)))
        .withColumn(
            "Added",
            weight * F.sum((1 - decay) * squared_return / weight).over(day_window),
        )
    )
    daily_terms = minute_terms.groupBy("Symbol", "TradeDate").agg(
        F.min("Retained").alias("Retained"),
        F.max_by("Added", "Bar").alias("Added"),
        F.min_by(squared_return, "Bar").alias("FirstSquared"),
    )
    variance = weight * F.col("Opening") + F.col("Added")
    # An inner join would add null checks to one side only, and the sides could not share a scan.
    return minute_terms.join(
        _compute_opening_variances(daily_terms), ["Symbol", "TradeDate"], "left"
    ).select(
        "Symbol",
        bar_start(MINUTE).alias("BarStart"),
        F.sqrt(variance).alias("Volatility"),
    )


def _compute_opening_variances(daily_terms: DataFrame) -> DataFrame:
    """Compute each symbol's variance at the start of each date."""

    def append_next_opening(acc: Column, day: Column) -> Column:
        return F.array_append(
            acc, F.element_at(acc, -1) * day["Retained"] + day["Added"]
        )

    history = F.collect_list(F.struct("TradeDate", "Retained", "Added", "FirstSquared"))
    openings = F.aggregate(
        "Days", F.array(F.col("Days")[0]["FirstSquared"]), append_next_opening
    )
    zipped = F.arrays_zip(
        F.col("Days.TradeDate").alias("TradeDate"), openings.alias("Opening")
    )
    histories = daily_terms.groupBy("Symbol").agg(F.sort_array(history).alias("Days"))
    return histories.select("Symbol", F.inline_outer(zipped))
