"""Classify trades as buyer- or seller-initiated, training on trades with a known aggressor.

Trades are bucketed by three features: price relative to the quote, tick direction and quote age.
There are few buckets, so the model is just a smoothed buy rate per bucket. Training takes one
aggregation for any number of trades, and scoring is an array lookup.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.quotes import midpoint, asof_join_quotes
from tickloom.functions.times import MINUTE, SECOND
from tickloom.scratch import materialize

# Prior buy rate per price zone: no quote, below the bid, at the bid, lower half of the spread,
# at the midpoint, upper half, at the ask, above the ask.
_ZONE_PRIORS = (0.45, 0.2, 0.1, 0.3, 0.45, 0.7, 0.9, 0.8)
_PRICE_MOVES = ("first of the day", "down", "unchanged", "up")
_QUOTE_AGES = (SECOND, MINUTE, 10 * MINUTE)
_SHAPE = (len(_ZONE_PRIORS), len(_PRICE_MOVES), len(_QUOTE_AGES) + 1)

# Smoothing pseudo-count: the weight of the parent bucket's rate, in labelled trades.
_PRIOR_TRADES = 40


def classify_sides(ticks: DataFrame, quotes: DataFrame, cutoff: date) -> DataFrame:
    """Predict each trade's ``BuyProbability``, training on labelled trades before ``cutoff``.

    ``Label`` is the reported aggressor side, ``B`` or ``S``. ``HeldOut`` flags trades on or after
    ``cutoff``, which are excluded from training and can be used to measure accuracy.
    """
    aggressor = F.col("Aggressor")
    trades = materialize(
        asof_join_quotes(ticks, quotes, "Aggressor").rows.select(
            F.col("Id").alias("TickId"),
            F.when(aggressor.isin("B", "S"), aggressor).alias("Label"),
            (F.col("TradeDate") >= F.lit(cutoff)).alias("HeldOut"),
            _feature_bucket().alias("Situation"),
        )
    )
    rates = _estimate_buy_rates(
        trades.where(F.col("Label").isNotNull() & ~F.col("HeldOut"))
    )
    probability = F.lit(rates.ravel().tolist())[F.col("Situation")]
    return trades.withColumn("BuyProbability", probability).drop("Situation")


def _feature_bucket() -> Column:
    """Encode a trade's price zone, tick direction and quote age as a flat index into ``_SHAPE``."""
    price = F.col("Price")

    def compare_price(level: Column) -> Column:
        return F.signum(price - level).cast("int")

    levels = (F.col("Quote.BidPrice"), midpoint("Quote"), F.col("Quote.AskPrice"))
    price_zone = F.zeroifnull(4 + sum(map(compare_price, levels)))
    tick_direction = F.zeroifnull(2 + compare_price(F.col("PreviousPrice")))
    quote_age = F.col("TimeOfDay") - F.col("Quote.TimeOfDay")
    age_bucket = F.zeroifnull(
        sum((quote_age > limit).cast("int") for limit in _QUOTE_AGES)
    )
    return (price_zone * _SHAPE[1] + tick_direction) * _SHAPE[2] + age_bucket


def _estimate_buy_rates(training_trades: DataFrame) -> np.ndarray:
    """Estimate bucket buy rates, smoothed hierarchically by zone, then direction, then quote age."""
    buys, trades = np.zeros(_SHAPE), np.zeros(_SHAPE)
    counts = training_trades.groupBy("Situation").agg(
        F.count_if(F.col("Label") == "B"), F.count("*")
    )
    for bucket, num_buys, num_trades in counts.collect():
        buys.flat[bucket], trades.flat[bucket] = num_buys, num_trades

    rates = np.reshape(_ZONE_PRIORS, (-1, 1, 1))
    for pooled_axes in ((1, 2), (2,), ()):
        num_buys, num_trades = (
            count.sum(axis=pooled_axes, keepdims=True) for count in (buys, trades)
        )
        rates = (num_buys + _PRIOR_TRADES * rates) / (num_trades + _PRIOR_TRADES)
    return rates
