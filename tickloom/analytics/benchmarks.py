"""Benchmark prices for valuing executions and portfolios, from deduplicated, valid trades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.markets import with_phase
from tickloom.functions.times import HOUR, epoch_to_date, floor_div, epoch_to_hour
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.operators.ordered import OrderedGroups, running_last


def compute_vwap_and_twap(ticks: DataFrame) -> DataFrame:
    """Compute the volume-weighted and time-weighted average price per symbol, date and hour.

    TWAP weights each price by the time until the next trade or the end of the hour.
    """
    trades = filter_valid_trades(ticks, floor_div("SaleDateTime", HOUR).alias("Hour"))
    remaining_ns = HOUR - F.pmod("SaleDateTime", F.lit(HOUR))
    duration_ns = remaining_ns - F.zeroifnull("RemainingAtNext")
    return (
        OrderedGroups.of(trades, ["Hour", "Symbol"], ["SaleDateTime", "TickId"])
        .running(
            {"RemainingAtNext": running_last(remaining_ns)},
            backwards=True,
            inclusive=False,
        )
        .rows.groupBy("Hour", "Symbol")
        .agg(
            epoch_to_date("Hour", HOUR).alias("TradeDate"),
            epoch_to_hour("Hour", HOUR).alias("HourOfDay"),
            F.count("*").alias("TradeCount"),
            _weighted_avg_price(F.col("Quantity")).alias("VolumeWeightedPrice"),
            _weighted_avg_price(duration_ns).alias("TimeWeightedPrice"),
        )
        .drop("Hour")
    )


def compute_closing_prices(ticks: DataFrame, phases: DataFrame) -> DataFrame:
    """Compute each symbol's ``ClosePrice`` per market and trading day, ignoring off-hours trades.

    Uses the closing auction's VWAP, falling back to the last trade of continuous trading.
    ``Basis`` records which was used: ``auction`` or ``last_trade``.
    """
    group_keys = ["Market", "Symbol", "TradingDay"]
    phase = F.col("Phase")
    in_auction = F.col("AuctionTickId").isNotNull()
    # A single aggregation deduplicates auction trades and keeps only the last continuous trade.
    closing_trades = (
        with_phase(filter_valid_trades(ticks, "Market"), phases)
        .where(phase.isin("continuous", "close_auction"))
        .groupBy(
            *group_keys,
            F.when(phase == "close_auction", F.col("TickId")).alias("AuctionTickId")
        )
        .agg(
            F.max(F.struct("SaleDateTime", "TickId", "Price", "Quantity")).alias(
                "Trade"
            )
        )
        .select("*", "Trade.Price", "Trade.Quantity")
    )
    auction_quantity = F.when(in_auction, F.col("Quantity"))
    last_price = F.max(F.when(~in_auction, F.col("Price")))
    return closing_trades.groupBy(*group_keys).agg(
        F.coalesce(_weighted_avg_price(auction_quantity), last_price).alias(
            "ClosePrice"
        ),
        F.when(F.bool_or(in_auction), "auction").otherwise("last_trade").alias("Basis"),
        F.zeroifnull(F.sum(auction_quantity)).alias("AuctionQuantity"),
    )


def _weighted_avg_price(weight: Column) -> Column:
    return F.sum(F.col("Price") * weight) / F.sum(weight)
