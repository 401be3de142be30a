"""Trade and quote analytics: price position, order flow, execution cost and quoted spread.

Each trade is matched to its symbol's latest usable quote at or before it on the same UTC date;
ties within a nanosecond go to the highest ``QuoteId``. The as-of join sorts both feeds into one
timeline and forward-fills quotes, so a trade never matches more than one quote.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    epoch_to_date,
    floor_div,
    epoch_to_hour,
)
from tickloom.operators.cleaning import (
    is_usable_quote,
    filter_valid_trades,
    with_nanosecond_times,
)
from tickloom.operators.ordered import OrderedGroups, running_last

BASIS_POINTS = 10_000

_SYMBOL_DATE_KEYS = ["Symbol", "TradeDate"]


def midpoint(quote_col: str) -> Column:
    """Return the bid-ask midpoint of the quote in the struct column ``quote_col``."""
    return (F.col(f"{quote_col}.BidPrice") + F.col(f"{quote_col}.AskPrice")) / 2


def asof_join_quotes(
    ticks: DataFrame, quotes: DataFrame, *extra_cols: str
) -> OrderedGroups:
    """Return trades ordered per symbol and date, with prevailing ``Quote`` and ``PreviousPrice``.

    A trade's ``TickId`` is in ``Id``, and its time in ``TradeDate`` and ``TimeOfDay``.
    """
    timeline = _union_trades_and_quotes(
        filter_valid_trades(ticks, *extra_cols), _get_quote_events(quotes)
    )
    running_aggs = {
        "Quote": running_last(_build_quote_struct()),
        "PreviousPrice": running_last(F.col("Price")),
    }
    return (
        OrderedGroups.of(timeline, _SYMBOL_DATE_KEYS, ["TimeOfDay", "IsTrade", "Id"])
        .running(running_aggs, inclusive=False)
        .where(F.col("IsTrade"))
    )


def compare_trades_to_quotes(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each trade with its prevailing quote, quote age and price position versus the quote."""
    price = F.col("Price")
    bid = F.col("Quote.BidPrice")
    ask = F.col("Quote.AskPrice")
    position = (
        F.when(bid.isNull(), "no_quote")
        .when(price < bid, "below_bid")
        .when(price == bid, "at_bid")
        .when(price < ask, "inside")
        .when(price == ask, "at_ask")
        .otherwise("above_ask")
    )
    return asof_join_quotes(ticks, quotes).rows.select(
        F.col("Id").alias("TickId"),
        "Symbol",
        "Price",
        "Quote.QuoteId",
        bid,
        ask,
        (F.col("TimeOfDay") - F.col("Quote.TimeOfDay")).alias("QuoteAgeNanos"),
        position.alias("PricePosition"),
    )


def compute_order_flow(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each symbol's hourly volume by trade side: buy, sell or unknown.

    A trade at or above the ask is a buy, and one at or below the bid is a sell. Any other trade
    takes the direction of the latest price change that day (Ellis, Michaely and O'Hara 2000).
    """
    direction = F.nullifzero(F.signum(F.col("Price") - F.col("PreviousPrice")))
    trades = (
        asof_join_quotes(ticks, quotes)
        .running({"LastChange": running_last(direction)})
        .rows
    )
    side = F.coalesce(_infer_side_from_quote(), "LastChange", F.lit(0))
    sides = {"BuyQuantity": 1, "SellQuantity": -1, "UnknownQuantity": 0}
    return trades.groupBy(
        *_SYMBOL_DATE_KEYS, epoch_to_hour("TimeOfDay").alias("HourOfDay")
    ).agg(
        *(
            F.sum(F.when(side == sign, F.col("Quantity")).otherwise(0)).alias(name)
            for name, sign in sides.items()
        )
    )


def compute_execution_cost(
    ticks: DataFrame, quotes: DataFrame, horizon: int = 5 * MINUTE
) -> DataFrame:
    """Compute effective spread and price impact per market and hour.

    Only trades at or outside the quote are included. ``EffectiveSpreadBps`` is twice the distance
    from the midpoint to the price, and ``PriceImpactBps`` is twice the midpoint's change over
    ``horizon``. Both are signed by trade side and weighted by quantity.
    """
    if not 0 <= horizon <= DAY:
        raise ValueError("the horizon must lie between zero and one day")
    # Replicate each date's early quotes to the previous date for horizons that cross midnight.
    time = F.col("TimeOfDay")
    days_back = F.col("DaysBack")
    quote_events = (
        _get_quote_events(quotes)
        .withColumn(
            "DaysBack", F.explode(F.sequence(F.lit(0), (time < horizon).cast("int")))
        )
        .withColumn("TradeDate", F.date_sub("TradeDate", days_back))
        .withColumn("TimeOfDay", time + days_back * DAY)
        .drop("DaysBack")
    )
    timeline = _union_trades_and_quotes(
        filter_valid_trades(ticks, "Market"), quote_events
    )
    horizon_time = F.when(F.col("IsTrade"), time + horizon).otherwise(time)
    side = _infer_side_from_quote()
    trades = (
        OrderedGroups.of(timeline, _SYMBOL_DATE_KEYS, ["TimeOfDay", "IsTrade", "Id"])
        .running({"Quote": running_last(_build_quote_struct())})
        .reordered([horizon_time, "IsTrade", "Id"])
        .running(
            {"LaterMidpoint": running_last((F.col("BidPrice") + F.col("AskPrice")) / 2)}
        )
        .where(side.isNotNull())
        .rows
    )

    def weighted_cost_bps(price_col: str) -> Column:
        cost = (
            2
            * BASIS_POINTS
            * side
            * (F.col(price_col) - midpoint("Quote"))
            / midpoint("Quote")
        )
        return F.sum(cost * F.col("Quantity")) / F.sum("Quantity")

    return trades.groupBy("Market", epoch_to_hour(time).alias("HourOfDay")).agg(
        F.count("*").alias("TradeCount"),
        weighted_cost_bps("Price").alias("EffectiveSpreadBps"),
        weighted_cost_bps("LaterMidpoint").alias("PriceImpactBps"),
    )


def compute_time_weighted_spread(
    quotes: DataFrame, *, by_date: bool = False
) -> DataFrame:
    """Compute each symbol's time-weighted mean spread per hour of day.

    A quote is in effect until the symbol's next quote on the same date, and its duration is split
    across the hours it spans. Set ``by_date`` to also group by date.
    """
    start = F.col("Ended.TimeOfDay")
    end = F.col("TimeOfDay")
    hour = F.col("HourOfDay")
    quote_intervals = (
        OrderedGroups.of(
            _get_quote_events(quotes), _SYMBOL_DATE_KEYS, ["TimeOfDay", "Id"]
        )
        .running({"Ended": running_last(_build_quote_struct())}, inclusive=False)
        .where(end > start)
        .rows
    )
    hours = F.sequence(
        floor_div(start, HOUR).cast("int"), floor_div(end - 1, HOUR).cast("int")
    )
    overlap_nanos = F.least(end, (hour + 1) * HOUR) - F.greatest(start, hour * HOUR)
    spread = F.col("Ended.AskPrice") - F.col("Ended.BidPrice")
    spread_bps = BASIS_POINTS * spread / midpoint("Ended")
    return (
        quote_intervals.withColumn("HourOfDay", F.explode(hours))
        .groupBy(*(_SYMBOL_DATE_KEYS if by_date else ["Symbol"]), "HourOfDay")
        .agg(
            F.sum(overlap_nanos).alias("QuotedNanos"),
            (F.sum(spread_bps * overlap_nanos) / F.sum(overlap_nanos)).alias(
                "MeanSpreadBps"
            ),
        )
    )


def _infer_side_from_quote() -> Column:
    """Return 1 for a trade at or above the ask, -1 at or below the bid, and null otherwise."""
    price = F.col("Price")
    return F.when(price >= F.col("Quote.AskPrice"), 1).when(
        price <= F.col("Quote.BidPrice"), -1
    )


def _build_quote_struct() -> Column:
    """Build the struct of quote fields to forward-fill; null for trade rows."""
    quote_struct = F.struct(
        F.col("Id").alias("QuoteId"), "TimeOfDay", "BidPrice", "AskPrice"
    )
    return F.when(~F.col("IsTrade"), quote_struct)


def _get_quote_events(quotes: DataFrame) -> DataFrame:
    """Return usable quotes with their date and time of day, without deduplicating."""
    usable_quotes = with_nanosecond_times(quotes).where(is_usable_quote())
    return usable_quotes.select(
        "Symbol",
        epoch_to_date("QuoteDateTime").alias("TradeDate"),
        F.pmod("QuoteDateTime", F.lit(DAY)).alias("TimeOfDay"),
        F.lit(False).alias("IsTrade"),
        F.col("QuoteId").alias("Id"),
        "BidPrice",
        "AskPrice",
    )


def _union_trades_and_quotes(trades: DataFrame, quote_events: DataFrame) -> DataFrame:
    """Union trades and quotes by column name, filling missing columns with nulls."""
    event_cols = {
        "TradeDate": epoch_to_date("SaleDateTime"),
        "TimeOfDay": F.pmod("SaleDateTime", F.lit(DAY)),
        "IsTrade": F.lit(True),
        "Id": F.col("TickId"),
    }
    trade_events = trades.withColumns(event_cols).drop("SaleDateTime", "TickId")
    return trade_events.unionByName(quote_events, allowMissingColumns=True)
