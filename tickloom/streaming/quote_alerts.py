"""Alerts for trades priced outside the bid-ask range of the preceding minute.

A stream-stream join would pair each trade with every quote in that minute, and could not retract an
alert when a late quote explains the price. Instead, both feeds are written to a log partitioned by
date and sorted by time. Each micro-batch reads back the relevant hours, recomputes only the
affected symbol-minutes, and replaces their alerts.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.times import (
    MINUTE,
    build_period_pushdown_filter,
    epoch_to_date,
    floor_div,
)
from tickloom.operators.cleaning import is_valid_trade, is_usable_quote
from tickloom.operators.id_sets import (
    is_in_packed_set,
    pack_ids,
    with_adjacent_ids,
    word_id_bounds,
)
from tickloom.operators.ordered import running_max, running_min, total
from tickloom.operators.trailing import with_trailing_aggregates
from tickloom.scratch import staged
from tickloom.sinks.parquet import collect_partition_dates
from tickloom.sinks.versioned import ChangeId, VersionedTable
from tickloom.streaming.logs import DateLog
from tickloom.streaming.runtime import start_foreach_batch


def start_quote_alerts(
    ticks: DataFrame, quotes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates the alerts table as trades and quotes arrive."""
    spark = ticks.sparkSession
    table = VersionedTable(spark, f"{folder}/alerts", "TradeDate")
    log = DateLog(spark, f"{folder}/events")
    dates_agg = collect_partition_dates(
        *(epoch_to_date(minute, MINUTE) for minute in word_id_bounds())
    )

    def process_batch(batch: DataFrame, change_id: ChangeId) -> None:
        log.append(batch, change_id.sequence, "Time")
        observation = Observation()
        observed = _affected_minutes(batch).observe(
            observation, dates_agg, F.collect_set("Word").alias("Words")
        )
        with staged(spark, observed) as affected_minutes:
            dates = observation.get["Days"]
            time_filter = build_period_pushdown_filter(
                "Time", observation.get["Words"], 64 * MINUTE
            )
            candidates = log.read(batch.schema, dates).where(time_filter)
            alerts = _detect_alerts(
                _filter_by_affected_minutes(candidates, affected_minutes, "left_semi")
            )
            if table.version:
                alerts = alerts.unionByName(
                    _filter_by_affected_minutes(
                        table.read(dates), affected_minutes, "left_anti"
                    )
                )
            table.replace(alerts, dates, change_id)

    return start_foreach_batch(
        _union_events(ticks, quotes), process_batch, folder, every
    )


def read_quote_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flagged trades with the count and price range of their recent quotes."""
    alerts = (
        VersionedTable(spark, f"{folder}/alerts")
        .read()
        .withColumnRenamed("Id", "TickId")
    )
    return alerts.select(
        "TickId", "Symbol", "Price", "QuoteCount", "LowestBid", "HighestAsk"
    )


def _union_events(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union valid trades and usable quotes into a single event stream."""
    trades = ticks.where(is_valid_trade()).selectExpr(
        "true AS IsTrade", "TickId AS Id", "Symbol", "SaleDateTime AS Time", "Price"
    )
    price_columns = ("BidPrice", "AskPrice")
    usable_quotes = quotes.where(is_usable_quote()).selectExpr(
        "false AS IsTrade",
        "QuoteId AS Id",
        "Symbol",
        "QuoteDateTime AS Time",
        *price_columns,
    )
    events = trades.unionByName(usable_quotes, allowMissingColumns=True)
    return events.withColumn("TradeDate", epoch_to_date("Time"))


def _affected_minutes(events: DataFrame) -> DataFrame:
    """Return packed sets of the trade minutes and quote minutes to reprocess for each symbol.

    An event affects trades in its own minute and the next. Evaluating those trades also requires
    quotes from one minute earlier.
    """
    event_minutes = pack_ids(
        events.withColumn("Minute", floor_div("Time", MINUTE)), "Minute", "Symbol"
    )
    trade_minutes = with_adjacent_ids(event_minutes, 1, "Symbol").withColumn(
        "IsTrade", F.lit(True)
    )
    return trade_minutes.union(
        with_adjacent_ids(trade_minutes, -1, "Symbol").withColumn(
            "IsTrade", F.lit(False)
        )
    )


def _filter_by_affected_minutes(
    events: DataFrame, affected_minutes: DataFrame, how: str
) -> DataFrame:
    """Return the events inside (semi join) or outside (anti join) ``affected_minutes``."""
    with_minute = events.withColumn("Minute", floor_div("Time", MINUTE))
    key_conditions = [
        with_minute[key] == affected_minutes[key] for key in ("Symbol", "IsTrade")
    ]
    return with_minute.join(
        affected_minutes, [*key_conditions, is_in_packed_set("Minute")], how
    ).drop("Minute")


def _detect_alerts(events: DataFrame) -> DataFrame:
    """Return the trades in ``events`` priced outside the preceding minute's bid-ask range."""
    aggregates = {
        "QuoteCount": total(F.when(~F.col("IsTrade"), 1)),
        "LowestBid": running_min(F.col("BidPrice")),
        "HighestAsk": running_max(F.col("AskPrice")),
    }
    # Extend the window by one nanosecond to include quotes made exactly one minute earlier.
    with_quote_stats = with_trailing_aggregates(
        events, ["Symbol"], "Time", ["IsTrade", "Id"], MINUTE + 1, aggregates
    )
    return with_quote_stats.where(
        ~F.col("Price").between(F.col("LowestBid"), F.col("HighestAsk"))
    )
