"""Reports that replay the recorded feeds through each streaming job and return its output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.measures import MEASURES
from tickloom.operators.cleaning import TRADE_COLUMNS
from tickloom.operators.corrections import CORRECTABLE_COLUMNS
from tickloom.scratch import new_scratch_path
from tickloom.sources.parquet import read_table
from tickloom.streaming.catalog import STREAMING_JOBS
from tickloom.streaming.replay import replay

_TRADE_FEED_COLUMNS = ("TickId", *TRADE_COLUMNS)
_QUOTE_FEED_COLUMNS = ("QuoteId", "Symbol", "QuoteDateTime", "BidPrice", "AskPrice")
_TICK_FEED_COLUMNS = ("TickId", *CORRECTABLE_COLUMNS)
_CORRECTION_FEED_COLUMNS = ("CorrectionId", "Kind", "IssuedAt", *_TICK_FEED_COLUMNS)


def stream_hourly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a continuously updated CSV of the hourly summary.

    Produces the same file as the batch job, with lower latency.
    """
    return _replay_job(
        spark, data_dir, "hourly-summary", ticks=["SaleDateTime", *MEASURES]
    )


def stream_archive_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming tick to the archive exactly once.

    Downstream consumers do not need to deduplicate.
    """
    archive_df = _replay_job(spark, data_dir, "archive", ticks=["*"])
    return archive_df.select("TickId", "Symbol", "TradeDate", "SaleDateTime", *MEASURES)


def stream_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each market's feed latency over sliding windows of arrival time.

    Rising latency warns that live metrics are becoming stale.
    """
    return _replay_job(
        spark, data_dir, "feed-delay", ticks=["Market", "SaleDateTime", "ReceivedAt"]
    )


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build live five-minute bars, dropping trades that arrive over ten minutes late.

    The lateness threshold lets users treat a bar as final soon after its window closes.
    """
    return _replay_job(
        spark, data_dir, "bars", ticks=[*_TRADE_FEED_COLUMNS, "ReceivedAt"]
    )


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each stock's latest price, daily range and daily volume.

    A late-arriving trade never overwrites a newer price.
    """
    return _replay_job(spark, data_dir, "price-board", ticks=_TRADE_FEED_COLUMNS)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each stock's trades into bursts separated by inactivity gaps.

    A long burst in a thinly traded stock is an early sign of news.
    """
    return _replay_job(spark, data_dir, "bursts", ticks=_TRADE_FEED_COLUMNS)


def stream_trades_outside_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced outside every bid and ask of the preceding minute.

    Either the trade or the quote feed is wrong, and both cases need prompt investigation.
    """
    return _replay_job(
        spark,
        data_dir,
        "quote-alerts",
        ticks=_TRADE_FEED_COLUMNS,
        quotes=_QUOTE_FEED_COLUMNS,
    )


def stream_corrected_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live hourly summary with all amendments and cancellations applied.

    No end-of-day restatement is needed.
    """
    return _replay_job(
        spark,
        data_dir,
        "corrected-summary",
        ticks=_TICK_FEED_COLUMNS,
        tick_corrections=_CORRECTION_FEED_COLUMNS,
    )


def _replay_job(
    spark: SparkSession, data_dir: str, job: str, **columns: Sequence[str]
) -> DataFrame:
    """Replay all recorded rows through ``job``; ``columns`` maps each feed to the columns it reads."""
    feeds = {name: read_table(spark, data_dir, name) for name in columns}
    return replay(
        STREAMING_JOBS[job], feeds, new_scratch_path(spark, job), columns=columns
    )
