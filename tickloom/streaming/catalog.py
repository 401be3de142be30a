"""Registry of streaming jobs by name, with their input feeds and output readers."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.sources.feeds import read_feed
from tickloom.streaming import bars, bursts, corrected, feed, quote_alerts


class StreamingJob(NamedTuple):
    """A job definition. ``start`` takes one stream per feed, in order, then the job's folder."""

    start: Callable[..., StreamingQuery]
    read: Callable[[SparkSession, str], DataFrame]
    feeds: tuple[str, ...] = ("ticks",)

    def start_on(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the job on the Parquet files that arrive in ``<landing_dir>/<feed>``."""
        streams = [
            read_feed(spark, name, f"{landing_dir}/{name}") for name in self.feeds
        ]
        return self.start(*streams, folder, every)


STREAMING_JOBS = {
    "hourly-summary": StreamingJob(feed.start_hourly_summary, feed.read_hourly_summary),
    "archive": StreamingJob(feed.start_archive, feed.read_archive),
    "feed-delay": StreamingJob(feed.start_feed_delay, feed.read_feed_delay),
    "bars": StreamingJob(bars.start_bars, bars.read_bars),
    "price-board": StreamingJob(bars.start_price_board, bars.read_price_board),
    "bursts": StreamingJob(bursts.start_bursts, bursts.read_bursts),
    "quote-alerts": StreamingJob(
        quote_alerts.start_quote_alerts,
        quote_alerts.read_quote_alerts,
        ("ticks", "quotes"),
    ),
    "corrected-summary": StreamingJob(
        corrected.start_corrected_summary,
        corrected.read_corrected_summary,
        ("ticks", "tick_corrections"),
    ),
}
