"""Streaming readers for feed landing directories."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.parquet import accept_nanosecond_timestamps

FEED_SCHEMAS = {
    "ticks": """
        TickId bigint, Symbol string, Market string, SaleDateTime bigint, Price double,
        Quantity double, SaleValue double, Aggressor string, Conditions array<string>,
        Remark string, ReceivedAt timestamp_ntz, DeliveryId bigint
    """,
    "quotes": """
        QuoteId bigint, Symbol string, QuoteDateTime bigint, BidPrice double, AskPrice double,
        BidSize double, AskSize double
    """,
    "tick_corrections": """
        CorrectionId bigint, TickId bigint, Kind string, IssuedAt timestamp_ntz, Symbol string,
        SaleDateTime bigint, Price double, Quantity double, SaleValue double, Reason string
    """,
}

# By default, Spark skips files more than a week older than the newest file it has seen.
_UNLIMITED_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession, feed: str, landing_dir: str, max_batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Stream the Parquet files under ``landing_dir`` using the declared schema for ``feed``.

    A backlog larger than ``max_batch_bytes`` is processed in multiple micro-batches.
    """
    accept_nanosecond_timestamps(spark)
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(FEED_SCHEMAS[feed]).parquet(
        landing_dir, recursiveFileLookup=True
    )
