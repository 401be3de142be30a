"""Reports that compare trades with quotes."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import quotes
from tickloom.sources.parquet import read_table, read_tables


def sale_vs_bid_ask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trade's price with the prevailing bid and ask.

    Shows whether a trade was executed at the best available price.
    """
    return quotes.compare_trades_to_quotes(
        *read_tables(spark, data_dir, "ticks", "quotes")
    )


def hourly_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each stock's hourly volume into buy and sell volume.

    The side is inferred from prices, so trades with an undisclosed side are also covered.
    """
    return quotes.compute_order_flow(*read_tables(spark, data_dir, "ticks", "quotes"))


def hourly_execution_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective spread and five-minute price impact by market and hour of day.

    Shows where and when trading is cheapest.
    """
    return quotes.compute_execution_cost(
        *read_tables(spark, data_dir, "ticks", "quotes")
    )


def hourly_quoted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's time-weighted bid-ask spread by hour of day.

    Time weighting prevents bursts of short-lived quotes from dominating the mean.
    """
    return quotes.compute_time_weighted_spread(read_table(spark, data_dir, "quotes"))
