"""Hourly summaries by additional dimensions, and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import corporate_actions, estimates, markets, summaries
from tickloom.scratch import new_scratch_path
from tickloom.sinks.parquet import write_parquet
from tickloom.sources.parquet import read_table, read_tables


def hourly_summary_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deduplicated hourly summary, with the number of duplicates dropped.

    Shows how much duplicate deliveries inflate the raw summary.
    """
    return summaries.summarize_deduplicated(read_table(spark, data_dir, "ticks"))


def hourly_summary_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary and volume-weighted average price for each stock.

    A price range is only meaningful within a single stock.
    """
    return summaries.summarize_by_symbol(read_table(spark, data_dir, "ticks"))


def hourly_summary_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary for each sale condition.

    Separates auctions and other special trades from regular trading.
    """
    return summaries.summarize_by_condition(read_table(spark, data_dir, "ticks"))


def hourly_sector_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by sector and hour, with subtotals and a grand total.

    Lets a dashboard drill down by either dimension from one table.
    """
    return summaries.roll_up_by_sector(
        *read_tables(spark, data_dir, "ticks", "instruments")
    )


def hourly_summary_market_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by market, weekday and hour in each market's local time zone.

    Makes trading days comparable across markets and daylight saving transitions.
    """
    return markets.summarize_by_local_time(
        *read_tables(spark, data_dir, "ticks", "markets")
    )


def market_phase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize by market and trading phase, such as auctions and halts.

    An auction lasts minutes, so hourly buckets mix it with the surrounding trading.
    """
    return markets.summarize_by_phase(
        *read_tables(spark, data_dir, "ticks", "market_phases")
    )


def hourly_summary_current_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly summary for each company under its latest ticker.

    Keeps a company's history continuous, and separate from companies that later reuse a ticker.
    """
    ticks, actions = read_tables(spark, data_dir, "ticks", "corporate_actions")
    return corporate_actions.summarize_by_current_symbol(ticks, actions)


def approx_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of price, size and value by hour of day.

    Unlike the high and low, quantiles are robust to a single bad tick.
    """
    return estimates.estimate_hourly_quantiles(read_table(spark, data_dir, "ticks"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stocks and trades per hour, per date and overall from stored sketches.

    Distinct counts are not additive, but sketches are mergeable, so the ticks are read only once.
    """
    sketches = estimates.build_hourly_sketches(read_table(spark, data_dir, "ticks"))
    stored_sketches = write_parquet(sketches, new_scratch_path(spark, "sketches"))
    return estimates.estimate_distinct_counts(stored_sketches)


def approx_busiest_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently traded stock and price pairs.

    Reveals price levels where orders cluster, and stale feeds that repeat one price.
    """
    return estimates.find_frequent_price_levels(read_table(spark, data_dir, "ticks"))


def sample_ticks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted sample of 200 ticks from each hour of day.

    Small enough for a notebook, and stratified to cover low- and high-volume hours equally.
    """
    return estimates.sample_by_hour(read_table(spark, data_dir, "ticks"))
