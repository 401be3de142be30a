"""Volume and price time-series reports for each stock."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import (
    benchmarks,
    brokers,
    comovement,
    corporate_actions,
    outliers,
    prices,
    volatility,
    volume,
)
from tickloom.sources.parquet import read_table, read_tables


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's typical share of daily volume in each hour.

    Provides a schedule for executing a large order with minimal market impact.
    """
    return volume.compute_volume_curves(read_table(spark, data_dir, "ticks"))


def top_symbols_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most traded stocks for each date and hour.

    Their volume shares show whether activity was broad or concentrated in a few stocks.
    """
    return volume.rank_symbols_by_volume(read_table(spark, data_dir, "ticks"))


def relative_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stock's hourly volume with the same hour on its previous five trading days.

    Distinguishes unusual surges from the normal peaks at the open and close.
    """
    return volume.compute_relative_volume(read_table(spark, data_dir, "ticks"))


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades above the exact 99th percentile of their stock's trade sizes.

    Block trade size varies by stock, so each stock has its own threshold.
    """
    return volume.find_block_trades(read_table(spark, data_dir, "ticks"))


def broker_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's daily buys, sells and cumulative position in each stock.

    Shows who is accumulating a stock through off-book trades.
    """
    return brokers.compute_daily_positions(read_table(spark, data_dir, "ticks_typed"))


def hourly_extreme_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trades that set each stock's highest and lowest price in each hour of day.

    A suspect high or low can be looked up by its ID.
    """
    return prices.find_high_low_trades(read_table(spark, data_dir, "ticks"))


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute open, high, low and close (OHLC) bars.

    The standard input for charts and backtests, at a fraction of the size of the tick data.
    """
    return prices.time_bars(read_table(spark, data_dir, "ticks"))


def daily_bars_split_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars adjusted for subsequent stock splits.

    Without the adjustment, a two-for-one split looks like a 50% price drop.
    """
    ticks, actions = read_tables(spark, data_dir, "ticks", "corporate_actions")
    return corporate_actions.compute_split_adjusted_bars(ticks, actions)


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each stock to five-minute intervals, forward-filling the last price.

    Most time-series methods need evenly spaced points.
    """
    return prices.resample_trades(read_table(spark, data_dir, "ticks"))


def running_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's running daily volume, average price and range at every trade.

    Reconstructs the point-in-time statistics that a trader would have seen.
    """
    return prices.compute_running_daily_stats(read_table(spark, data_dir, "ticks"))


def trailing_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's trailing one-hour volume and price range at every trade.

    A sliding window avoids the discontinuities of fixed hourly buckets.
    """
    return prices.trailing_summary(read_table(spark, data_dir, "ticks"))


def hourly_benchmark_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's volume-weighted and time-weighted average price per traded hour.

    VWAP and TWAP are the standard benchmarks for an order executed over that hour.
    """
    return benchmarks.compute_vwap_and_twap(read_table(spark, data_dir, "ticks"))


def official_closing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily close from the closing auction, or else the last regular trade.

    The day's last tick is often an off-hours trade that is unsuitable for valuation.
    """
    return benchmarks.compute_closing_prices(
        *read_tables(spark, data_dir, "ticks", "market_phases")
    )


def intraday_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's maximum intraday drawdown.

    The daily high and low alone do not show which came first.
    """
    return prices.compute_max_drawdowns(read_table(spark, data_dir, "ticks"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than 5% from the median of the surrounding trades.

    These are likely bad ticks and should be reviewed before they set a high or low.
    """
    return outliers.find_spikes(read_table(spark, data_dir, "ticks"))


def clipped_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's daily high and low after sigma-clipping price outliers.

    Provides a usable range before any correction notices arrive.
    """
    return outliers.compute_sigma_clipped_range(read_table(spark, data_dir, "ticks"))


def hourly_realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's realized volatility by hour of day.

    Shows the hours in which resting orders carry the most risk.
    """
    return volatility.realized_volatility(read_table(spark, data_dir, "ticks"))


def smoothed_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's exponentially weighted (EWMA) volatility per minute.

    This risk metric reacts to a shock immediately and then decays gradually.
    """
    return volatility.compute_ewma_volatility(read_table(spark, data_dir, "ticks"))


def sector_return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of hourly returns for stocks in the same sector.

    Finds hedges and candidates for pair trading.
    """
    return comovement.compute_sector_correlations(
        *read_tables(spark, data_dir, "ticks", "instruments")
    )


def closest_sector_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stock's top three sector peers by hourly return correlation.

    Identifies the best hedges in three rows per stock, regardless of sector size.
    """
    return comovement.find_sector_peers(
        *read_tables(spark, data_dir, "ticks", "instruments")
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stocks whose daily price movements are correlated.

    Reveals portfolio concentration that sector labels miss.
    """
    return comovement.cluster_correlated_symbols(read_table(spark, data_dir, "ticks"))
