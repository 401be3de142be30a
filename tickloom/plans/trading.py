"""Profit and risk reports for broker trades and a trading strategy."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.analytics import backtest, brokers
from tickloom.sources.parquet import read_table, read_tables


def match_trade_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each broker's sells to its buys in first-in, first-out (FIFO) order.

    Reports the realized profit per lot and the remaining open lots for accounting.
    """
    return brokers.match_fifo_lots(read_table(spark, data_dir, "ticks_typed"))


def broker_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each broker's 99% hourly value at risk and expected shortfall.

    Uses historical simulation to show how much margin the broker's final positions require.
    """
    return brokers.compute_value_at_risk(
        *read_tables(spark, data_dir, "ticks", "ticks_typed")
    )


def backtest_breakout_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a price breakout strategy on each stock with three lookback periods.

    Shows whether the strategy is profitable after transaction costs before capital is committed.
    """
    return backtest.backtest_breakout(read_table(spark, data_dir, "ticks"))
