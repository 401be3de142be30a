"""Backtests of trading strategies on historical prices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.times import MINUTE, epoch_to_date
from tickloom.operators.bars import build_price_bars
from tickloom.operators.cleaning import filter_valid_trades


def backtest_breakout(
    ticks: DataFrame, lookbacks: Sequence[int] = (5, 20, 60), cost_rate: float = 0.0005
) -> DataFrame:
    """Return a breakout strategy's volume, turnover and net profit per symbol and lookback.

    A minute bar that closes above all of the date's previous ``lookback`` closes signals a long
    position of one share, and a close below all of them signals a short position of one share.
    Positions are entered at the next bar's open and closed out at the date's last price.
    Transaction costs are ``cost_rate`` times turnover.

    All lookbacks share one window, with at most 1,440 minute bars per symbol and date partition.
    """
    if min(lookbacks, default=0) < 1:
        raise ValueError("at least one lookback is needed, and each must be positive")
    day_window = Window.partitionBy("Symbol", "TradeDate").orderBy("Bar")
    close = F.col("ClosePrice")

    def build_signal(lookback: int) -> Column:
        frame = day_window.rowsBetween(-lookback, -1)
        is_above = close > F.max(close).over(frame)
        is_below = close < F.min(close).over(frame)
        return F.when(
            F.row_number().over(day_window) > lookback,
            F.when(is_above, 1).when(is_below, -1),
        )

    def build_position(lookback: int) -> Column:
        frame = day_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(
            F.last(f"Signal{lookback}", ignorenulls=True).over(frame), F.lit(0)
        )

    def build_orders(lookback: int) -> Column:
        position = F.col(f"Holding{lookback}")
        return F.struct(
            F.lit(lookback).alias("Lookback"),
            (position - F.lag(position, 1, 0).over(day_window)).alias("AtOpen"),
            F.when(F.lead("Bar").over(day_window).isNull(), -position)
            .otherwise(0)
            .alias("AtClose"),
        )

    open_notional = F.col("AtOpen") * F.col("OpenPrice")
    close_notional = F.col("AtClose") * close
    turnover = F.sum(F.abs(open_notional) + F.abs(close_notional))
    return (
        build_price_bars(filter_valid_trades(ticks), MINUTE)
        .selectExpr(
            "Symbol", "Bar", "Open.Price AS OpenPrice", "Close.Price AS ClosePrice"
        )
        .withColumn("TradeDate", epoch_to_date("Bar", MINUTE))
        .withColumns(
            {f"Signal{lookback}": build_signal(lookback) for lookback in lookbacks}
        )
        .withColumns(
            {f"Holding{lookback}": build_position(lookback) for lookback in lookbacks}
        )
        .withColumn("Dealings", F.array(*map(build_orders, set(lookbacks))))
        .select("Symbol", "OpenPrice", close, F.inline("Dealings"))
        .groupBy("Symbol", "Lookback")
        .agg(
            F.sum(F.abs("AtOpen") + F.abs("AtClose")).alias("SharesTraded"),
            turnover.alias("Turnover"),
            (F.sum(-open_notional - close_notional) - cost_rate * turnover).alias(
                "NetProfit"
            ),
        )
    )
