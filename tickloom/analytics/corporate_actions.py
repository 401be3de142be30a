"""Adjust historical data for stock splits and ticker changes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.analytics.summaries import summarize_by_date_and_hour
from tickloom.functions.measures import is_positive, merge_summary_aggs
from tickloom.functions.times import DAY, epoch_to_date
from tickloom.operators.bars import build_price_bars
from tickloom.operators.copies import deduplicate_trades
from tickloom.operators.graph import resolve_roots
from tickloom.scratch import materialize


def compute_split_adjusted_bars(ticks: DataFrame, actions: DataFrame) -> DataFrame:
    """Compute split-adjusted daily bars.

    ``SplitFactor`` is the product of the symbol's split ratios after the bar's date. Prices are
    divided by it and volume is multiplied by it. ``CloseRatio`` is the adjusted close divided by
    that of the previous traded date.
    """
    latest_first_window = Window.partitionBy("Symbol").orderBy(F.desc("EffectiveDate"))
    splits = _get_effective_actions(
        actions, "SPLIT", "Ratio", is_positive("Ratio")
    ).select(
        "Symbol",
        "EffectiveDate",
        F.product("Ratio").over(latest_first_window).alias("SplitFactor"),
    )
    bars = build_price_bars(deduplicate_trades(ticks), DAY).withColumn(
        "TradeDate", epoch_to_date("Bar", DAY)
    )

    factor = F.coalesce("Next.SplitFactor", F.lit(1.0))
    adjusted_bars = _with_next_action(bars, "Symbol", "TradeDate", splits).select(
        "Symbol",
        "TradeDate",
        factor.alias("SplitFactor"),
        F.try_divide("Open.Price", factor).alias("OpenPrice"),
        F.try_divide("MaxPrice", factor).alias("MaxPrice"),
        F.try_divide("MinPrice", factor).alias("MinPrice"),
        F.try_divide("Close.Price", factor).alias("ClosePrice"),
        (F.col("TotalQuantity") * factor).alias("TotalQuantity"),
    )
    prev_close = F.lag("ClosePrice").over(
        Window.partitionBy("Symbol").orderBy("TradeDate")
    )
    return adjusted_bars.withColumn(
        "CloseRatio", F.try_divide("ClosePrice", prev_close)
    )


def resolve_renames(actions: DataFrame) -> DataFrame:
    """Map each rename's ``Symbol`` and ``EffectiveDate`` to its final ``CurrentSymbol``.

    Each rename links to the first later rename of its new symbol. Dates strictly increase along a
    chain, so there are no cycles even if a company reuses its own or another company's old ticker.
    """
    renames = _get_effective_actions(
        actions, "RENAME", "NewSymbol", F.col("NewSymbol").isNotNull()
    )
    # The last edge of a chain has a target with a null date, which matches no further rename.
    edges = _with_next_action(renames, "NewSymbol", "EffectiveDate", renames).select(
        F.struct("Symbol", "EffectiveDate").alias("Node"),
        F.struct(F.col("NewSymbol").alias("Symbol"), "Next.EffectiveDate").alias(
            "Target"
        ),
    )
    roots = resolve_roots(materialize(edges))
    return roots.select("Node.*", F.col("Target.Symbol").alias("CurrentSymbol"))


def summarize_by_current_symbol(ticks: DataFrame, actions: DataFrame) -> DataFrame:
    """Summarize ticks by latest ticker and hour. Ticks without a date keep their original ticker."""
    hourly_summary = summarize_by_date_and_hour(ticks, "Symbol")
    with_renames = _with_next_action(
        hourly_summary, "Symbol", "TradeDate", resolve_renames(actions)
    )
    current_symbol = F.coalesce("Next.CurrentSymbol", "Symbol").alias("CurrentSymbol")
    return with_renames.groupBy(current_symbol, "HourOfDay").agg(*merge_summary_aggs())


def _get_effective_actions(
    actions: DataFrame, kind: str, value_col: str, is_complete: Column
) -> DataFrame:
    """Return the latest announced complete action of the given kind per symbol and date."""
    dated_actions = actions.where(
        (F.col("Kind") == kind) & F.col("EffectiveDate").isNotNull()
    )
    return (
        dated_actions.where(is_complete)
        .groupBy("Symbol", "EffectiveDate")
        .agg(F.max_by(value_col, "ActionId").alias(value_col))
    )


def _with_next_action(
    df: DataFrame, symbol_col: str, date_col: str, actions: DataFrame
) -> DataFrame:
    """Add the symbol's first action after each row's date as ``Next`` (a forward as-of join)."""
    prev_date = F.lag("EffectiveDate").over(
        Window.partitionBy("Symbol").orderBy("EffectiveDate")
    )
    next_actions = actions.select(
        F.struct(*actions.columns, prev_date.alias("Since")).alias("Next")
    )
    join_condition = [
        F.col(symbol_col) == F.col("Next.Symbol"),
        F.col(date_col) < F.col("Next.EffectiveDate"),
        F.col("Next.Since").isNull() | (F.col(date_col) >= F.col("Next.Since")),
    ]
    return df.join(next_actions, join_condition, "left")
