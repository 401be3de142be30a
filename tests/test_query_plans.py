"""Tests for the physical plan properties that determine whether a report scales."""

import re

import pytest

from tickloom.functions.times import DAY, build_period_pushdown_filter
from tickloom.plans import REPORTS
from tickloom.sources.parquet import read_table

# Maximum number of shuffles allowed per report, regardless of their size.
EXPECTED_SHUFFLES = {
    "decode_ticks": 0,
    "format_sale_time": 0,
    "parse_text_times": 0,
    "tag_local_hour": 0,
    "preview_ticks": 0,
    "hourly_summary": 1,
    "hourly_summary_by_symbol": 1,
    "hourly_summary_by_condition": 1,
    "hourly_extreme_ticks": 1,
    "running_day_totals": 1,
    "trailing_hour_summary": 1,
    "hourly_benchmark_prices": 1,
    "intraday_drawdowns": 1,
    "price_spikes": 1,
    "sale_vs_bid_ask": 1,
    "hourly_order_flow": 1,
    "hourly_execution_cost": 2,
    "hourly_quoted_spread": 2,
    "hourly_summary_deduplicated": 2,
    "hourly_summary_market_local": 2,
    "hourly_sector_rollup": 2,
    "market_phase_summary": 2,
    "minute_bars": 2,
    "backtest_breakout_strategy": 3,
}


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(name: str, mode: str = "simple") -> str:
        REPORTS[name](spark, small_dir).explain(mode=mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_report_runs_in_jvm_within_shuffle_limit(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"\bExchange\b", plan)) <= EXPECTED_SHUFFLES[name]
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_hourly_summary_uses_column_pruning_and_partial_aggregation(plan_of):
    plan = plan_of("hourly_summary", "formatted")
    assert (
        "struct<SaleDateTime:bigint,Price:double,Quantity:double,SaleValue:double>"
        in plan
    )
    assert "Batched: true" in plan
    assert "partial_sum(SaleValue" in plan


def test_trade_filters_are_pushed_down_to_parquet(plan_of):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of("minute_bars", "formatted")
    )
    assert (
        "GreaterThan(Price,0.0)" in pushed_filters
        and "IsNotNull(Symbol)" in pushed_filters
    )


def test_period_filter_is_pushed_down_to_parquet_as_ranges(spark, small_dir, capsys):
    period_filter = build_period_pushdown_filter("SaleDateTime", [4, 3], DAY)
    read_table(spark, small_dir, "ticks").where(period_filter).explain(mode="formatted")
    (pushed_filters,) = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert re.findall(r"SaleDateTime,(\d+)", pushed_filters) == [
        str(3 * DAY),
        str(5 * DAY - 1),
    ]


def test_period_filter_covers_many_periods_and_excludes_largest_gap(spark):
    periods = [i * i for i in range(300)]
    filtered_df = spark.range(90_000).where(
        build_period_pushdown_filter("id", periods, 1)
    )
    matched_ids = {row.id for row in filtered_df.collect()}
    assert matched_ids >= set(periods) and periods[-1] - 1 not in matched_ids
