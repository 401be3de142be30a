"""Tests that skewed groups are distributed across tasks without changing the results."""

from unittest.mock import patch

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests import awkward
from tests.comparison import assert_same_rows, run_sql
from tests.tables import to_epoch_nanos, make_quote, tick, write_tables
from tickloom.analytics.outliers import compute_sigma_clipped_range
from tickloom.functions.times import SECOND
from tickloom.operators.copies import deduplicate_ticks_with_counts
from tickloom.operators.ordered import OrderedGroups, total
from tickloom.operators.slices import WHOLE_GROUP_ROWS_SETTING, find_oversized_groups
from tickloom.plans import REPORTS
from tickloom.plans.definitions import load_report_sql
from tickloom.session import settings
from tickloom.sources.parquet import read_table

# Reports whose plan changes when a group is oversized.
ADAPTIVE_REPORTS = [
    "hourly_summary_deduplicated",
    "minute_bars",
    "running_day_totals",
    "trailing_hour_summary",
    "hourly_benchmark_prices",
    "intraday_drawdowns",
    "price_spikes",
    "large_trades",
    "sale_vs_bid_ask",
    "hourly_order_flow",
    "hourly_execution_cost",
    "hourly_quoted_spread",
    "stream_trades_outside_quotes",
    "match_trade_lots",
    "missing_tick_ranges",
]

ROW_COUNT = 120_000

# SQL expressions for the (Id, Position) of the skewed third of the rows in each scenario.
SKEW_SCENARIOS = {
    "one group": ("id", "id"),
    "one instant": ("id", "7"),
    "copies of one row": ("0", "7"),
}


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write the edge-case tables with added skew: a hot hour, a hot timestamp and many duplicates."""
    tables = awkward.generate_tables(seed=2, size=600)
    start_nanos = to_epoch_nanos("2024-10-05 23:00")
    for i in range(900):
        event_time = start_nanos + (1800 if i % 3 == 0 else 4 * i) * SECOND
        price = 100 + i * 37 % 11 / 4 + 20 * (i % 97 == 0)
        bid = 100 + i * 13 % 7 / 4
        tables["ticks"].append(tick(10_000 + i, event_time, price, 1.0 + i))
        tables["quotes"].append(make_quote(10_000 + i, event_time, bid, bid + 0.5))
        tables["tick_receipts"].append({"TickId": 1_000 + 3 * i, "SessionId": -1})
        report = tables["ticks_typed"][i % 200] | {
            "Symbol": "AAA",
            "Quantity": 1 + i % 7,
        }
        tables["ticks_typed"].append(report | {"ReportId": 10_000 + i})
    for table_name in ("ticks", "quotes"):
        tables[table_name] += tables[table_name][-2:-1] * 500
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


@pytest.mark.parametrize("name", ADAPTIVE_REPORTS)
def test_oversized_group_plan_matches_reference_sql(spark, crowded_dir, name):
    with settings(spark, {WHOLE_GROUP_ROWS_SETTING: "50"}):
        assert_same_rows(
            REPORTS[name](spark, crowded_dir),
            run_sql(crowded_dir, load_report_sql(name)),
        )


@pytest.mark.parametrize("crowd", SKEW_SCENARIOS)
def test_skewed_rows_are_balanced_across_partitions(spark, crowd):
    skewed_id_expr, skewed_position_expr = SKEW_SCENARIOS[crowd]
    df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, -1, id % 1000) AS Key",
        f"if(id % 3 = 0, {skewed_id_expr}, id) AS Id",
        f"if(id % 3 = 0, {skewed_position_expr}, id) AS Position",
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {WHOLE_GROUP_ROWS_SETTING: "1000", **no_coalesce_conf}):
        groups = OrderedGroups.of(df, ["Key"], ["Position"], ["Id"])
        counts_df = groups.running({"Passed": total(F.lit(1))}).rows
        partition_stats = (
            counts_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("Passed"))
            .collect()
        )

    assert groups.is_sliced
    assert max(row[1] for row in partition_stats) < ROW_COUNT / 5
    assert max(row[2] for row in partition_stats) == (
        80 if crowd == "copies of one row" else ROW_COUNT // 3
    )


@pytest.mark.parametrize("key", ["id DIV 20", "if(id % 3 = 0, -1, id DIV 20)"])
def test_sort_partition_size_stays_bounded_as_input_grows(spark, key):
    for row_count in (ROW_COUNT // 4, ROW_COUNT):
        df = spark.range(row_count).selectExpr(f"{key} AS Key", "id AS Position")
        with settings(
            spark, {WHOLE_GROUP_ROWS_SETTING: "200", "spark.tickloom.taskRows": "3000"}
        ):
            groups = OrderedGroups.of(df, ["Key"], ["Position"])
        for ordered_groups in (groups, groups.reordered([-F.col("Position")])):
            counts_df = ordered_groups.running({"Passed": total(F.lit(1))}).rows
            partition_stats = (
                counts_df.groupBy(F.spark_partition_id())
                .agg(F.count("Passed"))
                .collect()
            )
            assert sum(row[1] for row in partition_stats) == row_count
            assert max(row[1] for row in partition_stats) < 6_000


def test_running_totals_are_correct_with_thousands_of_slices(spark):
    df = spark.range(ROW_COUNT).selectExpr("id % 2 AS Key", "id DIV 2 AS Position")
    with (
        settings(spark, {WHOLE_GROUP_ROWS_SETTING: "40"}),
        patch.object(SparkContext, "defaultParallelism", 4_000),
    ):
        groups = OrderedGroups.of(df, ["Key"], ["Position"])
    counts_df = groups.running({"Passed": total(F.lit(1))}).rows
    assert counts_df.where("Passed = Position + 1").count() == ROW_COUNT


def test_deduplication_uses_partial_aggregation_and_is_lazy(spark, capsys):
    ticks_df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 3 = 0, 0, id) AS TickId", "id AS Price"
    )
    deduplicated_df = deduplicate_ticks_with_counts(ticks_df, "Price")
    deduplicated_df.explain()
    assert "partial_count" in capsys.readouterr().out
    assert deduplicated_df.where("Rows > 1").drop("Price").collect() == [
        (0, ROW_COUNT // 3)
    ]
    deduplicate_ticks_with_counts(ticks_df.where("assert_true(TickId < 0) IS NULL"))


def test_oversized_group_is_sliced_even_when_small_fraction_of_table(spark):
    df = spark.range(ROW_COUNT).selectExpr(
        "if(id % 20 = 0, -1, id) AS Key", "id DIV 20 AS Position"
    )
    with settings(spark, {WHOLE_GROUP_ROWS_SETTING: "100"}):
        groups = OrderedGroups.of(df, ["Key"], ["Position"])
    counts_df = groups.running({"Passed": total(F.lit(1))}).rows
    assert groups.is_sliced
    assert (
        counts_df.where("Passed = if(Key = -1, Position + 1, 1)").count() == ROW_COUNT
    )


def test_reordering_sliced_groups_does_not_rescan_source_files(spark, crowded_dir):
    with settings(spark, {WHOLE_GROUP_ROWS_SETTING: "50"}):
        costs_df = REPORTS["hourly_execution_cost"](spark, crowded_dir)
    assert not any(crowded_dir in file for file in costs_df.inputFiles())


def test_large_uniform_groups_are_not_sliced(spark):
    group_count = 8 * max(spark.sparkContext.defaultParallelism, 8)
    df = spark.range(ROW_COUNT).select((F.col("id") % group_count).alias("Key"))
    with settings(spark, {WHOLE_GROUP_ROWS_SETTING: "100"}):
        assert find_oversized_groups(df, ["Key"]) is None


def test_sigma_clipping_matches_reference_sql_when_price_levels_exceed_bins(
    spark, crowded_dir
):
    clipped_df = compute_sigma_clipped_range(
        read_table(spark, crowded_dir, "ticks"), bins=5
    )
    assert_same_rows(
        clipped_df, run_sql(crowded_dir, load_report_sql("clipped_price_range"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "tag_local_hour",
        "market_phase_summary",
        "large_trades",
        "apply_tick_corrections",
    ],
)
def test_lookup_joins_match_reference_sql_with_auto_broadcast_disabled(
    spark, crowded_dir, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            REPORTS[name](spark, crowded_dir),
            run_sql(crowded_dir, load_report_sql(name)),
        )
