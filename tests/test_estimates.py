"""Tests that approximate aggregates and samples stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from tests.comparison import assert_same_rows, query
from tests.tables import create_df, collect_sorted_rows, tick
from tickloom.analytics import estimates
from tickloom.functions.measures import MEASURES
from tickloom.plans import summaries
from tickloom.sources.parquet import read_table

parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["awkward", "large"], indirect=True
)


def fill_null_hours(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.fillna({"HourOfDay": -1})


@parametrize_all_datasets
def test_quantiles_are_input_values_within_rank_error_bound(spark, data_dir):
    ticks_pdf = query(
        data_dir, "SELECT HourOfDay, Price, Quantity, SaleValue FROM timed_ticks"
    )
    unpivoted_pdf = fill_null_hours(ticks_pdf).melt(
        "HourOfDay", list(MEASURES), "Measure"
    )
    groups = unpivoted_pdf[np.isfinite(unpivoted_pdf["value"])].groupby(
        ["HourOfDay", "Measure"]
    )["value"]
    estimated_pdf = fill_null_hours(
        summaries.approx_hourly_quantiles(spark, data_dir).toPandas()
    )

    assert len(estimated_pdf) == groups.ngroups
    for row in estimated_pdf.to_dict("records"):
        sorted_values = np.sort(groups.get_group((row["HourOfDay"], row["Measure"])))
        assert row["ValueCount"] == len(sorted_values)
        for column, probability in estimates.QUANTILES.items():
            ranks = np.flatnonzero(sorted_values == row[column]) + 1
            assert (
                np.abs(ranks - probability * len(sorted_values)).min()
                <= 0.001 * len(sorted_values) + 1
            )


def test_quantiles_stay_accurate_after_sketch_compaction_and_merge(spark):
    row_count = 2_000_003
    permuted_exprs = [
        f"double(id * 48271 % {row_count}) AS {column}" for column in MEASURES
    ]
    ticks_df = spark.range(0, row_count, numPartitions=40).selectExpr(
        "0L AS SaleDateTime", *permuted_exprs
    )
    for row in estimates.estimate_hourly_quantiles(ticks_df).collect():
        for column, probability in estimates.QUANTILES.items():
            assert row[column] == pytest.approx(
                probability * row_count, abs=0.001 * row_count
            )


@parametrize_all_datasets
def test_distinct_counts_are_within_ten_percent_at_each_rollup_level(spark, data_dir):
    exact_pdf = query(
        data_dir,
        """
        SELECT ['hour', 'date', NULL, 'total'][grouping(TradeDate, HourOfDay) + 1] AS Level,
               TradeDate, HourOfDay, count(*) AS RowCount,
               count(DISTINCT Symbol) AS Symbols, count(DISTINCT TickId) AS Ticks
        FROM timed_ticks WHERE SaleDateTime IS NOT NULL GROUP BY ROLLUP (TradeDate, HourOfDay)
        """,
    )
    estimated_pdf = (
        summaries.approx_distinct_counts(spark, data_dir).toArrow().to_pandas()
    )
    joined_pdf = estimated_pdf.merge(
        exact_pdf, on=["Level", "TradeDate", "HourOfDay", "RowCount"]
    )

    assert len(joined_pdf) == len(exact_pdf) == len(estimated_pdf)
    for approx_col, exact_col in [("SymbolCount", "Symbols"), ("TickCount", "Ticks")]:
        assert (
            abs(joined_pdf[approx_col] - joined_pdf[exact_col])
            <= np.maximum(0.1 * joined_pdf[exact_col], 2)
        ).all()


def test_distinct_symbol_count_includes_empty_string_and_excludes_null(spark):
    ticks = [
        tick(1, "2024-10-01 09:00", Symbol=None),
        tick(2, "2024-10-01 10:00", Symbol=""),
    ]
    counts_df = estimates.estimate_distinct_counts(
        estimates.build_hourly_sketches(create_df(spark, ticks))
    )
    hourly_counts_df = counts_df.where("Level = 'hour'").select(
        "HourOfDay", "SymbolCount"
    )
    assert collect_sorted_rows(hourly_counts_df) == [(9, 0), (10, 1)]


@parametrize_all_datasets
def test_stratified_sample_is_representative_of_each_hour(spark, data_dir):
    deduplicated_pdf = query(
        data_dir, "SELECT TickId, HourOfDay, Price FROM distinct_ticks"
    )
    ticks_pdf = fill_null_hours(deduplicated_pdf)
    sample_pdf = fill_null_hours(
        summaries.sample_ticks_by_hour(spark, data_dir).toPandas()
    )

    assert sample_pdf["TickId"].is_unique
    assert len(sample_pdf.merge(ticks_pdf, on=["TickId", "HourOfDay", "Price"])) == len(
        sample_pdf
    )
    for hour, population_pdf in ticks_pdf.groupby("HourOfDay"):
        hour_sample_pdf = sample_pdf[sample_pdf["HourOfDay"] == hour]
        assert len(hour_sample_pdf) == min(200, len(population_pdf))
        assert np.allclose(
            hour_sample_pdf["Weight"], len(population_pdf) / len(hour_sample_pdf)
        )
        for column in ("TickId", "Price"):
            all_values, sampled_values = np.sort(population_pdf[column]), np.sort(
                hour_sample_pdf[column]
            )
            ecdfs = [
                values.searchsorted(all_values) / len(values)
                for values in (all_values, sampled_values)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2


def test_sample_depends_on_seed_but_not_row_order_or_duplicates(spark, small_dir):
    ticks_df = read_table(spark, small_dir, "ticks")
    sample_df = estimates.sample_by_hour(ticks_df, size=5)
    assert_same_rows(
        estimates.sample_by_hour(ticks_df.union(ticks_df).repartition(7), size=5),
        sample_df,
    )
    assert (
        not estimates.sample_by_hour(ticks_df, size=5, seed=1)
        .subtract(sample_df)
        .isEmpty()
    )
