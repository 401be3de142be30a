"""Tests for model fit, holdout performance against simple baselines, and data leakage."""

from datetime import date, datetime, timedelta
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, query
from tests.tables import (
    create_df,
    to_epoch_nanos,
    make_quote,
    collect_sorted_rows,
    tick,
)
from tickloom.functions.times import DAY, HOUR, MINUTE
from tickloom.models.anomalies import rank_unusual_hours
from tickloom.models.clustering import cluster_profiles
from tickloom.models.forecast import forecast_volume
from tickloom.models.price_impact import fit_impact_regressions
from tickloom.models.risk_factors import extract_factors
from tickloom.models.seasonal import fit_calendar_effects, normal_equations
from tickloom.models.trade_side import classify_sides
from tickloom.plans import models
from tickloom.plans.models import HOLDOUT_START
from tickloom.sources.parquet import read_table, read_tables

SYMBOL_HOUR_KEYS = ["Symbol", "TradeDate", "HourOfDay"]


def parametrize_datasets(*names):
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@parametrize_datasets("awkward", "small", "medium")
def test_seasonal_factors_reproduce_marginal_totals(spark, data_dir):
    hourly_volume = query(data_dir, "FROM hourly_volume")
    fit = to_pandas(models.seasonal_volume_fit(spark, data_dir))

    joined = fit.merge(hourly_volume, on=SYMBOL_HOUR_KEYS, validate="1:1")
    assert len(joined) == len(fit) == len(hourly_volume)
    assert np.allclose(joined["TotalQuantity_x"], joined["TotalQuantity_y"])
    factors = ["SymbolFactor", "DateFactor", "HourFactor"]
    assert (fit[factors] > 0).all(axis=None)
    assert np.allclose(fit[factors].prod(axis=1), fit["ExpectedQuantity"])
    for key, factor in zip(SYMBOL_HOUR_KEYS, factors, strict=True):
        grouped = fit.groupby(key)
        assert (grouped[factor].nunique() == 1).all()
        assert np.allclose(
            grouped["ExpectedQuantity"].sum(), grouped["TotalQuantity"].sum(), 0.001
        )


@parametrize_datasets("awkward", "small", "medium")
def test_clusters_are_compact_and_assign_symbols_to_nearest_centroid(spark, data_dir):
    trades = query(
        data_dir, "FROM trades QUALIFY count(*) OVER (PARTITION BY Symbol) >= 20"
    )
    volumes = trades.pivot_table("Quantity", "Symbol", "HourOfDay", "sum", fill_value=0)
    profiles = volumes.div(volumes.sum(axis=1), axis=0)
    clusters = to_pandas(models.cluster_intraday_profiles(spark, data_dir))
    clusters = clusters.set_index("Symbol").sort_index()

    assert clusters["TradeCount"].to_dict() == trades["Symbol"].value_counts().to_dict()
    centroids = profiles.groupby(clusters["ClusterId"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4, 5]
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert np.allclose(
        distances[range(len(clusters)), clusters["ClusterId"]],
        clusters["SquaredDistance"],
    )
    assert (distances.argmin(axis=1) == clusters["ClusterId"]).mean() >= 0.9
    assert clusters["SquaredDistance"].sum() <= 0.7 * profiles.var(ddof=0).sum() * len(
        profiles
    )


def test_clusters_are_independent_of_input_partitioning(spark, small_dir):
    ticks = read_table(spark, small_dir, "ticks")
    assert_same_rows(cluster_profiles(ticks.repartition(5)), cluster_profiles(ticks))


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    ticks = [tick(n, f"2024-10-01 0{n % 2}:00", Symbol=f"S{n}") for n in range(10)]
    clusters = cluster_profiles(create_df(spark, ticks), min_trades=1)
    sizes = clusters.groupBy("ClusterId", "SquaredDistance").count()
    assert collect_sorted_rows(sizes) == [(0, 0.0, 5), (1, 0.0, 5)]


@parametrize_datasets("awkward", "small", "medium")
def test_forecast_holdout_error_is_within_tolerance_of_symbol_mean_baseline(
    spark, data_dir
):
    hourly_volume = query(
        data_dir, "SELECT *, ln(TotalQuantity) AS LogVolume FROM hourly_volume"
    )
    is_training = hourly_volume["TradeDate"] < HOLDOUT_START
    training = hourly_volume[is_training]
    forecast = to_pandas(models.forecast_hourly_quantity(spark, data_dir))
    joined = hourly_volume[~is_training].merge(
        forecast, on=SYMBOL_HOUR_KEYS, validate="1:1"
    )

    assert len(joined) == len(forecast) == (~is_training).sum()
    assert np.allclose(joined["ActualQuantity"], joined["TotalQuantity"])
    baseline = joined["Symbol"].map(training.groupby("Symbol")["LogVolume"].mean())
    baseline_error = abs(
        baseline.fillna(training["LogVolume"].mean()) - joined["LogVolume"]
    ).mean()
    errors = abs(np.log(joined["PredictedQuantity"]) - joined["LogVolume"])
    assert errors.mean(skipna=False) <= 1.1 * baseline_error


def test_forecast_ignores_same_day_and_future_trades(spark, small_dir):
    ticks = read_table(spark, small_dir, "ticks")
    factor = F.when(
        F.col("SaleDateTime") >= to_epoch_nanos("2024-10-28"), 1000
    ).otherwise(1)
    before, after = (
        forecast_volume(ticks_df, HOLDOUT_START).where("TradeDate <= '2024-10-28'")
        for ticks_df in (
            ticks,
            ticks.withColumn("Quantity", F.col("Quantity") * factor),
        )
    )
    assert_same_rows(after.drop("ActualQuantity"), before.drop("ActualQuantity"))


@pytest.mark.parametrize(
    ("cutoff", "predicted"), [(1, [None, None]), (2, [pytest.approx(5.0)])]
)
def test_forecast_handles_empty_or_single_hour_history(spark, cutoff, predicted):
    ticks = create_df(
        spark,
        [tick(1, "2024-10-01", quantity=5.0), tick(2, "2024-10-02", Symbol="NEW")],
    )
    forecast = forecast_volume(ticks, date(2024, 10, cutoff))
    assert [row["PredictedQuantity"] for row in forecast.collect()] == predicted


@parametrize_datasets("small", "medium")
def test_side_classifier_accuracy_is_within_tolerance_of_midpoint_rule(spark, data_dir):
    trades = query(
        data_dir,
        f"""
        SELECT TickId, if(Aggressor IN ('B', 'S'), Aggressor, NULL) AS Label,
               TradeDate >= '{HOLDOUT_START}' AS HeldOut,
               coalesce(Price > (BidPrice + AskPrice) / 2, false) AS AboveMidpoint
        FROM quoted_trades
        """,
    )
    scored = to_pandas(models.classify_trade_side(spark, data_dir))
    joined = scored.merge(trades, on=["TickId", "Label", "HeldOut"], validate="1:1")

    assert len(joined) == len(scored) == len(trades)
    assert joined["BuyProbability"].between(0, 1).all()
    holdout = joined[joined["HeldOut"] & joined["Label"].notna()]
    is_buy = holdout["Label"] == "B"
    accuracy = ((holdout["BuyProbability"] >= 0.5) == is_buy).mean()
    assert accuracy >= (holdout["AboveMidpoint"] == is_buy).mean() - 0.03


def test_side_classifier_does_not_leak_holdout_labels(spark, awkward_dir):
    ticks, quotes = read_tables(spark, awkward_dir, "ticks", "quotes")
    is_held_out = F.col("SaleDateTime") >= to_epoch_nanos(HOLDOUT_START.isoformat())
    relabelled = F.when(is_held_out, "B").otherwise(F.col("Aggressor"))
    before, after = (
        classify_sides(ticks_df, quotes, HOLDOUT_START).drop("Label").toArrow()
        for ticks_df in (ticks, ticks.withColumn("Aggressor", relabelled))
    )
    assert before["BuyProbability"].null_count == 0
    assert_same_rows(after, before)


def test_price_impact_handles_constant_imbalance_or_price(spark):
    ticks = []
    for hour in range(12):
        time = f"2024-10-01 {hour:02}:00"
        ticks += [
            tick(4 * hour, time, 10.0, 0.1, Symbol="BOUGHT", Aggressor="B"),
            tick(4 * hour + 1, time, 10.0 + hour, 0.2, Symbol="BOUGHT", Aggressor="B"),
            tick(4 * hour + 2, time, 10.0, 1.0 + hour, Symbol="FLAT", Aggressor="B"),
            tick(4 * hour + 3, time, 10.0, 3.0, Symbol="FLAT", Aggressor="S"),
        ]
    expected = [("BOUGHT", 12, None, None, None), ("FLAT", 12, 0.0, 0.0, None)]
    assert (
        collect_sorted_rows(fit_impact_regressions(create_df(spark, ticks))) == expected
    )


@parametrize_datasets("awkward", "medium")
def test_anomaly_detection_ranks_hours_by_date_and_flags_few(spark, data_dir):
    ranked = to_pandas(models.detect_unusual_trading(spark, data_dir))
    hourly_volume = query(data_dir, "FROM hourly_volume")
    assert (
        len(ranked.merge(hourly_volume, on=SYMBOL_HOUR_KEYS, validate="1:1"))
        == len(ranked)
        == len(hourly_volume)
    )

    scored = ranked[ranked.groupby("Symbol")["Symbol"].transform("size") >= 12]
    assert np.isfinite(scored["Score"]).all() and scored["MainCause"].notna().all()
    assert scored["Unusual"].mean() < 0.05
    for _, daily_scores in scored.sort_values("Place").groupby("TradeDate"):
        assert list(daily_scores["Place"]) == list(range(1, len(daily_scores) + 1))
        assert daily_scores["Score"].is_monotonic_decreasing


def test_injected_anomalies_rank_highest_with_correct_cause(spark):
    rng, ticks, quotes = Random(11), [], []
    anomalies = {40: "high_volume", 90: "high_range", 140: "high_spread"}
    hours = [
        datetime(2024, 9, 1, 9 + step % 6) + timedelta(days=step // 6)
        for step in range(180)
    ]
    for step, hour in enumerate(hours):
        anomaly = anomalies.get(step)
        start = to_epoch_nanos(hour.isoformat())
        price_swing = 20 if anomaly == "high_range" else 0.2
        for offset in range(600 if anomaly == "high_volume" else rng.randrange(15, 30)):
            price = 100 + rng.gauss(0, price_swing / 2)
            quantity = rng.uniform(50, 150)
            ticks.append(tick(len(ticks), start + offset, price, quantity))
        spread = rng.uniform(0.08, 0.12) * (30 if anomaly == "high_spread" else 1)
        quotes.append(make_quote(2 * step, start, 100.0, 100 + spread))
        quotes.append(make_quote(2 * step + 1, start + 59 * MINUTE, 100.0, 100.1))
    ticks.append(tick(-1, "2024-09-01 09:00", quantity=1e9, Symbol="NEW"))

    ranked = to_pandas(
        rank_unusual_hours(create_df(spark, ticks), create_df(spark, quotes, "quotes"))
    )

    top = ranked.nlargest(3, "Score")
    expected = {
        (hours[step].date(), hours[step].hour): cause
        for step, cause in anomalies.items()
    }
    assert top.set_index(["TradeDate", "HourOfDay"])["MainCause"].to_dict() == expected
    assert top["Unusual"].all() and (top["Place"] == 1).all()
    assert ranked["Unusual"].sum() <= 6
    new_symbol_rows = ranked[ranked["Symbol"] == "NEW"]
    assert len(new_symbol_rows) == 1 and new_symbol_rows[
        ["Score", "MainCause", "Place"]
    ].isna().all(axis=None)


def test_second_trade_in_an_hour_is_not_anomalous_for_illiquid_symbol(spark):
    rng = Random(2)
    ticks = [tick(day, day * DAY, 10.0, rng.lognormvariate(5, 1)) for day in range(60)]
    ticks.append(tick(60, 7 * DAY, 10.02, 100.0))
    ranked = rank_unusual_hours(create_df(spark, ticks), create_df(spark, [], "quotes"))
    assert ranked.where("Unusual OR Score IS NULL").isEmpty()


@pytest.mark.parametrize(("hours_each", "spread"), [(2, 3), (3, 3), (2, 10), (3, 10)])
def test_seasonal_fit_converges_on_sparse_data_with_skewed_volumes(hours_each, spread):
    symbol = np.repeat(np.arange(40), hours_each)
    num_effects = 24 + 12
    for seed in range(25):
        rng = np.random.default_rng(seed)
        terms = rng.integers([[0], [24]], [[24], [num_effects]], (2, len(symbol)))
        volume = rng.lognormal(0, spread, len(symbol))
        totals = np.bincount(terms.ravel(), np.tile(volume, 2), num_effects)

        effects = fit_calendar_effects(
            totals, partial(normal_equations, symbol, terms, volume, num_effects), 1e-3
        )

        exposure = np.exp(effects[terms].sum(axis=0))
        expected = (
            exposure
            * (np.bincount(symbol, volume) / np.bincount(symbol, exposure))[symbol]
        )
        assert np.allclose(
            np.bincount(terms.ravel(), np.tile(expected, 2), num_effects),
            totals,
            1e-3,
            0,
        )


def assert_principal_components(factors: DataFrame, returns: pd.DataFrame) -> None:
    """Assert that ``factors`` match a PCA of ``returns`` (a column per symbol, a row per hour)."""
    returns = returns.loc[:, returns.nunique() > 1].sort_index(axis=1)
    standardized = ((returns - returns.mean()) / returns.std(ddof=0)).to_numpy()
    num_factors = min(5, standardized.shape[1])
    actual = to_pandas(factors).pivot(index="Symbol", columns="Factor")
    loadings = actual["Loading"].to_numpy()
    variances = actual["FactorVariance"].iloc[0]
    assert list(actual.index) == list(returns)
    assert np.allclose(loadings.T @ loadings, np.eye(num_factors), 0, 1e-6)
    assert np.allclose((standardized @ loadings).var(axis=0), variances)
    eigenvalues = np.linalg.eigvalsh(standardized.T @ standardized / len(standardized))[
        ::-1
    ]
    assert np.allclose(variances, eigenvalues[:num_factors], 0.01, 1e-6)


@parametrize_datasets("medium", "awkward")
def test_risk_factors_are_principal_components_of_hourly_returns(spark, data_dir):
    log_returns = query(
        data_dir,
        """SELECT Symbol, epoch(date_trunc('hour', SoldAt)) AS Hour,
                  ln(last(Price ORDER BY SaleDateTime, TickId)
                     / first(Price ORDER BY SaleDateTime, TickId)) AS Move
           FROM trades GROUP BY ALL""",
    )
    returns = log_returns.pivot(index="Hour", columns="Symbol", values="Move").fillna(0)
    assert_principal_components(models.return_risk_factors(spark, data_dir), returns)


def test_factors_beyond_matrix_rank_are_orthonormal_with_zero_variance(spark):
    closes = pd.DataFrame(
        {"A": [2, 1], "B": [1, 3], "C": [4, 2], "D": [5, 5], "E": [1, 1]}
    )
    trades = [
        (symbol, hour * HOUR + step, float(price))
        for symbol in closes
        for hour in (0, 1)
        for step, price in enumerate([1, closes[symbol][hour]])
    ]
    ticks = [
        tick(n, time, price, Symbol=symbol)
        for n, (symbol, time, price) in enumerate(trades)
    ]
    assert_principal_components(
        extract_factors(create_df(spark, ticks)), np.log(closes)
    )
