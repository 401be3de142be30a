"""Rename chains, connected components and tiled correlations match brute-force results."""

from datetime import date, timedelta
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.comparison import assert_same_rows
from tests.tables import create_df, collect_sorted_rows, tick
from tickloom.analytics.corporate_actions import summarize_by_current_symbol
from tickloom.operators.correlation import (
    _group_into_tiles,
    find_closest_peers,
    correlate,
    build_correlation_edges,
)
from tickloom.operators.graph import connected_components


def compute_expected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for node_a, node_b in edges:
        merged = components[node_a] | components[node_b]
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


@pytest.fixture(scope="module")
def series():
    """Build returns by bar and symbol: three correlated groups, gaps and degenerate series."""
    rng = np.random.default_rng(3)
    group_returns = rng.normal(size=(3, 40))
    returns = pd.DataFrame(
        {f"S{i:02}": group_returns[i % 3] + rng.normal(0, 0.55, 40) for i in range(30)}
    )
    returns["flat"] = 0.1
    returns["flat where shared"] = [0.3] * 15 + list(rng.normal(size=25))
    returns["early"] = list(rng.normal(size=15)) + [np.nan] * 25
    returns["brief"] = list(rng.normal(size=5)) + [np.nan] * 35
    return returns.mask(rng.random(returns.shape) < 0.1)


def create_returns_df(spark, series):
    long_returns = (
        series.rename_axis("Bar").reset_index().melt("Bar", None, "Symbol", "Return")
    )
    return spark.createDataFrame(
        pa.Table.from_pydict(long_returns.dropna().to_dict("list"))
    )


def brute_force_correlations(series):
    for symbol_a, symbol_b in combinations(sorted(series), 2):
        overlap = series[[symbol_a, symbol_b]].dropna()
        if len(overlap) >= 10:
            correlation = (
                overlap.corr().iloc[0, 1] if overlap.nunique().min() > 1 else None
            )
            yield symbol_a, symbol_b, len(overlap), correlation


@pytest.mark.parametrize("block_symbols", [4, 512])
def test_correlations_are_independent_of_tile_size(spark, series, block_symbols):
    pairs = correlate(create_returns_df(spark, series), [], 10, block_symbols)
    columns = [
        list(column) for column in zip(*brute_force_correlations(series), strict=True)
    ]
    assert_same_rows(pairs, pa.table(columns, pairs.columns))


def test_closest_peers_match_brute_force_ranking(spark, series):
    pairs = [pair for pair in brute_force_correlations(series) if pair[3] is not None]
    ranked = sorted(
        (-corr, *symbols) for a, b, _, corr in pairs for symbols in ((a, b), (b, a))
    )
    expected = [
        (symbol, rank, peer)
        for symbol in sorted(series)
        for rank, peer in enumerate(
            [peer for _, source, peer in ranked if source == symbol][:2], 1
        )
    ]
    peers = find_closest_peers(
        create_returns_df(spark, series), [], 2, 10, block_symbols=8
    )
    assert collect_sorted_rows(peers.select("Symbol", "PeerRank", "Peer")) == expected


def test_tiling_skips_blocks_with_insufficient_time_overlap(spark, series):
    early = series.iloc[:, :8].fillna(0)
    returns = pd.concat(
        [early, early.set_axis(early.index + 35).add_prefix("later ")], axis=1
    )
    tiles = _group_into_tiles(
        create_returns_df(spark, returns), [], 10, block_symbols=8
    )
    assert collect_sorted_rows(tiles.count()) == [(0, 0, 8), (1, 1, 8)]


def test_reduced_correlation_edges_preserve_connected_components(spark, series):
    all_edges = [
        pair[:2] for pair in brute_force_correlations(series) if (pair[3] or 0) >= 0.8
    ]
    edges = build_correlation_edges(
        create_returns_df(spark, series), 0.8, 10, block_symbols=8
    ).collect()
    assert all_edges
    assert compute_expected_components(series, edges) == compute_expected_components(
        series, all_edges
    )


def test_connected_components_of_path_star_cycle_and_isolated_nodes(spark):
    nodes = Random(5).sample(range(400), 400)
    path = nodes[:200]
    star = nodes[200:350]
    cycle = nodes[350:380]
    edges = [
        *pairwise(path),
        *((max(star), leaf) for leaf in star),
        *pairwise(cycle + cycle[:2]),
    ]
    components = connected_components(
        spark.createDataFrame(pa.table({"Node": nodes})),
        spark.createDataFrame(
            pa.Table.from_pylist([{"NodeA": a, "NodeB": b} for a, b in edges])
        ),
    )
    assert collect_sorted_rows(components) == compute_expected_components(nodes, edges)


def test_long_rename_chain_resolves_to_current_symbol(spark):
    renames = [
        {
            "ActionId": step,
            "Kind": "RENAME",
            "Symbol": f"S{step}",
            "NewSymbol": f"S{step + 1}",
            "EffectiveDate": date(2024, 1, 2) + timedelta(days=step),
        }
        for step in range(150)
    ]
    # From the rename's effective date onward, the ticker S0 belongs to a different company.
    ticks = [
        tick(1, time, Symbol="S0")
        for time in ("2024-01-01 23:00", "2024-01-02 00:00", None)
    ]
    actions = create_df(spark, renames, "corporate_actions")
    summary = summarize_by_current_symbol(create_df(spark, ticks), actions)
    expected = [("S0", None), ("S0", 0), ("S150", 23)]
    assert collect_sorted_rows(summary.select("CurrentSymbol", "HourOfDay")) == expected
