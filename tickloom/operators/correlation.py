"""Compute pairwise return correlations across many symbols using tiled matrix multiplication.

A self-join on returns would produce a row per symbol pair and period. Instead, symbols are grouped
into blocks by the time span they traded over, and each task multiplies the dense matrices of two
blocks (a tile). A symbol is pruned from a tile if it overlaps the other block in too few periods.
A task holds at most two blocks at a time, so larger groups only add more tiles.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tickloom.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SYMBOLS = 512

# Target cell count for a block's matrix. Longer histories get fewer symbols per block.
BLOCK_CELLS = 4_000_000

# Below this fraction of the sum of squares, one-pass variance suffers catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-4

# Correlations that are equal when rounded to this many decimal places rank as ties.
_RANKING_PRECISION = 9


def correlate(
    returns: DataFrame,
    group_cols: Sequence[str],
    min_periods: int,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Compute the Pearson ``Correlation`` of symbol pairs with equal, non-null ``group_cols``.

    ``returns`` has one ``Return`` per ``Symbol`` and ``Bar``. Each pair uses only its overlapping
    bars, counted in ``Periods``, and is dropped if there are fewer than ``min_periods``. The
    correlation is null if either series is constant over the overlap. ``SymbolA`` sorts before
    ``SymbolB``.
    """

    def correlate_pairs(tile: pd.DataFrame) -> pd.DataFrame:
        symbols, left, right, periods, correlation = _correlate_tile(tile, min_periods)
        return pd.DataFrame(
            {
                "SymbolA": symbols[np.minimum(left, right)],
                "SymbolB": symbols[np.maximum(left, right)],
                "Periods": periods,
                "Correlation": correlation,
            }
        ).assign(**{name: tile[name].iloc[0] for name in group_cols})

    fields = [
        "SymbolA string",
        "SymbolB string",
        "Periods bigint",
        "Correlation double",
    ]
    fields += [
        f"{name} {returns.schema[name].dataType.simpleString()}" for name in group_cols
    ]
    tiles = _group_into_tiles(returns, group_cols, min_periods, block_symbols)
    return tiles.applyInPandas(correlate_pairs, ", ".join(fields))


def find_closest_peers(
    returns: DataFrame,
    group_cols: Sequence[str],
    num_peers: int,
    min_periods: int,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Return the ``num_peers`` most correlated peers of each ``Symbol``, with their ``PeerRank``.

    Correlations are as in :func:`correlate`. Each tile emits only its top peers per symbol, which
    bounds task output. Ties are broken by peer symbol, ascending.
    """

    def select_top_peers(tile: pd.DataFrame) -> pd.DataFrame:
        symbols, left, right, periods, correlation = _correlate_tile(tile, min_periods)
        symbol_idx = np.append(left, right)
        peer_idx = np.append(right, left)
        periods = np.tile(periods, 2)
        correlation = np.tile(correlation, 2)
        order = np.lexsort(
            (peer_idx, -correlation.round(_RANKING_PRECISION), symbol_idx)
        )
        rank = np.arange(len(order)) - np.searchsorted(
            symbol_idx[order], symbol_idx[order]
        )
        top_k = order[(rank < num_peers) & ~np.isnan(correlation[order])]
        columns = (
            symbols[symbol_idx[top_k]],
            symbols[peer_idx[top_k]],
            periods[top_k],
            correlation[top_k],
        )
        return pd.DataFrame(
            dict(zip(["Symbol", "Peer", "Periods", "Correlation"], columns))
        )

    sort_key = F.round("Correlation", _RANKING_PRECISION).desc()
    return (
        _group_into_tiles(returns, group_cols, min_periods, block_symbols)
        .applyInPandas(
            select_top_peers,
            "Symbol string, Peer string, Periods bigint, Correlation double",
        )
        .withColumn(
            "PeerRank",
            F.row_number().over(Window.partitionBy("Symbol").orderBy(sort_key, "Peer")),
        )
        .where(F.col("PeerRank") <= num_peers)
    )


def build_correlation_edges(
    returns: DataFrame,
    threshold: float,
    min_periods: int,
    block_symbols: int = BLOCK_SYMBOLS,
) -> DataFrame:
    """Build ``NodeA``-``NodeB`` edges connecting symbols with correlation >= ``threshold``.

    Each tile emits at most one edge per symbol, to the smallest symbol in its connected component
    within the tile. This preserves connectivity and keeps the edge count linear for dense clusters.
    """

    def build_tile_edges(tile: pd.DataFrame) -> pd.DataFrame:
        symbols, left, right, _, correlation = _correlate_tile(tile, min_periods)
        is_edge = correlation >= threshold
        labels = _label_components(len(symbols), left[is_edge], right[is_edge])
        is_non_root = labels != np.arange(len(symbols))
        return pd.DataFrame(
            {"NodeA": symbols[labels[is_non_root]], "NodeB": symbols[is_non_root]}
        )

    tiles = _group_into_tiles(returns, [], min_periods, block_symbols)
    return tiles.applyInPandas(build_tile_edges, "NodeA string, NodeB string")


def _group_into_tiles(
    returns: DataFrame, group_cols: Sequence[str], min_periods: int, block_symbols: int
) -> GroupedData:
    """Assign each series to a block, replicate it per candidate partner block, and group by tile."""
    series = materialize(
        returns.groupBy("Symbol", *group_cols)
        .agg(
            F.collect_list(F.struct("Bar", "Return")).alias("Points"),
            F.min("Bar").alias("First"),
            F.max("Bar").alias("Last"),
        )
        .where(F.size("Points") >= min_periods)
        .select("Symbol", *group_cols, "Points.Bar", "Points.Return", "First", "Last")
    )
    max_length = series.agg(F.max(F.size("Bar"))).first()[0] or 1
    block_size = min(block_symbols, -(-BLOCK_CELLS // max_length))

    # Order symbols by time span. The window runs over distinct spans, which the time range bounds.
    span_cols = [*group_cols, "First", "Last"]
    running_count = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("First", "Last")
    )
    spans = (
        series.groupBy(*span_cols)
        .count()
        .withColumn("Before", running_count - F.col("count"))
    )
    position = F.col("Before") + F.pmod(F.xxhash64("Symbol"), "count")
    series = materialize(
        series.join(spans, span_cols).withColumn(
            "Block", F.floor(position / block_size)
        )
    )

    blocks = series.groupBy(*group_cols, F.col("Block").alias("Partner")).agg(
        F.min("First").alias("From"), F.max("Last").alias("To")
    )
    last_block = blocks.groupBy(*group_cols).agg(F.max("Partner").alias("LastBlock"))
    if group_cols:
        with_last_block = series.join(last_block, list(group_cols))
    else:
        with_last_block = series.withColumn("LastBlock", last_block.scalar())
    overlapping_bars = F.filter(
        "Bar", lambda bar: bar.between(F.col("From"), F.col("To"))
    )
    is_contained = (F.col("From") <= F.col("First")) & (F.col("Last") <= F.col("To"))
    replicated = (
        with_last_block.withColumn(
            "Partner", F.explode(F.sequence(F.lit(0), "LastBlock"))
        )
        .join(blocks, [*group_cols, "Partner"])
        .where(is_contained | (F.size(overlapping_bars) >= min_periods))
        .select("Symbol", *group_cols, "Bar", "Return", "Block", "Partner")
    )
    tile_keys = {
        "Row": F.least("Block", "Partner"),
        "Column": F.greatest("Block", "Partner"),
    }
    return replicated.withColumns(tile_keys).groupBy(*group_cols, *tile_keys)


def _correlate_tile(tile: pd.DataFrame, min_periods: int) -> tuple[np.ndarray, ...]:
    """Return the tile's sorted symbols and each pair's two indices, period count and correlation."""
    tile = tile.sort_values("Symbol")
    _, period_idx = np.unique(
        np.concatenate(tile["Bar"].to_list()), return_inverse=True
    )
    symbol_idx = np.repeat(np.arange(len(tile)), tile["Bar"].map(len))
    values = np.full((len(tile), period_idx.max() + 1), np.nan)
    values[symbol_idx, period_idx] = np.concatenate(tile["Return"].to_list())

    rows = np.flatnonzero(tile["Block"] == tile["Row"])
    columns = np.flatnonzero(tile["Block"] == tile["Column"])
    present = (~np.isnan(values)).astype(float)
    periods = present[rows] @ present[columns].T
    pair_mask = periods >= min_periods
    if tile["Row"].iloc[0] == tile["Column"].iloc[0]:
        pair_mask = np.triu(pair_mask, 1)
    row_idx, col_idx = np.nonzero(pair_mask)
    left = rows[row_idx]
    right = columns[col_idx]
    count = periods[pair_mask]

    def pairwise_dot(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return (x[rows] @ y[columns].T)[pair_mask]

    with np.errstate(all="ignore"):
        centred = np.where(
            present > 0, values - np.nanmedian(values, axis=1, keepdims=True), 0
        )
        sum_x = pairwise_dot(centred, present)
        sum_y = pairwise_dot(present, centred)
        sum_xx = pairwise_dot(centred**2, present)
        sum_yy = pairwise_dot(present, centred**2)
        sq_dev_x = sum_xx - sum_x**2 / count
        sq_dev_y = sum_yy - sum_y**2 / count
        covariance = pairwise_dot(centred, centred) - sum_x * sum_y / count
        correlation = covariance / np.sqrt(sq_dev_x * sq_dev_y)
        is_unstable = (sq_dev_x < _CONDITIONING_THRESHOLD * sum_xx) | (
            sq_dev_y < _CONDITIONING_THRESHOLD * sum_yy
        )
        unstable_idx = np.flatnonzero(is_unstable)
        for pairs in np.array_split(
            unstable_idx, 1 + len(unstable_idx) * values.shape[1] // BLOCK_CELLS
        ):
            correlation[pairs] = _two_pass_correlations(
                values[left[pairs]], values[right[pairs]]
            )
    return (
        tile["Symbol"].to_numpy(),
        left,
        right,
        count.astype(np.int64),
        correlation.clip(-1, 1),
    )


def _two_pass_correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute row-wise correlations on pairwise-complete values; NaN if either side is constant."""
    is_missing = np.isnan(x) | np.isnan(y)

    def centre_rows(rows: np.ndarray) -> np.ndarray:
        rows = np.where(is_missing, np.nan, rows)
        rows -= np.nanmin(rows, axis=1, keepdims=True)
        return np.where(is_missing, 0, rows - np.nanmean(rows, axis=1, keepdims=True))

    x, y = centre_rows(x), centre_rows(y)
    return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))


def _label_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels
