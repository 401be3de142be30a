"""Return correlations between stocks, and correlation-based clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import DAY, HOUR
from tickloom.operators.bars import closing_prices, log_returns
from tickloom.operators.correlation import (
    find_closest_peers,
    correlate,
    build_correlation_edges,
)
from tickloom.operators.graph import connected_components
from tickloom.scratch import materialize


def compute_sector_correlations(
    ticks: DataFrame, instruments: DataFrame, min_hours: int = 10
) -> DataFrame:
    """Compute pairwise correlations of hourly returns for the listed stocks within each sector."""
    returns = log_returns(closing_prices(ticks, HOUR)).join(
        _get_symbol_sectors(instruments), "Symbol"
    )
    return correlate(returns, ["Sector"], min_hours).select(
        "SymbolA",
        "SymbolB",
        "Sector",
        F.col("Periods").alias("HourCount"),
        "Correlation",
    )


def find_sector_peers(
    ticks: DataFrame, instruments: DataFrame, num_peers: int = 3, min_hours: int = 10
) -> DataFrame:
    """Return each stock's top ``num_peers`` sector peers by correlation of hourly returns."""
    returns = log_returns(closing_prices(ticks, HOUR)).join(
        _get_symbol_sectors(instruments), "Symbol"
    )
    top_peers = find_closest_peers(returns, ["Sector"], num_peers, min_hours)
    return top_peers.join(_get_symbol_sectors(instruments), "Symbol").select(
        "Symbol",
        "Sector",
        "PeerRank",
        "Peer",
        F.col("Periods").alias("HourCount"),
        "Correlation",
    )


def _get_symbol_sectors(instruments: DataFrame) -> DataFrame:
    return instruments.where(F.col("Sector").isNotNull()).select("Symbol", "Sector")


def cluster_correlated_symbols(
    ticks: DataFrame, threshold: float = 0.8, min_days: int = 10
) -> DataFrame:
    """Cluster symbols into connected components linked by strongly correlated daily returns.

    Each cluster is labelled with its minimum symbol. A symbol with no edges is its own cluster.
    """
    closes = materialize(closing_prices(ticks, DAY))
    nodes = closes.select(F.col("Symbol").alias("Node")).distinct()
    edges = build_correlation_edges(log_returns(closes), threshold, min_days)
    components = connected_components(nodes, edges).toDF("Symbol", "GroupSymbol")
    sizes = components.groupBy("GroupSymbol").agg(F.count("*").alias("GroupSize"))
    return components.join(sizes, "GroupSymbol").select(
        "Symbol", "GroupSymbol", "GroupSize"
    )
