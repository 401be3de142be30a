"""Principal component analysis (PCA) of hourly returns across all stocks.

The symbol-by-symbol correlation matrix is quadratic in the number of symbols, so it is never built.
The hour-by-hour Gram matrix has the same leading eigenvalues, and block Lanczos iteration only
needs its product with a few vectors. Each product is one Spark job over the sparse per-symbol
series, and the aggregates collected to the driver scale only with the number of hours.
"""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR
from tickloom.operators.bars import build_price_bars
from tickloom.operators.cleaning import filter_valid_trades
from tickloom.scratch import materialize, workspace
from tickloom.sources.parquet import empty_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEMA = "Symbol string, Factor int, Loading double, FactorVariance double"
_OVERSAMPLING_VECTORS = 40
_CELLS_PER_BATCH = 2_000_000
_VARIANCE_EPSILON = 1e-7


def extract_factors(
    ticks: DataFrame, num_factors: int = 5, tolerance: float = 0.005
) -> DataFrame:
    """Return each symbol's ``Loading`` on the top ``num_factors`` factors, with their variances.

    An hourly return is log(close / open), or 0 for an hour in which only other symbols traded.
    Returns are standardised per symbol, and constant series are dropped. Loadings are orthonormal,
    and variances are within ``tolerance`` of the correlation matrix's eigenvalues.
    """
    spark = ticks.sparkSession
    with workspace(spark) as store:
        log_return = (F.log("Close.Price") - F.log("Open.Price")).alias("Return")
        returns = store(
            build_price_bars(filter_valid_trades(ticks), HOUR).select(
                "Symbol", "Bar", log_return
            )
        )
        hours = np.sort(returns.select("Bar").distinct().toArrow()["Bar"].to_numpy())
        implicit_zero = F.when(F.count("*") < len(hours), 0.0)
        has_variance = F.least(F.min("Return"), implicit_zero) < F.greatest(
            F.max("Return"), implicit_zero
        )
        series = store(
            returns.groupBy("Symbol")
            .agg(
                F.collect_list(F.struct("Bar", "Return")).alias("Points"),
                has_variance.alias("Varies"),
            )
            .where("Varies")
        )
        num_factors = min(num_factors, series.count())
        if not num_factors:
            return empty_table(spark, _SCHEMA)
        weights, variances = _compute_principal_components(
            lambda block: _multiply_by_covariance(series, hours, block),
            len(hours),
            num_factors,
            tolerance,
        )
        loadings = materialize(_project(series, hours, weights))

    if len(variances) < num_factors:
        loadings = _pad_with_zero_variance_factors(loadings, num_factors)
    exploded = loadings.select(
        "Symbol", F.posexplode("Loadings").alias("Index", "Loading")
    )
    variance = F.zeroifnull(F.get(F.lit(variances.tolist()), "Index")).alias(
        "FactorVariance"
    )
    return exploded.select(
        "Symbol", (F.col("Index") + 1).alias("Factor"), "Loading", variance
    )


def _compute_principal_components(
    matmul: Callable[[np.ndarray], np.ndarray],
    size: int,
    num_factors: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-hour projection weights and factor variances by block Lanczos iteration.

    The weights map a standardised series to its loadings. Zero-variance factors are dropped, so
    fewer than ``num_factors`` may be returned.
    """
    basis, basis_products = np.empty((2, size, 0))
    next_block = np.random.default_rng(0).normal(
        size=(size, num_factors + _OVERSAMPLING_VECTORS)
    )
    while True:
        block = np.linalg.qr(np.hstack([basis, next_block]))[0][:, basis.shape[1] :]
        next_block = matmul(block)
        basis = np.hstack([basis, block])
        basis_products = np.hstack([basis_products, next_block])
        eigenpairs = np.linalg.eigh(basis.T @ basis_products)
        eigenvalues, coefficients = (
            part[..., ::-1][..., :num_factors] for part in eigenpairs
        )
        eigenvectors = basis @ coefficients
        products = basis_products @ coefficients
        residuals = np.linalg.norm(products - eigenvectors * eigenvalues, axis=0)
        if basis.shape[1] == size or np.all(
            residuals <= tolerance * eigenvalues + _VARIANCE_EPSILON
        ):
            has_variance = eigenvalues > _VARIANCE_EPSILON
            variances = (products[:, has_variance] ** 2).sum(axis=0) / eigenvalues[
                has_variance
            ]
            return (
                eigenvectors[:, has_variance]
                / np.sqrt(size * eigenvalues[has_variance]),
                variances,
            )


def _iter_standardised_returns(
    batches: Iterable[pa.RecordBatch], hours: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(symbols, matrix)`` chunks with one dense row of standardised returns per symbol."""
    chunk_size = -(-_CELLS_PER_BATCH // len(hours))
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            point_lists = batch["Points"].slice(offset, chunk_size)
            bars, returns = (
                field.to_numpy() for field in point_lists.flatten().flatten()
            )
            symbol_idx = np.repeat(
                np.arange(len(point_lists)), point_lists.value_lengths()
            )
            matrix = np.zeros((len(point_lists), len(hours)))
            matrix[symbol_idx, np.searchsorted(hours, bars)] = returns
            matrix -= matrix.mean(axis=1, keepdims=True)
            yield batch["Symbol"].slice(offset, chunk_size), matrix / matrix.std(
                axis=1, keepdims=True
            )


def _multiply_by_covariance(
    series: DataFrame, hours: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(block.shape)
        for _, matrix in _iter_standardised_returns(batches, hours):
            product += matrix.T @ (matrix @ block) / len(hours)
        yield pa.record_batch(
            {"Entry": np.arange(product.size), "Value": product.ravel()}
        )

    partial_sums = series.mapInArrow(multiply_partition, "Entry bigint, Value double")
    sums = partial_sums.groupBy("Entry").sum("Value").toArrow().sort_by("Entry")
    return sums[1].to_numpy().reshape(block.shape)


def _project(series: DataFrame, hours: np.ndarray, weights: np.ndarray) -> DataFrame:
    def project_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbols, matrix in _iter_standardised_returns(batches, hours):
            yield pa.record_batch(
                {"Symbol": symbols, "Loadings": list(matrix @ weights)}
            )

    return series.mapInArrow(project_partition, "Symbol string, Loadings array<double>")


def _pad_with_zero_variance_factors(loadings: DataFrame, num_factors: int) -> DataFrame:
    """Pad to ``num_factors`` with zero-variance factors that load only on the first few symbols."""
    symbols, existing = zip(
        *loadings.orderBy("Symbol").limit(num_factors).collect(), strict=True
    )
    null_space = np.linalg.svd(np.array(existing))[0][:, len(existing[0]) :]
    padding = F.lit([0.0] * null_space.shape[1])
    for symbol, row in zip(symbols, null_space.tolist(), strict=True):
        padding = F.when(F.col("Symbol") == symbol, F.lit(row)).otherwise(padding)
    return loadings.withColumn("Loadings", F.concat("Loadings", padding))
