"""Decompose hourly volume into multiplicative symbol, date and hour-of-day factors.

Matching the marginal totals per symbol, date and hour is equivalent to fitting a Poisson
regression. Symbol factors have a closed form given the date and hour factors, so only these
calendar factors are optimised: first by least squares on log volume, then by damped Newton steps.
Each step is one Spark job over the symbols, and the aggregates collected to the driver scale only
with the number of calendar terms.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.volume import hourly_volume
from tickloom.scratch import materialize, staged

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HOURS_PER_DAY = 24
_SYMBOLS_PER_BATCH = 256
_MIN_DAMPING = 1e-10


def fit_seasonal_volume(ticks: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Return each traded hour with its three fitted factors and their product, ``ExpectedQuantity``.

    Expected and actual volume agree within ``tolerance`` for each symbol, date and hour of day.
    """
    with staged(ticks.sparkSession, hourly_volume(ticks)) as cells:
        days, totals = _calendar_totals(cells)
        # Group into one row per symbol (at most 24 cells a day) to avoid reshuffling each iteration.
        day_idx = (
            F.array_position(_array_literal(days, "int"), F.unix_date("TradeDate")) - 1
        )
        cell = F.struct(
            day_idx.cast("int").alias("Day"), "TradeDate", "HourOfDay", "TotalQuantity"
        )
        symbols = materialize(
            cells.groupBy("Symbol").agg(
                F.sum("TotalQuantity").alias("Volume"),
                F.collect_list(cell).alias("Cells"),
            )
        )

    effects = fit_calendar_effects(
        totals, partial(_sum_normal_equations, symbols, len(totals)), tolerance
    )
    hour_factors, date_factors = map(
        _array_literal, np.split(np.exp(effects), [_HOURS_PER_DAY])
    )
    exposure = F.aggregate(
        "Cells",
        F.lit(0.0),
        lambda acc, x: acc + date_factors[x["Day"]] * hour_factors[x["HourOfDay"]],
    )
    fitted = symbols.withColumn("SymbolFactor", F.try_divide("Volume", exposure))
    fitted = fitted.select("Symbol", "SymbolFactor", F.inline("Cells")).select(
        *cells.columns,
        "SymbolFactor",
        date_factors[F.col("Day")].alias("DateFactor"),
        hour_factors[F.col("HourOfDay")].alias("HourFactor"),
    )
    expected = F.col("SymbolFactor") * F.col("DateFactor") * F.col("HourFactor")
    return fitted.withColumn("ExpectedQuantity", expected)


def fit_calendar_effects(
    totals: np.ndarray,
    build_equations: Callable[[np.ndarray | None], np.ndarray],
    tolerance: float,
) -> np.ndarray:
    """Fit log factors that reproduce the volume ``totals``, ordered as 24 hours, then the dates.

    ``build_equations`` returns :func:`normal_equations` summed over all symbols. The log-likelihood
    is concave, and a step with spread r scaled down to log(1 + r) always improves it (Bach, "Self-
    concordant analysis for logistic regression", 2010), so no iteration limit is needed.
    """
    effects = _solve(build_equations(None), np.ones(len(totals)), _MIN_DAMPING)
    while True:
        system = build_equations(effects)
        if not np.isfinite(system).all():
            raise OverflowError("the volumes are too large to be added up as doubles")
        scale = np.where(totals > 0, totals, 1)
        error = np.abs(system[:, -1] / scale).max()
        if error <= tolerance:
            return effects
        step = _solve(system, scale, max(min(error, 1) / 100, _MIN_DAMPING))
        spread = np.ptp(step[:_HOURS_PER_DAY]) + np.ptp(step[_HOURS_PER_DAY:])
        effects = effects + step * np.log1p(spread) / spread


def normal_equations(
    symbol: np.ndarray,
    terms: np.ndarray,
    volume: np.ndarray,
    size: int,
    effects: np.ndarray | None,
) -> np.ndarray:
    """Build the calendar normal equations for a batch of symbols, eliminating the symbol factors.

    For each cell, ``symbol`` holds its zero-based symbol index and ``terms`` its hour and date term
    indices. The system describes a Newton step from ``effects``, or least squares on log volume if
    ``effects`` is None. Returns an augmented matrix with the right-hand side in the last column.
    """

    def sum_by_symbol(values: np.ndarray) -> np.ndarray:
        return np.bincount(symbol, values)[symbol]

    if effects is None:
        weight = np.ones(len(volume))
        residual = np.log(volume) - sum_by_symbol(np.log(volume)) / sum_by_symbol(
            weight
        )
    else:
        exposure = np.exp(effects[terms].sum(axis=0))
        weight = sum_by_symbol(volume) * (exposure / sum_by_symbol(exposure))
        residual = volume - weight
    system = np.zeros((size, size + 1))
    cross_terms = np.zeros((symbol.max() + 1, size))
    for term in terms:
        np.add.at(cross_terms, (symbol, term), weight / np.sqrt(sum_by_symbol(weight)))
        np.add.at(system, (term, size), residual)
        np.add.at(system, (term, terms), weight)
    system[:, :size] -= cross_terms.T @ cross_terms
    return system


def _solve(system: np.ndarray, scale: np.ndarray, damping: float) -> np.ndarray:
    """Solve the system, preconditioned by ``scale``. Damping pins the unidentified overall level."""
    scaling = 1 / np.sqrt(scale)
    scaled_matrix = system[:, :-1] * scaling * scaling[:, None] + damping * np.eye(
        len(scaling)
    )
    return scaling * np.linalg.solve(scaled_matrix, scaling * system[:, -1])


def _sum_normal_equations(
    symbols: DataFrame, size: int, effects: np.ndarray | None
) -> np.ndarray:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = np.zeros((size, size + 1))
        for batch in batches:
            for offset in range(0, len(batch), _SYMBOLS_PER_BATCH):
                cell_lists = batch["Cells"].slice(offset, _SYMBOLS_PER_BATCH)
                day, hour, volume = (
                    cell_lists.flatten().field(name).to_numpy()
                    for name in ("Day", "HourOfDay", "TotalQuantity")
                )
                symbol = np.repeat(
                    np.arange(len(cell_lists)), cell_lists.value_lengths()
                )
                terms = np.array([hour, _HOURS_PER_DAY + day])
                system += normal_equations(symbol, terms, volume, size, effects)
        indices = np.flatnonzero(system)
        yield pa.record_batch({"Entry": indices, "Value": system.flat[indices]})

    partial_sums = symbols.select("Cells").mapInArrow(
        sum_partition, "Entry bigint, Value double"
    )
    indices, values = partial_sums.groupBy("Entry").sum("Value").toArrow().columns
    system = np.zeros((size, size + 1))
    system.flat[indices.to_numpy()] = values.to_numpy()
    return system


def _calendar_totals(cells: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the trade dates as epoch days, and volume totals per hour of day, then per date."""
    sums = (
        cells.groupBy(F.unix_date("TradeDate"), "HourOfDay")
        .sum("TotalQuantity")
        .toArrow()
    )
    day, hour, volume = (column.to_numpy() for column in sums.columns)
    days, day_idx = np.unique(day, return_inverse=True)
    return days, np.append(
        np.bincount(hour, volume, _HOURS_PER_DAY), np.bincount(day_idx, volume)
    )


def _array_literal(values: np.ndarray, element: str = "double") -> Column:
    """Build an array literal from JSON, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{element}>")
