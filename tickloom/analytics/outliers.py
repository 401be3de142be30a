"""Outlier detection for erroneous prices that would distort a daily high or low."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.analytics.prices import group_trades_by_symbol_date
from tickloom.operators.cleaning import trade_date
from tickloom.operators.copies import deduplicate_trades
from tickloom.scratch import Store, materialize, workspace

_SYMBOL_DATE_KEYS = ["Symbol", "TradeDate"]


def find_spikes(
    ticks: DataFrame,
    window_radius: int = 10,
    min_neighbours: int = 3,
    ratio_bounds: tuple[float, float] = (0.95, 1.05),
) -> DataFrame:
    """Return trades priced far from the median of the ``window_radius`` trades on either side.

    Neighbours share the trade's symbol and date. The lower median is used for an even count.
    """
    price = F.col("Price")
    window_prices = F.col("Around")
    low, high = ratio_bounds
    trades = group_trades_by_symbol_date(ticks).with_surrounding(
        "Around", price, window_radius
    )
    # Most trades are close to all of their neighbours, so prefilter to skip sorting their windows.
    is_candidate = (price / F.array_max(window_prices) < low) | (
        price / F.array_min(window_prices) > high
    )

    # The sorted window includes the trade's own price; skip it if it falls in the lower half.
    mid_index = F.shiftright(F.size(window_prices), 1)
    lower = F.element_at(window_prices, mid_index)
    median = F.when(lower < price, lower).otherwise(
        F.element_at(window_prices, mid_index + 1)
    )
    return (
        trades.where(is_candidate)
        .withColumn("Around", F.sort_array(window_prices))
        .withColumn(
            "MedianPrice", F.when(F.size(window_prices) > min_neighbours, median)
        )
        .select("TickId", "Symbol", "Price", "MedianPrice")
        .withColumn("PriceRatio", price / F.col("MedianPrice"))
        .where(~F.col("PriceRatio").between(low, high))
    )


def compute_sigma_clipped_range(
    ticks: DataFrame, deviations: float = 3.001, bins: int = 16_384
) -> DataFrame:
    """Compute each symbol's daily price range after sigma clipping.

    Each iteration removes trades more than ``deviations`` standard deviations from the mean of the
    remaining trades, until convergence. ``RoundCount`` counts the iterations that removed trades.

    A day's trades are never collected. Iterations run on a histogram with exact moments for each
    of its ``bins``. When a clipping bound splits a bin, the histogram is rebuilt from the remaining
    prices. Moments are measured in bin units, so large prices cannot overflow them.
    """
    if deviations <= 1 or bins < 1:
        raise ValueError(
            "clipping needs a limit above one deviation, and at least one bin"
        )
    trades = deduplicate_trades(ticks, "Symbol", trade_date(), "Price")
    price, state = F.col("Price"), F.col("State")
    with workspace(ticks.sparkSession) as store:
        levels = store(
            trades.groupBy(*_SYMBOL_DATE_KEYS, "Price").agg(
                F.count("*").alias("Trades")
            )
        )
        levels = levels.withColumns(
            {"Rounds": F.lit(0), "Total": F.lit(None).cast("bigint")}
        )
        converged = []
        while True:
            histograms = _build_histograms(levels, bins, store)
            states = store(
                histograms.select(
                    *_SYMBOL_DATE_KEYS,
                    "Total",
                    _sigma_clip(bins, deviations).alias("State"),
                )
            )
            converged.append(states.where(state["Settled"]))
            unconverged = states.where(~state["Settled"])
            if unconverged.isEmpty():
                break
            levels = (
                levels.select(*_SYMBOL_DATE_KEYS, "Price", "Trades")
                .join(unconverged, _SYMBOL_DATE_KEYS)
                .where(price.between(state["Low"], state["High"]))
            )
            levels = store(
                levels.select(
                    *_SYMBOL_DATE_KEYS, "Price", "Trades", "State.Rounds", "Total"
                )
            )
        return materialize(
            reduce(DataFrame.union, converged).select(
                *_SYMBOL_DATE_KEYS,
                state["Kept"].alias("KeptCount"),
                (F.col("Total") - state["Kept"]).alias("RemovedCount"),
                state["Rounds"].alias("RoundCount"),
                state["High"].alias("MaxPrice"),
                state["Low"].alias("MinPrice"),
                state["Mean"].alias("MeanPrice"),
            )
        )


def _build_histograms(levels: DataFrame, bins: int, store: Store) -> DataFrame:
    """Return each symbol and date's non-empty ``Bins``, spanning prices ``Floor`` to ``Ceiling``."""
    price = F.col("Price")
    trade_count = F.col("Trades")
    ranges = levels.groupBy(*_SYMBOL_DATE_KEYS).agg(
        F.min(price).alias("Floor"), F.max(price).alias("Ceiling")
    )
    bin_position = (
        F.zeroifnull(F.try_divide(price - F.col("Floor"), _price_span())) * bins
    )
    offset = bin_position - F.floor(bin_position)
    group_keys = [*_SYMBOL_DATE_KEYS, "Floor", "Ceiling", "Rounds", "Total"]
    return (
        levels.join(store(ranges), _SYMBOL_DATE_KEYS)
        .groupBy(*group_keys, F.floor(bin_position).alias("Bin"))
        .agg(
            F.struct(
                F.min(price).alias("Low"),
                F.max(price).alias("High"),
                F.sum(trade_count).alias("Trades"),
                F.sum(trade_count * offset).alias("Offsets"),
                F.sum(trade_count * offset * offset).alias("Squares"),
            ).alias("Moments")
        )
        .groupBy(*group_keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("Bin", "Moments.*"))).alias("Bins"),
            F.sum("Moments.Trades").alias("Trades"),
        )
        .withColumn("Total", F.coalesce("Total", "Trades"))
    )


def _price_span() -> Column:
    return F.col("Ceiling") - F.col("Floor")


def _sigma_clip(bins: int, deviations: float) -> Column:
    """Run sigma clipping on a histogram until it converges or the bins are too coarse to continue.

    ``Low`` and ``High`` bound the remaining prices. Once ``Settled`` is true, they are the minimum
    and maximum of the ``Kept`` trades, and ``Mean`` is final.
    """

    def clip_once(state: Column, kept_bins: Column) -> Column:
        first_bin = F.get(kept_bins, 0)
        last_bin = F.try_element_at(kept_bins, F.lit(-1))

        def merge_moments(acc: Column, bin_stats: Column) -> Column:
            shift = (bin_stats["Bin"] - first_bin["Bin"]).cast("double")
            count = bin_stats["Trades"]
            sum_squares = bin_stats["Squares"] + shift * (
                2 * bin_stats["Offsets"] + shift * count
            )
            terms = F.array(count, bin_stats["Offsets"] + shift * count, sum_squares)
            return F.zip_with(acc, terms, lambda subtotal, term: subtotal + term)

        def to_price(bin_position: Column) -> Column:
            return (
                F.col("Floor")
                + (first_bin["Bin"] + bin_position) / bins * _price_span()
            )

        def build_next_state(sums: Column) -> Column:
            mean = sums[1] / sums[0]
            margin = deviations * F.sqrt(
                F.greatest(sums[2] / sums[0] - mean * mean, F.lit(0.0))
            )
            low, high, mean_price = (
                F.least(
                    F.greatest(to_price(bin_position), first_bin["Low"]),
                    last_bin["High"],
                )
                for bin_position in (mean - margin, mean + margin, mean)
            )
            converged = (low == first_bin["Low"]) & (high == last_bin["High"])
            iterations = state["Rounds"] + (~converged).cast("int")
            return _build_clip_state(
                low, high, iterations, converged, converged, sums[0], mean_price
            )

        splits_bin = (first_bin["Low"] < state["Low"]) | (
            last_bin["High"] > state["High"]
        )
        width = last_bin["High"] - first_bin["Low"]
        is_too_coarse = (width > 0) & (width < _price_span() / bins)
        return F.when(
            splits_bin | is_too_coarse, state.withField("Stopped", F.lit(True))
        ).otherwise(
            F.aggregate(
                kept_bins, F.lit([0.0, 0.0, 0.0]), merge_moments, build_next_state
            )
        )

    def advance_state(state: Column, _: Column) -> Column:
        kept_bins = F.filter(
            "Bins", lambda b: (b["High"] >= state["Low"]) & (b["Low"] <= state["High"])
        )
        next_state = F.transform(
            F.array(kept_bins), lambda kept_bins: clip_once(state, kept_bins)
        )[0]
        return F.when(state["Stopped"], state).otherwise(next_state)

    false, zero = F.lit(False), F.lit(0.0)
    initial_state = _build_clip_state(
        F.col("Floor"), F.col("Ceiling"), F.col("Rounds"), false, false, zero, zero
    )
    # Every iteration but the last removes at least one bin, so one iteration per bin is enough.
    return F.aggregate("Bins", initial_state, advance_state)


def _build_clip_state(*values: Column) -> Column:
    fields = "Low double, High double, Rounds int, Settled boolean, Stopped boolean, Kept bigint"
    return F.struct(*values).cast(f"struct<{fields}, Mean double>")
