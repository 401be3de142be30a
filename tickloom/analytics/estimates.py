"""Profiling for large tables: approximate quantiles, distinct counts, frequent prices and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.measures import MEASURES, is_finite, is_positive
from tickloom.operators.cleaning import trade_date, trade_hour, with_nanosecond_times
from tickloom.operators.id_sets import count_ids

QUANTILES = {"P01": 0.01, "P50": 0.5, "P90": 0.9, "P99": 0.99}

# Pre-aggregate each hour's sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 512


def estimate_hourly_quantiles(ticks: DataFrame, sketch_size: int = 8_192) -> DataFrame:
    """Estimate quantiles of each measure's finite values per hour of day, using KLL sketches.

    Each estimate is an observed value. At the default ``sketch_size``, the normalized rank error
    is below 0.04% with 99% confidence. Results are exact for up to ``sketch_size`` values.
    """
    finite_cols = {
        name: F.when(is_finite(name), F.col(name).cast("double")) for name in MEASURES
    }
    sketches = (
        with_nanosecond_times(ticks)
        .withColumn("MergeGroup", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy(trade_hour(), "MergeGroup")
        .agg(
            *(
                F.kll_sketch_agg_double(finite_cols[name], sketch_size).alias(name)
                for name in MEASURES
            )
        )
        .unpivot("HourOfDay", list(MEASURES), "Measure", "Sketch")
        .groupBy("HourOfDay", "Measure")
        .agg(F.kll_merge_agg_double("Sketch", sketch_size).alias("Sketch"))
        .withColumn("ValueCount", F.kll_sketch_get_n_double("Sketch"))
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("Sketch", F.lit(probability))
        for name, probability in QUANTILES.items()
    }
    return sketches.where(F.col("ValueCount") > 0).withColumns(estimates).drop("Sketch")


def build_hourly_sketches(ticks: DataFrame, precision: int = 12) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of symbols and tick IDs per date and hour.

    At the default ``precision``, a sketch takes about 4 kB and has a relative error of about 1.6%.
    """
    # Symbols are hashed first because a sketch would skip the empty string.
    symbol_hash = F.when(F.col("Symbol").isNotNull(), F.xxhash64("Symbol"))
    return (
        with_nanosecond_times(ticks)
        .where(F.col("SaleDateTime").isNotNull())
        .groupBy(trade_date(), trade_hour())
        .agg(
            F.count("*").alias("RowCount"),
            F.hll_sketch_agg(symbol_hash, precision).alias("Symbols"),
            F.hll_sketch_agg("TickId", precision).alias("Ticks"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Roll up sketches to estimate distinct symbols and ticks per hour, per date and in total."""
    level = (
        F.when(F.col("TradeDate").isNull(), "total")
        .when(F.col("HourOfDay").isNull(), "date")
        .otherwise("hour")
    )
    estimates = sketches.rollup("TradeDate", "HourOfDay").agg(
        F.sum("RowCount").alias("RowCount"),
        F.hll_sketch_estimate(F.hll_union_agg("Symbols")).alias("SymbolCount"),
        F.hll_sketch_estimate(F.hll_union_agg("Ticks")).alias("TickCount"),
    )
    return estimates.select(level.alias("Level"), "*")


def find_frequent_price_levels(
    ticks: DataFrame, support_divisor: int = 2_000
) -> DataFrame:
    """Return the (symbol, price) pairs found in at least ``1 / support_divisor`` of priced rows.

    Prices are discrete, so partial aggregation leaves few rows per task before the shuffle.
    Counting every level is cheaper than merging frequent-item sketches in a single task, and
    makes ``EstimatedRows`` exact.
    """
    priced_ticks = ticks.where(F.col("Symbol").isNotNull() & is_positive("Price"))
    level_counts = priced_ticks.groupBy("Symbol", "Price").agg(
        F.count("*").alias("EstimatedRows")
    )
    with_total = level_counts.withColumn(
        "TotalRows", level_counts.agg(F.sum("EstimatedRows")).scalar()
    )
    return with_total.where(
        F.col("EstimatedRows") * support_divisor >= F.col("TotalRows")
    )


def sample_by_hour(ticks: DataFrame, size: int = 200, seed: int = 0) -> DataFrame:
    """Sample ``size`` distinct ticks uniformly from each hour of day, or all if it has fewer.

    ``Weight`` is the number of ticks in that hour represented by each sampled tick. The ticks with
    the lowest hash of ID and ``seed`` are selected, so the sample does not depend on row order.
    """
    ticks = with_nanosecond_times(ticks)
    hashed_ticks = ticks.select(
        "*", trade_hour(), F.xxhash64(F.lit(seed), "TickId").alias("Draw")
    )
    counts = count_ids(hashed_ticks, "TickId", "HourOfDay")
    populations = counts.selectExpr("HourOfDay AS Stratum", "Ids AS Population")
    # Only low hashes need ranking. The probability that the prefilter keeps too few is under 1e-40.
    expected_rank = (F.col("Draw") / 2.0**64 + 0.5) * F.col("Population")
    columns = ["HourOfDay", "Symbol", "SaleDateTime", *MEASURES]
    # The broadcast table has at most 25 rows.
    joined = hashed_ticks.join(
        F.broadcast(populations), F.col("HourOfDay").eqNullSafe(F.col("Stratum"))
    )
    prefiltered = joined.where(expected_rank <= 4 * size + 100)
    candidates = prefiltered.select("TickId", *columns, "Draw", "Population").distinct()

    rank = F.row_number().over(
        Window.partitionBy("HourOfDay").orderBy("Draw", "TickId")
    )
    weight = F.col("Population") / F.least("Population", F.lit(size))
    sample = candidates.withColumn("Rank", rank).where(F.col("Rank") <= size)
    return sample.select("TickId", *columns, weight.alias("Weight"))
