"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in seeded random order into a word stream, which repeats
when exhausted and is split into fixed-size blocks. The mix is a sequence of block slots ("seats"),
each allocated to the source with the highest quotient target / (2 * seats allocated + 1). A shard
is a contiguous range of seats, so every shard gets integer quotas close to the weights and rounding
errors do not accumulate across shards. A seeded permutation then assigns blocks to seats.

Planning shuffles only document sizes, never text, and collects only one row per source.
"""

import math
import random
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.llm.arrays import Batches
from tickloom.llm.columns import (
    SPACE,
    WORD,
    build_doc_key,
    deduplicate_by_key,
    pack_columns,
    unpack_columns,
    tokenize_words,
)
from tickloom.scratch import materialize

Weights = Mapping[str | None, float]

MAX_SOURCES = 100_000

_SOURCE_SCHEMA = (
    "source string, source_index int, source_size bigint, target double,"
    " seats bigint, stride bigint, shift bigint, lanes bigint"
)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a data mix. Documents are keyed by (``doc``, ``source``).

    - ``documents``: ``doc_id``, ``size``, ``source_size``, ``target`` and the number of ``copies``
      of the row.
    - ``quotas``: the number of blocks (``quota``) each ``source`` contributes to each ``shard``.
    - ``pieces``: the span of ``n_words`` starting at ``first_word`` that each document ``copy``
      contributes to a ``block`` of a ``shard`` in a given ``epoch``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 256,
    shard_blocks: int = 4_096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``fraction`` times the corpus word count, split across sources by ``weights``.

    Each source is capped at ``max_epochs`` passes, and any shortfall is redistributed to the others
    by weight. A source's word count ends up within about one block of its target. Documents are
    sampled whole, except the one truncated at the end of its source's last block.

    Null is a valid source, weighted by the key None. Sources without a weight are not sampled.
    Null and empty texts have size 0 and are never sampled. Duplicate rows are separate documents.
    Ties go to the source listed first in ``weights``. Empty input produces an empty plan, and the
    plan is deterministic for a given set of rows and seed.
    """
    if (
        min(max_epochs, block_words, shard_blocks) < 1
        or min([fraction, *weights.values()]) < 0
    ):
        raise ValueError(
            "sizes must be positive, and weights and share must not be negative"
        )
    spark = docs.sparkSession
    word_count = F.size(tokenize_words("text")).cast("bigint").alias("size")
    doc_sizes = materialize(
        docs.groupBy(
            build_doc_key().alias("doc"),
            "doc_id",
            F.col("source").cast("string"),
            word_count,
        )
        .count()
        .withColumnRenamed("count", "copies")
    )
    totals = doc_sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")), F.count("*")
    )
    source_stats = {
        source: (n_words, n_docs) for source, n_words, n_docs in collect_sources(totals)
    }
    source_names = [
        name for name in dict(weights) | source_stats if name in source_stats
    ]
    source_sizes = np.array([source_stats[name][0] for name in source_names], np.int64)
    targets = compute_capped_targets(
        np.array([weights.get(name, 0) for name in source_names], float),
        max_epochs * source_sizes,
        fraction * source_sizes.sum(),
    )
    # Round up for exhausted sources to include their final partial block, however small.
    is_exhausted = targets == max_epochs * source_sizes
    target_blocks = np.where(
        is_exhausted, np.ceil(targets / block_words), targets / block_words
    )
    total_blocks = round(target_blocks.sum())
    rows = [
        (name, index, source_stats[name][0], target, n_blocks)
        + _draw_permutation_params(n_blocks, f"{seed} {name}")
        + (math.isqrt(source_stats[name][1]),)
        for index, (name, target, n_blocks) in enumerate(
            zip(
                source_names,
                targets.tolist(),
                apportion_sainte_lague(target_blocks, total_blocks).tolist(),
            )
        )
    ]
    sources = materialize(spark.createDataFrame(rows, _SOURCE_SCHEMA).coalesce(1))
    documents = doc_sizes.join(
        sources, doc_sizes["source"].eqNullSafe(sources["source"])
    ).drop(sources["source"])
    quotas = _compute_shard_quotas(spark, target_blocks, total_blocks, shard_blocks)
    spans = _assign_blocks_to_shards(
        _split_into_blocks(_assign_stream_offsets(documents), block_words, max_epochs),
        quotas,
    )
    return MixPlan(
        documents.select(
            "doc", "doc_id", "source", "size", "source_size", "target", "copies"
        ),
        quotas.join(sources, "source_index").select("shard", "source", "quota"),
        spans,
    )


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return one row per input row, with its sampled word count (``taken``) across all epochs."""
    input_rows = plan.documents.withColumn("copy", _explode_range(F.col("copies")))
    metadata_cols = ("doc_id", "size", "source_size", "target")
    return (
        input_rows.unionByName(plan.pieces, allowMissingColumns=True)
        .groupBy("doc", "source", "copy")
        .agg(
            *(F.max(name).alias(name) for name in metadata_cols),
            F.sum("n_words").alias("taken"),
        )
        .select(*metadata_cols, F.zeroifnull("taken").alias("taken"), "source")
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mixed corpus, emitting each row of ``docs`` once per ``epoch`` that samples it.

    ``taken`` is the number of words sampled; a partially sampled ``text`` is truncated to that
    length. Rows with the same id, text and source are all represented by one of them.
    """
    samples = materialize(
        plan.pieces.groupBy(
            F.struct("doc", "source").alias("key"), "copy", "epoch", "size"
        ).agg(F.sum("n_words").alias("taken"))
    )
    join_key = F.struct(
        build_doc_key().alias("doc"), F.col("source").cast("string").alias("source")
    )
    spaced_words = F.regexp_extract_all("row.text", F.lit(rf"\G{SPACE}*+{WORD}"), 0)
    truncated = F.array_join(F.slice(spaced_words, 1, F.col("taken").cast("int")), "")
    text = F.when(F.col("taken") < F.col("size"), truncated).otherwise(
        F.col("row.text")
    )
    rows = deduplicate_by_key(pack_columns(docs, key=join_key), "key").join(
        samples, "key"
    )
    return unpack_columns(
        rows.withColumn("row", F.col("row").withField("text", text)),
        epoch=F.col("epoch"),
        taken=F.col("taken"),
    )


def collect_sources(source_stats: DataFrame) -> list[tuple]:
    """Collect one row per source to the driver, raising if there are more than ``MAX_SOURCES``."""
    rows = source_stats.limit(MAX_SOURCES + 1).toArrow().to_pylist()
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are over {MAX_SOURCES} sources; group them before mixing"
        )
    return [tuple(row.values()) for row in rows]


def compute_capped_targets(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate ``budget`` by ``weights``, redistributing any excess until all ``caps`` hold."""
    capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~capped].sum()
        rate = (
            (budget - caps[capped].sum()) / uncapped_weight if uncapped_weight else 0.0
        )
        targets = np.where(capped, caps, rate * weights)
        if not (targets > caps).any():
            return targets
        capped |= targets > caps


def apportion_sainte_lague(weights: np.ndarray, total_seats: int) -> np.ndarray:
    """Allocate ``total_seats`` to ``weights`` by highest quotient; ties go to the lowest index."""
    if not total_seats:
        return np.zeros(len(weights), np.int64)
    # Rounding gives the exact allocation for a nearby total, so few adjustments are needed.
    seats = np.floor(weights * (total_seats / weights.sum()) + 0.5).astype(np.int64)
    while seats.sum() < total_seats:
        seats[np.argmax(weights / (2 * seats + 1))] += 1
    while seats.sum() > total_seats:
        last_quotients = np.where(seats > 0, weights / (2 * seats - 1), np.inf)
        seats[len(seats) - 1 - np.argmin(last_quotients[::-1])] -= 1
    return seats


def _draw_permutation_params(size: int, seed: str) -> tuple[int, int]:
    """Return a seeded stride and shift that make (stride * i + shift) mod ``size`` a bijection."""
    rng = random.Random(seed)
    while True:
        stride = rng.randrange(1, size + 2)
        if math.gcd(stride, size) == 1:
            return stride, rng.randrange(size + 1)


def _compute_shard_quotas(
    spark: SparkSession, weights: np.ndarray, total_blocks: int, shard_blocks: int
) -> DataFrame:
    """Compute each shard's quotas as the cumulative allocation at its end minus at its start."""

    def compute_quotas(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                seat_offsets = apportion_sainte_lague(weights, shard * shard_blocks)
                quotas = (
                    apportion_sainte_lague(
                        weights, min((shard + 1) * shard_blocks, total_blocks)
                    )
                    - seat_offsets
                )
                active_sources = np.flatnonzero(quotas)
                yield pa.record_batch(
                    {
                        "shard": np.full(len(active_sources), shard),
                        "source_index": active_sources.astype(np.int32),
                        "first_seat": seat_offsets[active_sources],
                        "quota": quotas[active_sources],
                    }
                )

    schema = "shard bigint, source_index int, first_seat bigint, quota bigint"
    return spark.range(-(-total_blocks // shard_blocks)).mapInArrow(
        compute_quotas, schema
    )


def _assign_stream_offsets(documents: DataFrame) -> DataFrame:
    """Add each document's word ``offset`` within its source's stream.

    The prefix sum over a source's n documents is split into about sqrt(n) buckets (``lane``) of
    about sqrt(n) documents, so no task has to hold an entire source. Buckets are contiguous ranges
    of the seeded ordering and do not change it.
    """
    sort_key = F.shiftrightunsigned(F.xxhash64("stride", "shift", "doc"), 12)
    bucketed = documents.where(F.col("size") > 0).withColumns(
        {
            "draw": sort_key,
            "lane": F.floor(sort_key / 2.0**52 * F.col("lanes")),
            "words": F.col("size") * F.col("copies"),
        }
    )

    def sum_preceding_words(window: WindowSpec) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("words").over(cumulative_window) - F.col("words")

    buckets = bucketed.groupBy("source_index", "lane").agg(
        F.sum("words").alias("words")
    )
    buckets = buckets.select(
        "source_index",
        "lane",
        sum_preceding_words(Window.partitionBy("source_index").orderBy("lane")).alias(
            "lane_offset"
        ),
    )
    bucket_window = Window.partitionBy("source_index", "lane").orderBy("draw", "doc")
    return bucketed.join(buckets, ["source_index", "lane"]).withColumn(
        "offset", F.col("lane_offset") + sum_preceding_words(bucket_window)
    )


def _split_into_blocks(
    documents: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each document copy and epoch at block boundaries, up to its source's allocation."""
    start = (
        F.col("epoch") * F.col("source_size")
        + F.col("offset")
        + F.col("copy") * F.col("size")
    )
    samples = (
        documents.withColumn("copy", _explode_range(F.col("copies")))
        .withColumn("epoch", _explode_range(F.lit(max_epochs)))
        .withColumn("start", start)
        .withColumn(
            "end", F.least(F.col("start") + F.col("size"), F.col("seats") * block_words)
        )
        .where(F.col("start") < F.col("end"))
    )
    blocks = F.expr(f"sequence(start div {block_words}, (end - 1) div {block_words})")
    span_start = F.greatest("start", F.col("block") * block_words)
    return samples.withColumn("block", F.explode(blocks)).withColumns(
        {
            "first_word": span_start - F.col("start"),
            "n_words": F.least("end", (F.col("block") + 1) * block_words) - span_start,
        }
    )


def _assign_blocks_to_shards(spans: DataFrame, quotas: DataFrame) -> DataFrame:
    """Map each block to a seat using the seeded permutation, then look up that seat's shard."""
    seat = (
        F.col("block").cast("decimal(19)") * F.col("stride") + F.col("shift")
    ) % F.col("seats")
    seat_lookup = quotas.withColumn("place", _explode_range(F.col("quota"))).select(
        "source_index", (F.col("first_seat") + F.col("place")).alias("seat"), "shard"
    )
    # Force a sort-merge join: Spark would underestimate the lookup table's size from the small
    # number of shards it is derived from, and broadcast it.
    return (
        spans.withColumn("seat", seat.cast("bigint"))
        .join(seat_lookup.hint("merge"), ["source_index", "seat"])
        .select(
            *("shard", "source", "block", "doc", "doc_id", "size"),
            *("copy", "epoch", "first_word", "n_words"),
        )
    )


def _explode_range(count: Column) -> Column:
    """Repeat the row for each number from 0 to ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0), count - 1))
