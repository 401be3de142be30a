"""Language-model scoring with a word-level probabilistic suffix tree.

The root is a unigram model over the full vocabulary. A context becomes a state if its next-word
distribution diverges enough from that of its shorter suffix, and each word is predicted from the
longest matching state (Ron, Singer and Tishby, "The power of amnesia", 1996).

The vocabulary and tree grow with the corpus, so they remain DataFrames. Only a bounded set of
frequent n-grams (the head) is broadcast; the rest are joined. Size-capped Bloom filters drop
n-grams that cannot match before the shuffle. A saturated filter is slower but does not affect
results. To limit scratch space, hashes are packed into binary values and texts are scored in
multiple passes. Words are compared by 64-bit hash.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    Batches,
    extend_hashes,
    counts_to_offsets,
    mark_run_starts,
    slice_batches,
    get_text_buffers,
    hash_words,
)
from tickloom.llm.columns import null_to_empty
from tickloom.scratch import Store, materialize, workspace

# Start-of-text and end-of-text markers. Only END is predicted.
START, END = 1, 2
_NO_GRAM = 0
_DISCOUNT = 0.75
_SCORE_COLUMNS = ("base_score", "score")
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_COUNT_BATCH_BYTES = 6 << 20
_TOKENS_PER_BUCKET = 1 << 17
# Target number of weights and bytes of input text per bucket in the scoring join.
_BUCKET_WEIGHTS, _BUCKET_BYTES = 1 << 18, 2 << 20
# Keep packed arrays small, because Spark reads thousands of them per batch.
_VALUES_PER_PACK = 512
_SHARE_BYTES, _SHARES = 24 << 20, 4
# Bloom filters are capped at 16 MB. High hash bits select a cell; low bits select three bits in it.
_BLOOM_FILTER_CELLS = 1 << 21
_BIT_SHIFTS, _CELL_SHIFT = (0, 6, 12), 18


@dataclass(frozen=True)
class SuffixTreeModel:
    """A trained probabilistic suffix tree. N-grams are keyed by their hash, ``gram``.

    - ``vocabulary``: the ``count`` of each word.
    - ``states``: contexts by ``depth``, with the log10 ``backoff`` weight applied to the parent's
      prediction for words that have no transition.
    - ``transitions``: (context, next word) pairs by context ``depth``, with their
      ``log_probability`` and its ``gain`` over the backoff prediction.

    In all three DataFrames, ``frequent`` flags the rows to broadcast.
    """

    vocabulary: DataFrame
    states: DataFrame
    transitions: DataFrame
    n_tokens: int
    n_distinct: int
    max_depth: int

    @property
    def root_mass(self) -> float:
        """Unigram denominator with add-0.5 smoothing, including one entry for unknown words."""
        return self.n_tokens + 0.5 * (self.n_distinct + 1)


def train_suffix_tree(
    docs: DataFrame,
    max_depth: int = 3,
    min_probability: float = 0.0,
    min_count: int = 3,
    head_share: float = 5e-6,
) -> SuffixTreeModel:
    """Train on the full ``text`` of every row, with contexts of up to ``max_depth`` words.

    Tokens are the ASCII-lowercased words plus an end marker; a null text has only the marker.
    Every n-gram with at least ``min_count`` occurrences enters the divergence test regardless of
    corpus size, unless ``min_probability`` also sets a minimum frequency relative to all tokens.
    Counts are exact and include duplicate rows. Empty input produces an empty vocabulary.

    N-grams that account for at least ``head_share`` of the tokens are flagged as frequent, so there
    are at most about 1 / ``head_share`` per length. This controls whether they are broadcast or
    joined and never affects scores.
    """
    texts = docs.select(null_to_empty("text").alias("text"))
    with workspace(docs.sparkSession) as store:
        counts = store(_count_symbols(texts))
        words = counts.where(F.col("gram") != START)
        n_tokens, n_distinct = words.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        is_frequent = (F.col("count") >= max(min_count, head_share * n_tokens)).alias(
            "frequent"
        )
        vocabulary = materialize(words.select("gram", "count", is_frequent))

        count_threshold = max(min_count, min_probability * n_tokens)
        root_columns = {
            "suffix_gram": F.lit(_NO_GRAM).cast("bigint"),
            "observed": F.col("count") / n_tokens,
            "smoothed": (F.col("count") + 0.5) / (n_tokens + 0.5 * (n_distinct + 1)),
        }
        levels = [
            counts.where(F.col("count") >= count_threshold).withColumns(root_columns)
        ]
        for depth in range(1, max(max_depth, 1) + 1):
            with workspace(docs.sparkSession) as store_temp:
                grams = _count_grams(
                    texts, levels[-1], depth, count_threshold, n_tokens, store_temp
                )
                levels.append(
                    store(
                        _build_edges(grams, levels[-1]).withColumn(
                            "depth", F.lit(depth)
                        )
                    )
                )
        edges = reduce(DataFrame.unionByName, levels[1:]).where(
            F.col("depth") <= max_depth
        )
        states = materialize(
            _select_states(edges, n_tokens, max_depth, store).select(
                "depth", "gram", "backoff", is_frequent
            )
        )
        state_backoffs = states.select(F.col("gram").alias("context_gram"), "backoff")
        log_prob = F.log10("smoothed")
        gain = log_prob - F.log10("parent_smoothed") - F.col("backoff")
        transitions = materialize(
            edges.join(state_backoffs, "context_gram").select(
                "depth",
                "gram",
                log_prob.alias("log_probability"),
                gain.alias("gain"),
                is_frequent,
            )
        )
    return SuffixTreeModel(
        vocabulary, states, transitions, n_tokens, n_distinct, max_depth
    )


def score_documents(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Score each document's full text, returning one row per input row with its ``doc_id``.

    ``n_tokens`` includes the end marker, and ``n_known`` counts the tokens seen in training.
    ``base_score`` and ``score`` are the log10 probabilities under the unigram root and the full
    tree. ``perplexity`` is the inverse geometric mean of the token probabilities under the tree.
    Null and empty texts score only the end marker. Duplicate rows and null IDs are scored normally.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    n_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    pass_results = []
    with workspace(spark) as store:
        with workspace(spark) as store_temp:
            weights = store_temp(_compute_gram_weights(model))
            bloom_filter = _build_bloom_filter(weights)
            n_passes = _num_scoring_passes(n_bytes, bloom_filter)
            n_buckets = weights.count() // _BUCKET_WEIGHTS + 1
            n_buckets = max(n_buckets, n_bytes // n_passes // _BUCKET_BYTES)
            head_weights = (
                weights.where("frequent").drop("frequent").toArrow().to_pandas()
            )
            lookups = spark.sparkContext.broadcast(
                (head_weights.set_index("gram"), bloom_filter)
            )
            rare_weights = store(
                _pack_weights(weights.where(~F.col("frequent")), n_buckets)
            )
        assigned_pass = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_passes))
        try:
            for i in range(n_passes):
                head_scores = _score_frequent_grams(
                    texts.where(assigned_pass == i), lookups, model.max_depth, n_buckets
                )
                with workspace(spark) as store_temp:
                    pass_results.append(
                        materialize(
                            _add_rare_weights(store_temp(head_scores), rare_weights)
                        )
                    )
        finally:
            lookups.unpersist()

    oov_baseline = F.col("n_tokens") * math.log10(0.5 / model.root_mass)
    scores = reduce(DataFrame.union, pass_results).withColumns(
        {name: oov_baseline + F.col(name) for name in _SCORE_COLUMNS}
    )
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _num_scoring_passes(n_bytes: int, bloom_filter: np.ndarray) -> int:
    """Choose the number of scoring passes. Each frees its scratch space before the next starts.

    The number is capped because each pass rereads the texts and reshuffles the weights. A saturated
    Bloom filter admits about twice as many n-grams, so it doubles the cap.
    """
    false_positive_rate = np.unpackbits(
        bloom_filter[:4096].view(np.uint8)
    ).mean() ** len(_BIT_SHIFTS)
    return min(n_bytes // _SHARE_BYTES + 1, round(_SHARES * (1 + false_positive_rate)))


def _score_frequent_grams(
    texts: DataFrame, lookups: Broadcast, max_depth: int, n_buckets: int
) -> DataFrame:
    """Sum each text's frequent n-gram weights and emit the remaining candidates for the join.

    Each ``batch`` produces two kinds of rows. Rows with a ``bucket`` hold its distinct rare
    ``grams``. The others hold per-text scores, with ``slots`` indexing into those n-grams. Batch
    boundaries are nondeterministic, so materialize the result before reading it more than once.
    """

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        head, bloom_filter = lookups.value
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            results = [
                _lookup_head_weights(chunk, head, bloom_filter, max_depth)
                for chunk in slice_batches([batch], "text")
            ]
            scores, counts, grams = zip(*results)
            distinct_grams, slots = np.unique(
                np.concatenate(grams), return_inverse=True
            )
            slots = _pack_values(
                slots.astype(np.uint32), counts_to_offsets(np.concatenate(counts))
            )
            tables = [
                pa.concat_tables(scores).append_column("slots", slots),
                _pack_by_bucket(distinct_grams, n_buckets, grams=distinct_grams),
            ]
            output = pa.concat_tables(tables, promote_options="default")
            output = output.append_column(
                "batch", pa.repeat(batch["place"][0], len(output))
            )
            yield from output.combine_chunks().to_batches()

    schema = f"{_SCORES_SCHEMA}, slots binary, bucket bigint, first bigint, grams binary, batch bigint"
    return texts.withColumn("place", F.monotonically_increasing_id()).mapInArrow(
        score_batches, schema
    )


def _lookup_head_weights(
    texts: pa.RecordBatch,
    head_weights: pd.DataFrame,
    bloom_filter: np.ndarray,
    max_depth: int,
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return per-text head scores, per-text counts of rare candidate n-grams, and their hashes."""
    symbols, starts = _tokenize_texts(texts["text"])
    sizes = np.diff(starts, append=len(symbols))
    grams = np.column_stack(_hash_grams(symbols, starts, max_depth))
    # An n-gram can only have a weight if its suffix has one.
    is_candidate = np.zeros(grams.shape, bool)
    positions = np.arange(len(symbols))
    for depth in range(max_depth + 1):
        probe_grams = grams[positions, depth]
        positions = positions[
            (probe_grams != _NO_GRAM) & _might_contain(bloom_filter, probe_grams)
        ]
        is_candidate[positions, depth] = True
    rows = np.repeat(np.arange(len(texts)), sizes)[
        np.flatnonzero(is_candidate) // (max_depth + 1)
    ]
    grams = grams[is_candidate]
    head_indices = head_weights.index.get_indexer(grams)
    is_rare = head_indices < 0
    weights = {
        name: head_weights[name].to_numpy()[head_indices[~is_rare]]
        for name in _SCORE_COLUMNS
    }
    sums = _sum_weights_by_row(rows[~is_rare], weights, len(texts))
    scores = pa.table({"doc_id": texts["doc_id"], "n_tokens": sizes - 1} | sums)
    return scores, np.bincount(rows[is_rare], minlength=len(texts)), grams[is_rare]


def _add_rare_weights(head_scores: DataFrame, rare_weights: DataFrame) -> DataFrame:
    """Join :func:`_score_frequent_grams` output to ``rare_weights`` and add them to the scores."""

    def lookup_weights(bucket_requests: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        grams, offsets = _unpack_values(bucket_requests["grams"], np.int64)
        bucket_weights = bucket_weights.sort_by("first")
        keys = _unpack_values(bucket_weights["grams"], np.int64)[0]
        indices = np.searchsorted(keys, grams)
        indices[np.append(keys, _NO_GRAM)[indices] != grams] = len(keys)
        result = bucket_requests.select(["batch", "first"])
        for name in _SCORE_COLUMNS:
            weights = np.append(
                _unpack_values(bucket_weights[name], np.float64)[0], 0.0
            )
            result = result.append_column(name, _pack_values(weights[indices], offsets))
        return result

    def add_weights(texts: pa.Table, batch_weights: pa.Table) -> pa.Table:
        slots, offsets = _unpack_values(texts["slots"], np.uint32)
        batch_weights = batch_weights.sort_by("first")
        weights = {
            name: _unpack_values(batch_weights[name], np.float64)[0][slots]
            for name in _SCORE_COLUMNS
        }
        rare_sums = _sum_weights_by_row(
            np.repeat(np.arange(len(texts)), np.diff(offsets)), weights, len(texts)
        )
        totals = {
            name: texts[name].to_numpy() + rare_sum
            for name, rare_sum in rare_sums.items()
        }
        return pa.table(
            {"doc_id": texts["doc_id"], "n_tokens": texts["n_tokens"]} | totals
        )

    is_text = F.col("bucket").isNull()
    requests = (
        head_scores.where(~is_text)
        .select("bucket", "batch", "first", "grams")
        .groupBy("bucket")
    )
    joined_weights = requests.cogroup(rare_weights.groupBy("bucket")).applyInArrow(
        lookup_weights, "batch bigint, first bigint, base_score binary, score binary"
    )
    texts = head_scores.where(is_text).drop("bucket", "first", "grams").groupBy("batch")
    return texts.cogroup(joined_weights.groupBy("batch")).applyInArrow(
        add_weights, _SCORES_SCHEMA
    )


def _sum_weights_by_row(
    rows: np.ndarray, weights: dict[str, np.ndarray], n_rows: int
) -> dict[str, np.ndarray]:
    """Sum ``weights`` per row and count known words, identified by a positive base weight."""
    n_known = np.bincount(rows[weights["base_score"] > 0], minlength=n_rows)
    scores = {
        name: np.bincount(rows, weights[name], n_rows).astype(float)
        for name in _SCORE_COLUMNS
    }
    return {"n_known": n_known} | scores


def _compute_gram_weights(model: SuffixTreeModel) -> DataFrame:
    """Compute each ``gram``'s per-occurrence score relative to the out-of-vocabulary (OOV) baseline.

    States and transitions are both suffix-closed, so the weights of all n-grams matching at a
    token sum to the prediction of the longest state.
    """
    gain_over_oov = F.log10(2 * F.col("count") + 1)
    weight_dfs = (
        model.vocabulary.select("gram", "frequent", gain_over_oov, gain_over_oov),
        model.states.select("gram", "frequent", F.lit(0.0), "backoff"),
        model.transitions.select("gram", "frequent", F.lit(0.0), "gain"),
    )
    sums = (F.sum(name).alias(name) for name in _SCORE_COLUMNS)
    return (
        reduce(
            DataFrame.union,
            (df.toDF("gram", "frequent", *_SCORE_COLUMNS) for df in weight_dfs),
        )
        .groupBy("gram")
        .agg(F.bool_or("frequent").alias("frequent"), *sums)
    )


def _pack_weights(weights: DataFrame, n_buckets: int) -> DataFrame:
    """Bucket ``weights`` by hash range and pack them with :func:`_pack_by_bucket`."""

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        order = np.argsort(bucket["gram"].to_numpy())
        grams = bucket["gram"].to_numpy()[order]
        scores = {name: bucket[name].to_numpy()[order] for name in _SCORE_COLUMNS}
        return _pack_by_bucket(grams, n_buckets, grams=grams, **scores)

    bucketed = weights.withColumn(
        "bucket", F.shiftright(F.shiftright("gram", 32) * n_buckets, 32)
    )
    schema = (
        "bucket bigint, first bigint, grams binary, base_score binary, score binary"
    )
    return bucketed.groupBy("bucket").applyInArrow(pack_bucket, schema)


def _pack_by_bucket(
    ordered: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.Table:
    """Pack ``columns``, aligned with the sorted n-gram hashes in ``ordered``, into binary chunks.

    Each chunk belongs to a single ``bucket`` (a hash range) and records its ``first`` hash.
    """
    buckets = (ordered >> 32) * n_buckets >> 32
    is_chunk_start = mark_run_starts(buckets)
    is_chunk_start[::_VALUES_PER_PACK] = True
    offsets = np.append(np.flatnonzero(is_chunk_start), len(ordered))
    packed = {name: _pack_values(values, offsets) for name, values in columns.items()}
    return pa.table(
        {"bucket": buckets[is_chunk_start], "first": ordered[is_chunk_start]} | packed
    )


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``offsets`` into one binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_values(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`_pack_values` into its values and offsets."""
    data, offsets = get_text_buffers(packed.combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened word hashes with START and END around each text, and the start offsets."""
    words, offsets = hash_words(texts)
    boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    symbols = np.insert(
        words.view(np.int64), boundaries, np.tile([START, END], len(texts))
    )
    return symbols, offsets[:-1] + 2 * np.arange(len(texts))


def _hash_grams(
    symbols: np.ndarray, starts: np.ndarray, max_depth: int
) -> list[np.ndarray]:
    """For each depth, hash every symbol with that many preceding symbols from the same text."""
    grams = [symbols]
    for depth in range(1, max_depth + 1):
        hashes = np.full(len(symbols), _NO_GRAM)
        hashes[1:] = _combine_gram_hashes(grams[-1][:-1], grams[-1][1:])
        incomplete_positions = (starts[:, None] + np.arange(depth)).ravel()
        hashes[incomplete_positions[incomplete_positions < len(hashes)]] = _NO_GRAM
        grams.append(hashes)
    return grams


def _combine_gram_hashes(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash each n-gram from the hashes of its (n-1)-gram prefix and suffix."""
    return extend_hashes(contexts.view(np.uint64), suffixes.view(np.uint64)).view(
        np.int64
    )


def _count_symbols(texts: DataFrame) -> DataFrame:
    """Count occurrences of each word and of the START and END markers."""

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            symbols = [
                _tokenize_texts(chunk["text"])[0]
                for chunk in slice_batches([batch], "text")
            ]
            distinct_symbols, counts = np.unique(
                np.concatenate(symbols), return_counts=True
            )
            yield pa.record_batch({"gram": distinct_symbols, "count": counts})

    partial_counts = texts.mapInArrow(count_batches, "gram bigint, count bigint")
    return partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))


def _count_grams(
    texts: DataFrame,
    shorter: DataFrame,
    depth: int,
    min_count: float,
    n_tokens: int,
    store: Store,
) -> DataFrame:
    """Count the n-grams of length ``depth`` + 1 that occur at least ``min_count`` times.

    An n-gram's context and suffix occur at least as often, so both must be in ``shorter``. Partial
    counts are packed by hash bucket for the shuffle, and the bucket count scales with the corpus.
    """
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(shorter)
    )
    n_buckets = n_tokens // _TOKENS_PER_BUCKET + 1

    def find_candidates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        symbols, starts = _tokenize_texts(texts)
        subgrams = _hash_grams(symbols, starts, depth - 1)[-1]
        in_filter = (subgrams != _NO_GRAM) & _might_contain(
            bloom_filter.value, subgrams
        )
        positions = (
            np.flatnonzero(in_filter[:-1] & in_filter[1:] & (symbols[1:] != START)) + 1
        )
        return subgrams[positions - 1], subgrams[positions]

    def count_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _COUNT_BATCH_BYTES):
            candidates = (
                find_candidates(chunk["text"])
                for chunk in slice_batches([batch], "text")
            )
            contexts, suffixes = map(np.concatenate, zip(*candidates))
            grams, columns = _aggregate_gram_counts(
                contexts, suffixes, np.ones(len(contexts), np.uint32)
            )
            yield from _pack_by_bucket(grams, n_buckets, **columns).drop_columns(
                "first"
            ).to_batches()

    def merge_counts(bucket: pa.Table) -> pa.Table:
        subgrams = (
            _unpack_values(bucket[name], np.int64)[0]
            for name in ("context_gram", "suffix_gram")
        )
        grams, columns = _aggregate_gram_counts(
            *subgrams, _unpack_values(bucket["count"], np.uint32)[0].astype(np.int64)
        )
        return pa.table({"gram": grams} | columns).filter(columns["count"] >= min_count)

    packed_schema = (
        "bucket bigint, context_gram binary, suffix_gram binary, count binary"
    )
    buckets = texts.mapInArrow(count_batches, packed_schema).groupBy("bucket")
    schema = "gram bigint, context_gram bigint, suffix_gram bigint, count bigint"
    try:
        return store(buckets.applyInArrow(merge_counts, schema))
    finally:
        bloom_filter.unpersist()


def _aggregate_gram_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the sorted, distinct n-gram hashes with the context, suffix and total count of each."""
    grams = _combine_gram_hashes(contexts, suffixes)
    order = np.argsort(grams)
    group_starts = np.flatnonzero(mark_run_starts(grams[order]))
    indices = order[group_starts]
    totals = np.add.reduceat(counts[order], group_starts, dtype=counts.dtype)
    return grams[indices], {
        "context_gram": contexts[indices],
        "suffix_gram": suffixes[indices],
        "count": totals,
    }


def _build_edges(grams: DataFrame, shorter: DataFrame) -> DataFrame:
    """Add each next word's conditional probability given its context and its parent context."""
    contexts = shorter.selectExpr(
        "gram AS context_gram", "count AS context_count", "suffix_gram AS parent_gram"
    )
    suffixes = shorter.selectExpr(
        "gram AS suffix_gram",
        "observed AS parent_observed",
        "smoothed AS parent_smoothed",
    )
    count = F.col("count")
    context_count = F.col("context_count")
    return (
        grams.join(suffixes, "suffix_gram")
        .join(contexts, "context_gram")
        .withColumns(
            {
                "observed": count / context_count,
                "smoothed": (count - _DISCOUNT) / context_count,
            }
        )
    )


def _select_states(
    edges: DataFrame, n_tokens: int, max_depth: int, store: Store
) -> DataFrame:
    """Select the contexts that pass the divergence test, along with their suffixes.

    A context passes if its count times its Kullback-Leibler divergence from its parent exceeds
    the Bayesian information criterion (BIC) penalty for its transitions. Rare next words are
    pooled into a single outcome.
    """

    def compute_kl_term(p: Column, q: Column) -> Column:
        return F.when((p > 1e-12) & (q > 1e-12), p * F.log(p / q)).otherwise(0.0)

    prob = F.col("observed")
    parent_prob = F.col("parent_observed")
    kl_divergence = F.sum(compute_kl_term(prob, parent_prob)) + compute_kl_term(
        1 - F.sum(prob), 1 - F.sum(parent_prob)
    )
    bic_penalty = F.count("*") * math.log(n_tokens + 1) / 2
    contexts = store(
        edges.groupBy("depth", "context_gram", "parent_gram", "context_count")
        .agg(
            (F.col("context_count") * kl_divergence > bic_penalty).alias("passes"),
            F.log10((1 - F.sum("smoothed")) / (1 - F.sum("parent_smoothed"))).alias(
                "backoff"
            ),
        )
        .withColumnsRenamed({"context_gram": "gram", "context_count": "count"})
    )
    states = contexts.where("passes")
    for _ in range(max_depth - 1):
        required_grams = states.select(
            F.explode(F.array("gram", "parent_gram")).alias("gram")
        )
        states = contexts.join(required_grams.distinct(), "gram", "left_semi")
    return states


def _build_bloom_filter(df: DataFrame) -> np.ndarray:
    """Build a Bloom filter over the ``gram`` column of ``df`` as an array of 64-bit cells."""
    cells = np.zeros(
        min(1 << (df.count() // 4).bit_length(), _BLOOM_FILTER_CELLS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(gram, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_index = (
        F.shiftright("gram", _CELL_SHIFT).bitwiseAND(len(cells) - 1).alias("cell")
    )
    cell_masks = (
        df.groupBy(cell_index).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
    )
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return cells


def _might_contain(bloom_filter: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Test ``grams`` against a :func:`_build_bloom_filter` result. False positives are possible."""
    masks = reduce(np.bitwise_or, (1 << (grams >> shift & 63) for shift in _BIT_SHIFTS))
    return bloom_filter[grams >> _CELL_SHIFT & len(bloom_filter) - 1] & masks == masks
