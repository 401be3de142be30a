"""Benchmark decontamination: find training documents that contain benchmark items.

Items are stored in a BM25 inverted index. Each document passage queries the index, and block-max
WAND retrieves all items that score above a threshold. Short excerpts can fall below it, so items
are also retrieved by exact n-gram hash matches. Each candidate pair is then verified by measuring
how much of the item's question and answer appears verbatim in the document.

The index is broadcast in size-limited shards, so the search never shuffles documents.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    Batches,
    expand_group_indices,
    extend_hashes,
    counts_to_offsets,
    slice_batches,
    hash_words,
)
from tickloom.llm.block_max_wand import InvertedIndex
from tickloom.llm.columns import (
    DOC_KEY_TYPE,
    build_doc_key,
    indices,
    pack_columns,
    unpack_columns,
)
from tickloom.scratch import Store, materialize, workspace

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
_SEPARATORS = string.whitespace + string.punctuation
_WIDE_SEPARATORS = r"[\x{A0}¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Retrieval settings and leak detection thresholds.

    Items are indexed in segments of at most ``segment_words``. Passages are twice as long and
    overlap by half, so a copied segment always fits within one passage. A passage retrieves a
    segment if its BM25 score, as a fraction of the segment's self-score, reaches ``min_score``. An
    item that shares ``min_verbatim_words`` consecutive words with a document is always retrieved.

    Overlap is the fraction of words covered by n-grams of length ``run_words`` that also occur in
    the document. A retrieved item has leaked if its total overlap reaches ``min_overlap``, if a
    question of at least ``min_question_words`` reaches ``min_question_overlap``, or if
    ``min_verbatim_words`` consecutive words match.
    """

    min_score: float = 0.35
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_question_words: int = 8
    min_verbatim_words: int = 13
    run_words: int = 4
    segment_words: int = 64
    shard_words: int = 1_000_000


def find_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return all candidate (``doc``, ``item_id``) pairs, each with a ``leaked`` flag.

    ``items`` has an integer ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose
    last quarter is treated as the answer. The result also includes the best passage ``score``,
    ``question_overlap`` and ``answer_overlap``. Matching ignores case and punctuation.

    A null question or answer is treated as empty and has zero overlap. Items and documents without
    words match nothing. Long ones are not truncated, duplicate rows produce a single pair, and
    either input may be empty.
    """
    if not 0 < config.min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    with workspace(docs.sparkSession) as store:
        item_terms = store(
            _tokenize_items(items).distinct().withColumn("item", F.xxhash64("*"))
        )
        postings = store(_build_postings(item_terms, config.segment_words, store))
        n_shards = _count_shards(item_terms, config.shard_words)
        results = []
        for shard in range(n_shards):
            in_shard = F.pmod("item", F.lit(n_shards)) == shard
            results.append(
                _search_shard(
                    docs, item_terms.where(in_shard), postings.where(in_shard), config
                )
            )
    return reduce(DataFrame.unionByName, results).distinct()


def flag_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag to every row, based on :func:`find_leaks`.

    Also add the sorted ``item_ids`` of the leaked items and their maximum ``score``,
    ``question_overlap`` and ``answer_overlap``. These metrics are null for clean documents.
    """
    metrics = ("score", "question_overlap", "answer_overlap")
    leaks = (
        find_leaks(docs, items, config)
        .where("leaked")
        .groupBy("doc")
        .agg(
            F.collect_set("item_id").alias("ids"),
            *(F.max(name).alias(name) for name in metrics),
        )
    )
    return unpack_columns(
        pack_columns(docs, doc=build_doc_key()).join(leaks, "doc", "left"),
        contaminated=F.isnotnull("ids"),
        item_ids=F.sort_array(F.coalesce("ids", F.array())),
        **{name: F.col(name) for name in metrics},
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop documents in which :func:`find_leaks` detects a leak, leaving other rows unchanged."""
    contaminated = materialize(
        find_leaks(docs, items, config).where("leaked").select("doc")
    )
    return unpack_columns(
        pack_columns(docs, doc=build_doc_key()).join(contaminated, "doc", "left_anti")
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes, ignoring case and punctuation, and each text's offset into them."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, " ")
    terms, offsets = hash_words(normalized, _SEPARATORS)
    return terms.view(np.int64), offsets


def _tokenize_items(items: DataFrame) -> DataFrame:
    """Tokenize each item's ``question`` and ``answer`` into arrays of term hashes."""

    @F.arrow_udf("array<bigint>")
    def tokenize(texts: pa.Array) -> pa.Array:
        terms, offsets = _terms(texts)
        return pa.ListArray.from_arrays(offsets, terms)

    item_id = F.col("item_id").cast("bigint")
    if {"question", "answer"} <= set(items.columns):
        parts = (
            tokenize(F.make_valid_utf8(part)).alias(part)
            for part in ("question", "answer")
        )
        return items.select(item_id, *parts)
    n_terms = F.size("terms")
    question_length = n_terms - F.floor(n_terms / 4).cast("int")
    return items.select(
        item_id, tokenize(F.make_valid_utf8("text")).alias("terms")
    ).select(
        "item_id",
        F.slice("terms", 1, question_length).alias("question"),
        F.slice("terms", question_length + 1, n_terms).alias("answer"),
    )


def _build_postings(
    item_terms: DataFrame, segment_words: int, store: Store
) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term``, normalised to sum to 1 per item ``segment``."""
    terms = F.concat("question", "answer")
    segments_per_item = F.ceil(F.size(terms) / segment_words).cast("int")

    def segment_offset(segment):
        return F.floor(segment.cast("bigint") * F.size(terms) / segments_per_item).cast(
            "int"
        )

    start = segment_offset(F.col("segment"))
    end = segment_offset(F.col("segment") + 1)
    segments = item_terms.withColumn(
        "segment", F.explode(indices(segments_per_item))
    ).select("item", "segment", F.slice(terms, start + 1, end - start).alias("terms"))
    n_segments, mean_length = segments.agg(F.count("*"), F.avg(F.size("terms"))).first()
    frequencies = store(
        segments.withColumn("term", F.explode("terms"))
        .groupBy("item", "segment", F.size("terms").alias("length"), "term")
        .agg(F.count("*").alias("frequency"))
    )
    doc_freq = F.count("*")
    idf = F.log1p((n_segments - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
    term_freq = F.col("frequency")
    length_norm = _K1 * (1 - _B + _B * F.col("length") / (mean_length or 1))
    weight = F.col("rarity") * term_freq * (_K1 + 1) / (term_freq + length_norm)
    self_score = F.sum(weight).over(Window.partitionBy("item", "segment"))
    return (
        frequencies.join(store(frequencies.groupBy("term").agg(idf)), "term")
        .withColumns({"weight": weight / self_score, "own_score": self_score})
        .select("item", "segment", "term", "weight", "own_score")
    )


def _count_shards(item_terms: DataFrame, shard_words: int) -> int:
    """Choose a hash shard count so each shard has at most ``shard_words`` or a single item."""
    item_length = F.size("question") + F.size("answer")
    n_shards = 1
    while True:
        shard_sizes = item_terms.groupBy(F.pmod("item", F.lit(n_shards))).agg(
            F.sum(item_length).alias("words"), F.count("*").alias("items")
        )
        max_size = (
            shard_sizes.where(F.col("items") > 1).agg(F.max("words")).first()[0] or 0
        )
        if max_size <= shard_words:
            return n_shards
        n_shards = -(-n_shards * max_size // shard_words)


def _search_shard(
    docs: DataFrame,
    item_terms: DataFrame,
    postings: DataFrame,
    config: LeakSearchConfig,
) -> DataFrame:
    """Query one index shard with every passage and verify the candidate pairs."""
    postings_pdf = (
        postings.toArrow().to_pandas().sort_values(["item", "segment", "term"])
    )
    # Give segments with similar weights adjacent ids to keep the block-max bounds tight.
    entry_ids = (
        postings_pdf.groupby(["own_score", "item", "segment"]).ngroup().to_numpy()
    )
    items_pdf = item_terms.toArrow().to_pandas()
    broadcast_shard = docs.sparkSession.sparkContext.broadcast(
        (
            (
                postings_pdf["term"].to_numpy(),
                entry_ids,
                postings_pdf["weight"].to_numpy(),
            ),
            postings_pdf["item"].groupby(entry_ids).first().tolist(),
            dict(
                zip(items_pdf["item"], zip(items_pdf["question"], items_pdf["answer"]))
            ),
            postings_pdf.groupby("item").indices,
        )
    )

    def search_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        posting_columns, item_by_entry, items, postings_by_item = broadcast_shard.value
        index = InvertedIndex(*posting_columns)
        ngram_index = _NgramIndex(items, config.min_verbatim_words)
        for batch in slice_batches(batches, "text"):
            terms, offsets = _terms(batch["text"])
            rows, passages, term_ids = _split_passages(
                index.term_ids(terms), offsets, config
            )
            best_scores = {}
            for passage, entry_id, score in index.retrieve(
                passages, term_ids, config.min_score
            ):
                pair = int(rows[passage]), item_by_entry[entry_id]
                best_scores[pair] = max(score, best_scores.get(pair, 0))
            for row, item in ngram_index.pairs(terms, offsets) - best_scores.keys():
                item_postings = (
                    column[postings_by_item[item]] for column in posting_columns
                )
                best_scores[row, item] = _max_passage_score(
                    terms[offsets[row] : offsets[row + 1]], *item_postings, config
                )
            ngram_getters = {
                row: cache(
                    partial(
                        _sorted_ngram_hashes, terms[offsets[row] : offsets[row + 1]]
                    )
                )
                for row, _ in best_scores
            }
            results = [
                {"item": item, "score": score}
                | _verify_leak(ngram_getters[row], *items[item], config)
                for (row, item), score in best_scores.items()
            ]
            if results:
                doc_keys = batch["doc"].take([row for row, _ in best_scores])
                yield pa.RecordBatch.from_pylist(results).append_column("doc", doc_keys)

    schema = (
        "item bigint, score double, question_overlap double, answer_overlap double,"
        f" leaked boolean, doc {DOC_KEY_TYPE}"
    )
    texts = docs.select(
        build_doc_key().alias("doc"), F.make_valid_utf8("text").alias("text")
    )
    pairs = texts.mapInArrow(search_partition, schema).join(
        item_terms.select("item", "item_id"), "item"
    )
    try:
        return materialize(pairs.drop("item"))
    finally:
        broadcast_shard.unpersist()


class _NgramIndex:
    """Hash index from n-grams of ``width`` words to the items that contain them.

    N-grams can span segment boundaries and the boundary between question and answer.
    """

    def __init__(self, items: dict[int, tuple], width: int):
        item_ngrams = [
            np.unique(_runs(np.concatenate(parts), width)) for parts in items.values()
        ]
        ngrams = np.concatenate([np.empty(0, np.uint64), *item_ngrams])
        item_keys = np.repeat(
            np.fromiter(items, np.int64), np.fromiter(map(len, item_ngrams), np.int64)
        )
        unique_ngrams, self._counts = np.unique(ngrams, return_counts=True)
        self._runs, self._firsts = pd.Index(unique_ngrams), counts_to_offsets(
            self._counts
        )
        self._holders = item_keys[np.argsort(ngrams)]
        self._width = width

    def pairs(self, terms: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return all (row, item) pairs that share an n-gram, where row indexes ``offsets``."""
        matches = self._runs.get_indexer(_runs(terms, self._width))
        positions = np.flatnonzero(matches >= 0)
        rows = offsets.searchsorted(positions, "right") - 1
        within_text = positions + self._width <= offsets[rows + 1]
        hits = np.unique((rows << 32 | matches[positions])[within_text])
        rows, ngram_ids = hits >> 32, hits & 0xFFFFFFFF
        hit_idx, posting_idx = expand_group_indices(self._counts[ngram_ids])
        item_keys = self._holders[self._firsts[ngram_ids[hit_idx]] + posting_idx]
        return set(zip(rows[hit_idx].tolist(), item_keys.tolist()))


def _max_passage_score(
    doc_terms: np.ndarray,
    terms: np.ndarray,
    entry_ids: np.ndarray,
    weights: np.ndarray,
    config: LeakSearchConfig,
) -> float:
    """Return the highest score of any passage in ``doc_terms`` against one item's postings."""
    stride = config.segment_words
    segments = np.unique(entry_ids, return_inverse=True)[1]
    passages = (
        doc_terms[i : i + 2 * stride]
        for i in range(0, max(len(doc_terms) - stride, 1), stride)
    )
    scores = (
        np.bincount(segments, weights * np.isin(terms, passage)) for passage in passages
    )
    return float(max(map(np.max, scores)))


def _split_passages(
    term_ids: np.ndarray, offsets: np.ndarray, config: LeakSearchConfig
) -> tuple:
    """Return each passage's row, plus parallel passage and term id arrays for all indexed words."""
    chunk_counts = -(-np.diff(offsets) // config.segment_words)
    passage_counts = np.maximum(chunk_counts - 1, 1)
    rows, positions = expand_group_indices(np.diff(offsets))
    indexed = term_ids >= 0
    rows = rows[indexed]
    chunk_ids = positions[indexed] // config.segment_words
    term_ids = term_ids[indexed]
    passage_ids = counts_to_offsets(passage_counts)[rows] + chunk_ids
    in_first_half = chunk_ids < passage_counts[rows]
    in_second_half = chunk_ids > 0
    return (
        expand_group_indices(passage_counts)[0],
        np.concatenate([passage_ids[in_first_half], passage_ids[in_second_half] - 1]),
        np.concatenate([term_ids[in_first_half], term_ids[in_second_half]]),
    )


def _runs(terms: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` terms, in order of position."""
    n_ngrams = max(len(terms) - width + 1, 0)
    return reduce(
        extend_hashes, (terms[i : i + n_ngrams].view(np.uint64) for i in range(width))
    )


def _sorted_ngram_hashes(terms: np.ndarray, width: int) -> np.ndarray:
    return np.sort(_runs(terms, width))


def _verify_leak(
    get_doc_ngrams: Callable[[int], np.ndarray],
    question: np.ndarray,
    answer: np.ndarray,
    config: LeakSearchConfig,
) -> dict:
    """Compute an item's question and answer overlap with a document, and whether it has leaked."""
    item_terms = np.concatenate([question, answer])

    def match_ngrams(width: int) -> np.ndarray:
        doc_ngrams = get_doc_ngrams(width)
        ngrams = _runs(item_terms, width)
        return doc_ngrams.searchsorted(ngrams, "left") < doc_ngrams.searchsorted(
            ngrams, "right"
        )

    width = min(config.run_words, len(item_terms))
    covered = np.convolve(match_ngrams(width), np.ones(width)) > 0
    n_covered = covered.sum()
    n_question_covered = covered[: len(question)].sum()
    leaked = (
        n_covered >= config.min_overlap * len(item_terms)
        or config.min_question_words
        <= len(question)
        <= n_question_covered / config.min_question_overlap
        or (
            n_covered >= config.min_verbatim_words
            and match_ngrams(config.min_verbatim_words).any()
        )
    )
    return {
        "question_overlap": n_question_covered / max(len(question), 1),
        "answer_overlap": (n_covered - n_question_covered) / max(len(answer), 1),
        "leaked": bool(leaked),
    }
