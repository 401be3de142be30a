"""Exact substring deduplication with a partitioned enhanced suffix array.

A single suffix array would be many times larger than the corpus, so it is built in buckets:

1. Split texts into overlapping fragments at content-defined anchors. Identical windows have the
   same anchor, so a fragment with a unique anchor contains no repeat and is never shuffled.
2. Count identical fragments instead of collecting them, to avoid skew from large duplicate groups.
   If an anchor has too many distinct fragments, split them again using longer anchors.
3. Sort each bucket's suffixes and run a stack-based scan of their longest common prefixes to find
   the left-diverse intervals: the maximal repeats and all their occurrences.

Hashes are only used to partition fragments; repeats are identified by comparing bytes.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import suffix_array
from tickloom.llm.arrays import Batches, slice_batches, get_text_buffers
from tickloom.llm.columns import let, null_to_empty, pack_columns, total, unpack_columns
from tickloom.scratch import Store, materialize, workspace

_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_variants: int = 1_000
) -> DataFrame:
    """Remove all substrings of at least ``min_bytes`` that occur more than once in the corpus.

    Texts are compared as UTF-8 bytes. Matches may overlap or occur within a single document, but
    never cross document boundaries. Every occurrence is removed, including the first. Adds
    ``n_bytes``, ``n_removed``, the merged ``removed_spans`` (zero-based, end-exclusive) and
    ``kept_bytes``. ``text`` is replaced with the remaining bytes, with U+FFFD where a character was
    split. ``max_variants`` limits bucket size and does not affect the result.

    Null, empty and short texts are unchanged, and long texts are searched in full. IDs are ignored,
    so duplicate rows match each other and are emptied. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as store:
        fragments = _find_candidate_fragments(docs, min_bytes, max_variants, store)
        matches = _find_bucket_repeats(fragments, min_bytes)
        longest_matches = matches.groupBy("fragment", "start").agg(
            F.max("end").alias("end")
        )
        fragment_spans = store(_merge_overlaps(longest_matches, "fragment"))
        text_spans = _merge_overlaps(
            _map_to_text_offsets(fragment_spans, fragments), "text_id"
        )
        spans = materialize(
            text_spans.groupBy("text_id").agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
            )
        )
    df = pack_columns(docs, text_id=_text_id()).join(
        spans.hint("shuffle_hash"), "text_id", "left"
    )
    removed_spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    content = null_to_empty("row.text").cast("binary")
    df = df.withColumn(
        "kept", let(content, lambda content: _remove_spans(content, removed_spans))
    )
    return unpack_columns(
        df,
        text=F.when(F.isnotnull("row.text"), F.make_valid_utf8("kept")),
        n_bytes=F.length(content).cast("bigint"),
        n_removed=total(
            F.transform(removed_spans, lambda span: span["end"] - span["start"])
        ),
        removed_spans=removed_spans,
        kept_bytes=F.col("kept").cast("binary"),
    )


def find_repeat_groups(
    docs: DataFrame, min_bytes: int = 200, max_variants: int = 1_000
) -> DataFrame:
    """Return ``doc_id``, ``group_id``, ``start`` and ``length`` per maximal repeat occurrence.

    Contiguous per-bucket repeats with the same occurrences are merged, then extended until their
    context differs on both sides. The groups cover exactly the bytes that :func:`remove_repeats`
    removes. In periodic regions, where the number of repeats is quadratic in the region's length,
    only some occurrences are listed.
    """
    texts = docs.select("doc_id", _text_id().alias("text_id"), "text")
    with workspace(docs.sparkSession) as store:
        fragments = _find_candidate_fragments(docs, min_bytes, max_variants, store)
        segments = store(
            _map_to_text_offsets(
                store(_find_bucket_repeats(fragments, min_bytes)), fragments
            )
        )
        # Segments of the same repeat share a layout: the relative offsets of their occurrences.
        origin = F.min(F.struct("text_id", "start"))["start"].alias("origin")
        aligned = segments.join(store(segments.groupBy("repeat").agg(origin)), "repeat")
        aligned = aligned.withColumn("shift", F.col("start") - F.col("origin"))
        layout_hash = F.bit_xor(F.xxhash64("text_id", "shift")).alias("layout")
        aligned = aligned.join(
            store(aligned.groupBy("repeat").agg(layout_hash)), "repeat"
        )
        merged = store(_merge_overlaps(aligned, "text_id", "layout", "shift"))
        matched_texts = store(
            texts.drop("doc_id").join(merged, "text_id", "left_semi").distinct()
        )
        groups = materialize(
            _extend_repeat_groups(merged, matched_texts, min_bytes, store).distinct()
        )
    length = (F.col("end") - F.col("start")).alias("length")
    return texts.join(groups, "text_id").select("doc_id", _group_id(), "start", length)


def _group_id() -> Column:
    return F.xxhash64("layout", F.col("start") - F.col("shift")).alias("group_id")


def _extend_repeat_groups(
    occurrences: DataFrame, texts: DataFrame, context_bytes: int, store: Store
) -> DataFrame:
    """Extend each group while all its occurrences match, growing the context on each iteration.

    The common prefix of all contexts equals that of their lexicographic minimum and maximum, so
    groups never need to be collected. Contexts are hex-encoded so they can be reversed safely.
    """

    def extract_contexts(content: Column) -> Column:
        def add_context(span: Column) -> Column:
            left_length = F.least(span["start"], F.lit(context_bytes))
            left = F.reverse(
                F.hex(
                    F.substring(content, span["start"] - left_length + 1, left_length)
                )
            )
            right = F.hex(F.substring(content, span["end"] + 1, context_bytes))
            return span.withField("left", left).withField("right", right)

        return F.transform("places", add_context)

    def common_prefix_length(side: str) -> Column:
        min_digits, max_digits = (
            F.regexp_extract_all(agg_fn(side), F.lit("."), 0)
            for agg_fn in (F.min, F.max)
        )
        digit_matches = F.array_append(
            F.zip_with(min_digits, max_digits, lambda a, b: a.eqNullSafe(b)), False
        )
        return (
            F.shiftright(F.array_position(digit_matches, False) - 1, 1)
            .cast("int")
            .alias(side)
        )

    columns = occurrences.columns
    finished = occurrences.limit(0)
    while not occurrences.isEmpty():
        extension_lengths = store(
            occurrences.groupBy("text_id")
            .agg(F.collect_list(F.struct(_group_id(), "start", "end")).alias("places"))
            .join(texts, "text_id")
            .select(F.inline(let(F.col("text").cast("binary"), extract_contexts)))
            .groupBy("group_id")
            .agg(common_prefix_length("left"), common_prefix_length("right"))
        )
        new_bounds = {
            "start": F.col("start") - F.col("left"),
            "end": F.col("end") + F.col("right"),
        }
        grouped = occurrences.select("*", _group_id())
        extended = store(
            grouped.join(extension_lengths, "group_id").withColumns(new_bounds)
        )
        needs_more_context = F.greatest("left", "right") == context_bytes
        finished = finished.union(extended.where(~needs_more_context)[columns])
        occurrences, context_bytes = (
            extended.where(needs_more_context)[columns],
            8 * context_bytes,
        )
    return finished


def _digest(content: Column | str) -> Column:
    return F.substring(F.unhex(F.sha2(content, 256)), 1, 16)


def _text_id() -> Column:
    return _digest(null_to_empty("text"))


def _find_candidate_fragments(
    docs: DataFrame, min_bytes: int, max_variants: int, store: Store
) -> DataFrame:
    """Find fragments of distinct texts that may contain a repeat, splitting skewed anchor buckets.

    Each row contains a fragment's ``text_id``, ``start``, ``anchor``, ``content``, content digest
    (``fragment``) and ``is_copied``, which is true if its entire source text is duplicated.
    """
    if min_bytes < 1 or max_variants < 1:
        raise ValueError("min_bytes and max_variants must be positive")
    texts = docs.select(
        _text_id().alias("text_id"), F.col("text").cast("binary").alias("content")
    )
    texts = texts.where(F.length("content") >= min_bytes)
    initial_width, *fallback_widths = (
        -(-min_bytes * numerator // 25) for numerator in (8, 21, 25)
    )

    with workspace(docs.sparkSession) as temp_store:
        runs = temp_store(_anchored_runs(texts, min_bytes, initial_width))
        repeated_anchors = temp_store(
            runs.groupBy("anchor")
            .agg(((F.count("*") > 1) | F.bool_or("recurs")).alias("wanted"))
            .where("wanted")
        )
        candidate_runs = store(
            runs.join(repeated_anchors.hint("shuffle_hash"), "anchor", "left_semi")
            .groupBy("text_id")
            .agg(F.collect_set(F.struct("start", "length", "anchor")).alias("runs"))
        )
    distinct_texts = (
        texts.join(candidate_runs.hint("shuffle_hash"), "text_id", "left_semi")
        .groupBy("content")
        .agg((F.count("*") > 1).alias("is_copied"))
        .withColumns({"text_id": _digest("content"), "start": F.lit(0)})
    )
    fragments = store(
        _split_into_fragments(distinct_texts.join(candidate_runs, "text_id"))
    )

    finished = fragments.limit(0)
    for anchor_width in fallback_widths:
        variant_counts = fragments.groupBy("anchor").agg(
            F.count_distinct("fragment").alias("variants")
        )
        skewed_anchors = store(variant_counts.where(F.col("variants") > max_variants))
        if skewed_anchors.isEmpty():
            break
        finished = finished.unionByName(
            fragments.join(skewed_anchors, "anchor", "left_anti")
        )
        skewed_fragments = fragments.join(skewed_anchors, "anchor", "left_semi")
        fragments = store(
            _split_into_fragments(
                skewed_fragments.withColumn(
                    "runs", _make_run_finder(min_bytes, anchor_width)("content")
                )
            )
        )
    return finished.unionByName(fragments)


def _anchored_runs(texts: DataFrame, window_size: int, anchor_width: int) -> DataFrame:
    """Return one metadata row per run of consecutive windows that share an anchor."""

    def find_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "content"):
            runs = suffix_array.find_anchored_runs(
                *get_text_buffers(batch["content"]), window_size, anchor_width
            )
            yield pa.record_batch(
                {"text_id": batch["text_id"].take(runs.pop("row"))} | runs
            )

    schema = "text_id binary, start int, length int, anchor bigint, recurs boolean"
    return texts.mapInArrow(find_runs, schema)


def _make_run_finder(window_size: int, anchor_width: int):
    """Create an Arrow UDF that returns the anchored runs in a fragment."""

    @F.arrow_udf("array<struct<start: int, length: int, anchor: bigint>>")
    def find_runs(contents: pa.Array) -> pa.Array:
        runs = suffix_array.find_anchored_runs(
            *get_text_buffers(contents), window_size, anchor_width
        )
        fields = ["start", "length", "anchor"]
        values = pa.StructArray.from_arrays([runs[field] for field in fields], fields)
        return pa.ListArray.from_arrays(
            runs["row"].searchsorted(range(len(contents) + 1)), values
        )

    return find_runs


def _split_into_fragments(segments: DataFrame) -> DataFrame:
    """Split each segment's ``content`` into one fragment per entry in ``runs``."""

    def extract_fragments(content: Column) -> Column:
        return F.transform(
            F.sort_array("runs"),
            lambda run: F.struct(
                (F.col("start") + run["start"]).alias("start"),
                run["anchor"].alias("anchor"),
                F.substring(content, run["start"] + 1, run["length"]).alias("content"),
            ),
        )

    fragments = segments.select(
        "text_id", "is_copied", F.inline(let(F.col("content"), extract_fragments))
    )
    return fragments.withColumn("fragment", _digest("content"))


def _find_bucket_repeats(fragments: DataFrame, min_bytes: int) -> DataFrame:
    """Find all occurrences (``fragment``, ``start``, ``end``) of each bucket's maximal repeats."""

    def scan_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            is_duplicate = batch["is_copied"].to_numpy(zero_copy_only=False)
            data, offsets = get_text_buffers(batch["content"])
            matches = suffix_array.find_maximal_repeats(
                data, offsets, is_duplicate, min_bytes
            )
            yield pa.record_batch(
                {"fragment": batch["fragment"].take(matches.pop("row"))} | matches
            )

    return (
        fragments.groupBy("anchor", "content")
        .agg(((F.count("*") > 1) | F.bool_or("is_copied")).alias("is_copied"))
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .withColumn("fragment", _digest("content"))
        .mapInArrow(
            scan_buckets, "fragment binary, offset int, length int, repeat bigint"
        )
        .selectExpr("fragment", "repeat", "offset AS start", "offset + length AS end")
    )


def _align_batches_to_buckets(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``anchor`` so that no bucket is split across batches."""
    pending = []
    for batch in slice_batches(batches, "content"):
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = pc.index(batch["anchor"], batch["anchor"][-1]).as_py()
        yield batch.slice(0, last_bucket_start)
        pending = [batch.slice(last_bucket_start)]
    yield from pending


def _map_to_text_offsets(spans: DataFrame, fragments: DataFrame) -> DataFrame:
    """Map fragment-relative ``start`` and ``end`` to offsets in every text with that fragment."""
    occurrences = fragments.selectExpr("fragment", "text_id", "start AS base").join(
        spans, "fragment"
    )
    return occurrences.withColumns(
        {name: F.col("base") + F.col(name) for name in ("start", "end")}
    )


def _merge_overlaps(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge overlapping or adjacent spans grouped by ``keys``, which identify a text or fragment."""
    span_window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("run", F.count_if("opens").over(span_window))
        .groupBy(*keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside ``spans`` as a string, which may contain invalid UTF-8."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.length(content)))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.substring(content, a + 1, b - a).cast("string")
    )
    return F.array_join(gaps, "")
