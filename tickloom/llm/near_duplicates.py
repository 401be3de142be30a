"""Near-duplicate detection using SetSketch LSH banding and exact Jaccard verification.

Documents with identical shingle sets are represented by the one with the smallest key.
Representatives that match on a band of registers share an LSH bucket. Candidate pairs are generated
in two passes to avoid an all-pairs comparison within each bucket:

1. Compare each member with the bucket's most central member. This connects typical duplicate
   clusters of any size with one comparison per member.
2. If the remaining members still span multiple components, use an exact prefix filter to find all
   edges between those components. Documents that only share boilerplate produce no pairs here.

Candidates are pruned using a joint estimate from their sketches before their full shingle sets are
joined and compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm import setsketch
from tickloom.llm.arrays import (
    Batches,
    to_binary_array,
    mix64,
    slice_batches,
    get_text_buffers,
)
from tickloom.llm.columns import (
    DOC_KEY_TYPE,
    build_doc_key,
    select_keyed_texts,
    deduplicate_by_key,
    pack_columns,
    unpack_columns,
)
from tickloom.operators.graph import connected_components
from tickloom.scratch import Store, materialize, workspace

# Prune a pair without exact verification only if the threshold similarity is e^14 times less likely
# than the sketch estimate. The false negative rate is about 1 in 10 million.
_PRUNING_LOG_ODDS = 14.0


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, LSH and similarity threshold settings for near-duplicate detection.

    Documents match if the Jaccard similarity of their shingle sets is at least ``min_percent``.
    With the default bands, LSH misses a pair exactly at the threshold 5 times in a million.
    """

    min_percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    band_registers: int = 4


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a connected component of the near-duplicate graph.

    Returns one row per input row with ``doc`` (the row key), ``doc_id``, ``n_shingles``,
    ``component_id`` (the ID of the cluster's representative, the document with the smallest key)
    and ``kept`` (whether this row is the representative). Words are compared after ASCII
    lowercasing, and shingles are compared by 64-bit hash.

    Null texts and texts without words have empty shingle sets and match nothing. Long texts are not
    truncated. Duplicate rows get the same result, and a row with a null ID never represents a
    cluster that contains a non-null ID. Empty input returns an empty result.
    """
    with workspace(docs.sparkSession) as store:
        sketches = store(_sketch_documents(docs, config))
        distinct_sketches = store(
            sketches.where(F.col("size") > 0)
            .groupBy("fingerprint", "size", "registers")
            .agg(F.min("doc").alias("doc"))
        )
        members = _get_lsh_bucket_members(distinct_sketches, config, store)
        shingles = store(
            _build_shingle_sets(docs, members.select("doc").distinct(), config)
        )

        def prune_and_verify(pairs: DataFrame) -> DataFrame:
            return _verify_candidate_pairs(
                _prune_candidate_pairs(pairs, distinct_sketches, config),
                shingles,
                config,
            )

        hub_pairs = _spokes(members, store)
        edges = prune_and_verify(hub_pairs.select("first", "second").distinct())
        components = _assign_components(shingles.select("doc"), edges)
        unresolved_docs = store(_find_unresolved_docs(hub_pairs, components, store))
        if not unresolved_docs.isEmpty():
            cross_component_pairs = _find_cross_component_pairs(
                shingles, unresolved_docs, config, store
            )
            new_edges = store(prune_and_verify(cross_component_pairs))
            if not new_edges.isEmpty():
                components = _assign_components(
                    components.select("doc"), new_edges.union(components)
                )

        representatives = store(
            distinct_sketches.join(components, "doc", "left").select(
                "fingerprint", F.coalesce("component", "doc").alias("leader")
            )
        )
        representative = F.coalesce("leader", "doc")
        has_representative_id = representative["id"] == F.col("doc.id")
        return materialize(
            sketches.join(representatives, "fingerprint", "left").select(
                "doc",
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.when(has_representative_id, F.col("doc_id"))
                .otherwise(representative["id"])
                .alias("component_id"),
                (representative == F.col("doc")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one unchanged representative row per cluster from :func:`cluster_near_duplicates`."""
    representatives = cluster_near_duplicates(docs, config).where("kept")
    return unpack_columns(
        deduplicate_by_key(pack_columns(docs, doc=build_doc_key()), "doc").join(
            representatives, "doc", "left_semi"
        )
    )


def _sketch_documents(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle set ``size``, sketch ``registers`` and 128-bit ``fingerprint``."""
    shingle_words = config.shingle_words
    num_registers = config.bands * config.band_registers

    def sketch_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = setsketch.shingle_sets(batch["text"], shingle_words)
            prefix_sums = np.zeros((2, len(shingles) + 1), np.uint64)
            np.cumsum([shingles, mix64(shingles)], axis=1, out=prefix_sums[:, 1:])
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "doc_id": batch["doc_id"],
                    "size": np.diff(offsets),
                    "fingerprint": to_binary_array(np.diff(prefix_sums[:, offsets]).T),
                    "registers": to_binary_array(
                        setsketch.sketch(shingles, offsets, num_registers)
                    ),
                }
            )

    schema = f"doc {DOC_KEY_TYPE}, doc_id bigint, size bigint, fingerprint binary, registers binary"
    texts = docs.select(
        build_doc_key().alias("doc"), F.col("doc_id").cast("bigint"), "text"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _get_lsh_bucket_members(
    sketches: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return members of non-singleton LSH buckets. ``centrality`` sums a member's bucket sizes."""
    bytes_per_band = config.band_registers * setsketch.REGISTER_DTYPE.itemsize
    bands = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    )
    band_bytes = F.substring(
        "registers", F.col("band") * bytes_per_band + 1, bytes_per_band
    )
    doc_buckets = bands.select("doc", F.xxhash64("band", band_bytes).alias("bucket"))
    shared_buckets = store(
        doc_buckets.groupBy("bucket").count().where(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("doc")).alias("centrality")
    return store(
        doc_buckets.join(shared_buckets, "bucket").select("bucket", "doc", centrality)
    )


def _spokes(members: DataFrame, store: Store) -> DataFrame:
    """Pair each bucket's most central member (the hub, ``second``) with the others (``first``)."""
    hub = F.max(F.struct("centrality", "doc"))["doc"].alias("second")
    pairs = members.join(store(members.groupBy("bucket").agg(hub)), "bucket")
    pairs = pairs.select("bucket", F.col("doc").alias("first"), "second")
    return store(pairs.where(F.col("first") != F.col("second")))


def _build_shingle_sets(
    docs: DataFrame, candidate_keys: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build ``shingles`` for candidates only, as all shingle sets would exceed the corpus size."""
    shingle_words = config.shingle_words

    def shingle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingles, offsets = setsketch.shingle_sets(batch["text"], shingle_words)
            shingle_lists = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
            yield pa.record_batch({"doc": batch["doc"], "shingles": shingle_lists})

    texts = (
        select_keyed_texts(docs)
        .join(candidate_keys.hint("shuffle_hash"), "doc", "left_semi")
        .distinct()
    )
    return texts.mapInArrow(
        shingle_batches, f"doc {DOC_KEY_TYPE}, shingles array<bigint>"
    )


def _join_pair_attributes(
    pairs: DataFrame, attributes: DataFrame, *columns: str
) -> DataFrame:
    """Join the given ``columns`` from ``attributes`` onto both documents in each pair."""
    for side in ("first", "second"):
        renamed = attributes.select("doc", *columns).toDF(
            side, *(f"{side}_{name}" for name in columns)
        )
        pairs = pairs.join(renamed, side)
    return pairs


def _prune_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop candidate pairs whose joint sketch likelihood rules out a match."""
    threshold = config.min_percent / 100

    def prune_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "first_registers"):
            sides = ("first", "second")
            registers = (
                get_text_buffers(batch[f"{side}_registers"])[0] for side in sides
            )
            estimator = setsketch.JointEstimator(
                *(
                    data.view(setsketch.REGISTER_DTYPE).reshape(len(batch), -1)
                    for data in registers
                ),
                *(batch[f"{side}_size"].to_numpy() for side in sides),
            )
            estimate = estimator.estimate()
            log_odds = estimator.log_likelihood(estimate) - estimator.log_likelihood(
                threshold
            )
            is_candidate = (estimate >= threshold) | (log_odds < _PRUNING_LOG_ODDS)
            yield batch.select(sides).filter(is_candidate)

    schema = f"first {DOC_KEY_TYPE}, second {DOC_KEY_TYPE}"
    return _join_pair_attributes(pairs, sketches, "size", "registers").mapInArrow(
        prune_batches, schema
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, config: SimilarityConfig
) -> Column:
    """Check the Jaccard threshold given two sets' intersection size and the sum of their sizes."""
    return 100 * overlap.cast("bigint") >= config.min_percent * (
        size_sum - overlap
    ).cast("bigint")


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    overlap = F.size(F.array_intersect("first_shingles", "second_shingles"))
    size_sum = F.size("first_shingles") + F.size("second_shingles")
    pair_overlaps = _join_pair_attributes(pairs, shingles, "shingles").withColumn(
        "n", F.explode(F.array(overlap))
    )
    return pair_overlaps.where(
        _meets_jaccard_threshold(F.col("n"), size_sum, config)
    ).select("first", "second")


def _assign_components(docs: DataFrame, edges: DataFrame) -> DataFrame:
    components = connected_components(docs.toDF("Node"), edges.toDF("NodeA", "NodeB"))
    return components.toDF("doc", "component")


def _find_unresolved_docs(
    hub_pairs: DataFrame, components: DataFrame, store: Store
) -> DataFrame:
    """Return the non-hub members of buckets where those members span multiple components."""
    members = hub_pairs.select("bucket", F.col("first").alias("doc"))
    is_mixed = (F.min("component") != F.max("component")).alias("is_mixed")
    mixed_buckets = store(
        members.join(components, "doc")
        .groupBy("bucket")
        .agg(is_mixed)
        .where("is_mixed")
    )
    return components.join(
        members.join(mixed_buckets, "bucket", "left_semi"), "doc", "left_semi"
    )


def _find_cross_component_pairs(
    shingles: DataFrame, components: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Find all cross-component candidate pairs using positional prefix filtering.

    Shingles are ordered by ascending document frequency. The overlap of two sets is bounded by the
    number of shingles remaining in either (``left``), starting at their first shared shingle. Only
    a set's rarest shingles therefore need to be used as join keys.
    """
    tokens = shingles.join(components, "doc", "left_semi").select(
        "doc", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shared_shingles = store(tokens.groupBy("shingle").count().where(F.col("count") > 1))
    frequency_desc_window = Window.partitionBy("doc").orderBy(
        F.desc("count"), F.desc("shingle")
    )
    remaining, size = F.col("left"), F.col("size")
    prefixes = store(
        tokens.join(shared_shingles, "shingle")
        .withColumn("left", F.row_number().over(frequency_desc_window))
        .where(_meets_jaccard_threshold(remaining, size + remaining, config))
        .join(components, "doc")
    )
    cross_component_shingles = store(
        prefixes.groupBy("shingle", "component")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            F.count("*").alias("components"),
            F.min("smallest").alias("smallest"),
            F.max(F.struct("holders", "component"))["component"].alias("largest"),
        )
        .where(F.col("components") > 1)
    )
    postings = store(
        prefixes.join(cross_component_shingles, "shingle")
        .where(_meets_jaccard_threshold(remaining, size + F.col("smallest"), config))
        .select("shingle", "doc", "component", "size", "left", "largest")
    )
    # A cross-component pair has at least one document outside the shingle's largest component.
    probe_postings = postings.where(F.col("component") != F.col("largest")).alias("a")
    max_overlap = F.least("a.left", "b.left")
    return (
        probe_postings.join(postings.alias("b"), "shingle")
        .where(F.col("a.component") != F.col("b.component"))
        .where(
            _meets_jaccard_threshold(
                max_overlap, F.col("a.size") + F.col("b.size"), config
            )
        )
        .select(F.least("a.doc", "b.doc"), F.greatest("a.doc", "b.doc"))
        .toDF("first", "second")
        .distinct()
    )
