"""Queries that run each corpus operator on a full table, with signature ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id,
text) and ``pages`` (page_id, url, html). Each query returns one report row per document or page.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    decontamination,
    line_alignment,
    mixing,
    near_duplicates,
    quality,
    repeats,
    secret_scan,
    suffix_tree_lm,
    warc,
)
from tickloom.scratch import new_scratch_path
from tickloom.sources.parquet import read_table

SOURCE_WEIGHTS = (5, 2, 1)


def assign_round_robin_weights(docs: DataFrame) -> mixing.Weights:
    """Assign ``SOURCE_WEIGHTS`` round-robin to sources sorted by code point, nulls last."""
    source_rows = mixing.collect_sources(
        docs.select(F.col("source").cast("string")).distinct()
    )
    sources = sorted(
        (source for (source,) in source_rows), key=lambda name: (name is None, name)
    )
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their coverage."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_leaks(
        docs, read_table(spark, data_dir, "benchmark")
    ).drop("text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line blocks that appear in earlier documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_alignment.remove_common_blocks(docs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a weighted mix the size of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.count_sampled_words(
        mixing.plan_mix(docs, assign_round_robin_weights(docs))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts by kind, a digest of pattern matches, and all spans."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        labels = F.transform(
            spans, lambda s: F.format_string("%s:%d:%d", *(s[f] for f in fields))
        )
        return F.array_join(labels, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    model = secret_scan.train_randomness_model(secret_scan.samples_from_corpus(docs))
    *pattern_kinds, model_kind = secret_scan.SECRET_KINDS
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(model_kind)).cast("bigint").alias("n_random"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = suffix_tree_lm.train_suffix_tree(docs.where(~held_out))
    return suffix_tree_lm.score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_pages(spark, archive_dir).drop("payload")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.cluster_near_duplicates(docs).drop("doc")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repeated byte count and a digest of the remaining bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, language reference distances and pass/fail flag."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality.evaluate_quality(docs, quality.build_language_references(docs)).drop(
        "lang", "text"
    )
