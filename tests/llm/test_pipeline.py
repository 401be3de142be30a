"""Test that each stage removes only the data it targets and passes the rest through unchanged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    split_words,
)
from tickloom.scratch import materialize
from tickloom.sources.parquet import read_table


def test_each_stage_removes_expected_documents(spark, small_dir):
    benchmark_text = read_table(spark, small_dir, "benchmark").first().text
    clean = [
        (doc_id, generate_text(doc_id, 150), "en", f"source{doc_id % 2}")
        for doc_id in range(20)
    ]
    clean += [(None, generate_text(20, 20_000), None, None)]
    # Synthetic documents that are deliberately low-quality, duplicated or contaminated.
    bad_texts = {
        30: generate_text(30, 150).upper(),
        31: None,
        32: "",
        40: generate_text(0, 150),
        41: f"{generate_text(1, 150)}\n{generate_text(41, 100)}",
        50: f"{generate_text(2, 150)} and more",
        60: f"{generate_text(60, 300)} {benchmark_text}",
    }
    rows = [
        *clean,
        clean[3],
        *((doc_id, text, "en", "source0") for doc_id, text in bad_texts.items()),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(spark, rows), "kept", "others", "n_removed_lines", "taken"
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("bigint"))
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES

    expected_ids = Counter(row[0] for row in rows)
    expected_dtypes = docs.dtypes
    for (_, stage), removed_ids in zip(
        filter_stages, [[30, 31, 32], [40], [50, 3], [60]], strict=True
    ):
        docs = materialize(stage(spark, docs, small_dir))
        expected_ids -= Counter(removed_ids)
        assert docs.dtypes == expected_dtypes
        assert Counter(row.doc_id for row in docs.collect()) == expected_ids
    expected_texts = {row[0]: row[1] for row in clean} | {41: generate_text(41, 100)}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }

    mixed_rows = mix_stage(spark, docs, small_dir).collect()
    total_words = sum(len(split_words(text)) for text in expected_texts.values())
    assert sum(len(split_words(row.text)) for row in mixed_rows) == pytest.approx(
        total_words, rel=0.02
    )
    assert {row.epoch for row in mixed_rows if row.source == "source0"} == {0, 1, 2}


def test_every_stage_handles_empty_input(spark, small_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_corpus_df(spark, []), small_dir).collect() == []


def test_end_to_end_run_removes_duplicates_and_benchmark_items(spark, small_dir):
    texts = [
        row.text
        for row in corpus_pipeline.run(spark, small_dir).where("epoch = 0").collect()
    ]
    items = read_table(spark, small_dir, "benchmark").collect()
    assert len(set(texts)) == len(texts) > 50
    assert not any(item.text in text for item in items for text in texts)
