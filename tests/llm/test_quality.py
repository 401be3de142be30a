"""Test quality metrics against a Python reference and distance-based low-quality text detection."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm.quality import (
    drop_low_quality,
    evaluate_quality,
    build_language_references,
)
from tickloom.llm.queries import quality_verdicts
from tickloom.sources.parquet import read_table

CLEAN_TEXTS = [generate_text(seed, 150) for seed in range(30)]
# Synthetic, deliberately corrupted text.
LOW_QUALITY_TEXTS = [
    generate_text(100, 120).upper(),
    generate_text(101, 120).replace(" ", "$$$ "),
    " ".join(word for word in split_words(generate_text(102, 200)) if len(word) > 4),
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n",
    "a\u00a0b\x0bc 😀é #*$%&|<>",
    "same line\nsame line\n \n \nsame line\r\nother",
    "go " * 8,
    "go " * 9,
    f"{generate_text(1, 9)} {generate_text(2, 40)} {generate_text(1, 9)}",
    f"{generate_text(3, 30_000)} {generate_text(3, 20)}",
]


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens),
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        create_docs_from_texts(
            spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS[:3]
        )
    )


@pytest.fixture(scope="module")
def verdicts(spark, references):
    verdicts_df = evaluate_quality(
        create_docs_from_texts(
            spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS
        ),
        references,
    )
    return {row.text: row for row in verdicts_df.collect()}


def test_metrics_match_reference_implementation(verdicts):
    assert len(verdicts) == len(CLEAN_TEXTS + LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS)
    for text, row in verdicts.items():
        assert row[4:10] == compute_expected_metrics(text)
        assert not (row.base_failed and row.kept)


def test_distance_checks_reject_low_quality_text_that_passes_base_rules(verdicts):
    assert all(verdicts[text].kept for text in CLEAN_TEXTS)
    assert not any(
        verdicts[text].kept or verdicts[text].base_failed for text in LOW_QUALITY_TEXTS
    )


def test_word_distance_is_bias_corrected_jensen_shannon(references, verdicts):
    corpus_counts = Counter(
        word for text in CLEAN_TEXTS + LOW_QUALITY_TEXTS for word in split_words(text)
    )
    common_words = sorted(corpus_counts, key=lambda word: (-corpus_counts[word], word))[
        :16
    ]
    assert references.first().common_words == common_words

    def to_distribution(counts):
        common_probs = [counts[word] / counts.total() for word in common_words]
        return [*common_probs, 1 - sum(common_probs)]

    def entropy(distribution):
        return -sum(prob * math.log2(prob) for prob in distribution if prob)

    doc_counts = Counter(split_words(LOW_QUALITY_TEXTS[2]))
    p = to_distribution(doc_counts)
    q = to_distribution(corpus_counts)
    divergence = (
        entropy([(a + b) / 2 for a, b in zip(p, q)]) - (entropy(p) + entropy(q)) / 2
    )
    expected = math.sqrt(divergence - 16 / (8 * doc_counts.total() * math.log(2)))
    assert verdicts[LOW_QUALITY_TEXTS[2]].word_distance == pytest.approx(expected)


def test_distances_are_null_for_short_texts_and_unknown_languages(spark, references):
    rows = [
        (0, " ".join("ABCDEFGHIJKLMNOPQRST"), "en"),
        (1, LOW_QUALITY_TEXTS[0], "xx"),
        (2, LOW_QUALITY_TEXTS[0], None),
    ]
    for row in evaluate_quality(create_corpus_df(spark, rows), references).collect():
        assert (row.kept, row.class_distance, row.word_distance) == (True, None, None)


def test_filter_leaves_retained_rows_unchanged(spark):
    rows = [
        (None, text, None, None)
        for text in CLEAN_TEXTS + CLEAN_TEXTS[:1] + LOW_QUALITY_TEXTS + [None]
    ]
    docs_df = with_conflicting_columns(
        create_corpus_df(spark, rows), "kept", "reference", "original"
    )
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert Counter((row.text, row.kept) for row in filtered_df.collect()) == Counter(
        (text, "mine") for text in CLEAN_TEXTS + CLEAN_TEXTS[:1]
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_corpus_df(spark, [])).collect() == []


def test_verdicts_match_held_out_labels(spark, medium_dir, capsys):
    verdicts_df = quality_verdicts(spark, medium_dir)
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
    labelled_df = verdicts_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    by_quality = labelled_df.where(~F.col("base_failed")).groupBy("quality")
    retention = collect_by_id(
        by_quality.agg(F.avg(F.col("kept").cast("int")).alias("rate")), "quality"
    )
    assert retention[1].rate > 0.99 and retention[0].rate < 0.1
