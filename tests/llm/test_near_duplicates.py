"""Test near-duplicate clustering against brute force, plus sketch estimation and merging."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpora import (
    split_lowercase_words,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm import near_duplicates, queries, setsketch
from tickloom.llm.arrays import counts_to_offsets
from tickloom.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tickloom.sources.parquet import read_table


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng = random.Random(seed)
    tokens = split_words(text)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def make_word_sequence(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


TEXTS = [
    *(
        None,
        "",
        " \n",
        None,
        "one",
        "ONE",
        "É",
        "é",
        "a b c d",
        "a  b\tc d",
        "a b c d e",
    ),
    *(make_word_sequence(0, 10), make_word_sequence(0, 12)),
    *(make_word_sequence(100, 178), make_word_sequence(100, 203)),
    *(
        make_word_sequence(1_000 + 10 * step, 1_100 + 10 * step)
        for step in (3, 0, 5, 1, 4, 2)
    ),
    *(apply_random_edits(generate_text(1, 120), seed, seed % 6) for seed in range(60)),
    *(
        f"{generate_text(2, 60)} {generate_text(100 + size, size)}"
        for size in range(4, 40)
    ),
    *(
        generate_text(3, 40_000),
        apply_random_edits(generate_text(3, 40_000), 0, 500),
        "la " * 50,
        "la " * 5,
    ),
]


def brute_force_groups(texts: dict) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = split_lowercase_words(text)
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingles[doc_id] = {tuple(tokens[i : i + 5]) for i in starts}
    labels = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(d, len(shingles[d]), labels[d], labels[d] == d) for d in sorted(texts)]


def collect_duplicate_groups(spark, texts) -> list[tuple]:
    return sorted(
        map(
            tuple,
            cluster_near_duplicates(create_docs_from_texts(spark, texts))
            .drop("doc")
            .collect(),
        )
    )


def test_clusters_match_brute_force(spark):
    assert collect_duplicate_groups(spark, TEXTS) == brute_force_groups(
        dict(enumerate(TEXTS))
    )


def test_prefix_filter_finds_all_edges_missed_by_bucket_centers(spark):
    def make_self_pairs(members, _):
        return members.selectExpr("bucket", "doc AS first", "doc AS second")

    with patch.object(near_duplicates, "_spokes", make_self_pairs):
        assert collect_duplicate_groups(spark, TEXTS) == brute_force_groups(
            dict(enumerate(TEXTS))
        )


def test_report_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    report = queries.near_duplicate_groups(spark, small_dir)
    assert sorted(map(tuple, report.collect())) == brute_force_groups(texts)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    a, b, c = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (7, a),
        (7, a),
        (9, a),
        (None, a),
        (None, b),
        (None, b),
        (9, c),
        (1, None),
        (2, ""),
    ]
    docs = with_conflicting_columns(create_corpus_df(spark, rows), "kept")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(7, a), (None, b), (9, c), (1, None), (2, "")]
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_documents_without_words_are_not_clustered_together(spark, texts):
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(
        dict(enumerate(texts))
    )


def build_sketches(sets: np.ndarray) -> np.ndarray:
    return setsketch.sketch(sets.ravel(), counts_to_offsets(np.full(*sets.shape)), 128)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(0).integers(2**64, size=(20, 300), dtype=np.uint64)
    merged = setsketch.merge(
        build_sketches(elements[:, :1]), build_sketches(elements[:, 1:])
    )
    assert (merged == build_sketches(elements)).all()


def test_joint_estimate_is_unbiased_with_lower_variance_than_register_matching():
    elements = np.random.default_rng(0).integers(
        2**64, size=(500, 200), dtype=np.uint64
    )
    first = build_sketches(elements[:, :110])
    second = build_sketches(elements[:, 10:])
    sizes = np.full(500, 110), np.full(500, 190)
    estimates = setsketch.JointEstimator(first, second, *sizes).estimate()
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < (first == second).mean(axis=1).std()
