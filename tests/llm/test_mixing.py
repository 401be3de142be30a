"""Test that source mixing meets per-shard targets, samples whole documents and is deterministic."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm.mixing import (
    apply_mix,
    compute_capped_targets,
    plan_mix,
    apportion_sainte_lague,
    count_sampled_words,
)
from tickloom.llm.queries import assign_round_robin_weights, source_mix

WEIGHTS = {"big": 1, "small": 5, None: 2}
ROWS = [
    *(
        (doc_id, generate_text(doc_id, 20 + doc_id % 50), "en", "big")
        for doc_id in range(100)
    ),
    *((doc_id, generate_text(doc_id, 30), "en", "small") for doc_id in range(100, 105)),
    *[(200, generate_text(200, 400), "en", None)] * 2,
    (None, generate_text(201, 3_000), None, None),
    (300, None, "en", "big"),
    (301, "", "en", "empty"),
    (302, generate_text(302, 50), "en", "unweighted"),
]


def build_mix_plan(docs, seed=0):
    return plan_mix(docs, WEIGHTS, block_words=16, shard_blocks=40, seed=seed)


@pytest.fixture(scope="module")
def mix(spark):
    return build_mix_plan(
        with_conflicting_columns(create_corpus_df(spark, ROWS), "copies", "target")
    )


@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=6).filter(any), st.integers(0, 60)
)
def test_apportionment_matches_sequential_seat_allocation(votes, total_seats):
    seats = [0] * len(votes)
    for _ in range(total_seats):
        seats[
            max(range(len(votes)), key=lambda i: (votes[i] / (2 * seats[i] + 1), -i))
        ] += 1
    assert apportion_sainte_lague(np.array(votes, float), total_seats).tolist() == seats


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    targets = compute_capped_targets(
        np.array([5.0, 2.0, 1.0]), np.array([10, 40, 900]), 100
    )
    assert targets.tolist() == [10, 40, 50]


def test_sources_meet_their_targets_with_whole_documents(mix):
    rows = count_sampled_words(mix).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in ROWS)
    targets = {row.source: row.target for row in rows}
    remaining_words = sum(len(split_words(row[1])) for row in ROWS) - 450
    expected = {
        "small": 450,
        "big": remaining_words / 3,
        None: remaining_words * 2 / 3,
        "empty": 0,
        "unweighted": 0,
    }
    assert targets == pytest.approx(expected)
    assert [row.taken for row in rows if row.source == "small"] == [90] * 5
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= 16
        assert all(row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 1


def test_shards_meet_quotas_with_fixed_size_blocks(mix):
    quotas = {(row.shard, row.source): row.quota for row in mix.quotas.collect()}
    block_sizes = Counter()
    for segment in mix.pieces.collect():
        block_sizes[segment.shard, segment.source, segment.block] += segment.n_words
    assert [(block[1], size) for block, size in block_sizes.items() if size != 16] == [
        ("small", 2)
    ]
    assert Counter(block[:2] for block in block_sizes) == quotas
    full_shards = range(max(shard for shard, _ in quotas))
    assert {
        sum(quotas[shard, source] for source in WEIGHTS) for shard in full_shards
    } == {40}
    assert {quotas[shard, "big"] for shard in full_shards} <= {12, 13}


def test_mix_depends_on_seed_but_not_row_order(spark, mix):
    baseline = Counter(count_sampled_words(mix).collect())
    assert (
        Counter(
            count_sampled_words(
                build_mix_plan(create_corpus_df(spark, ROWS[::-1]).repartition(5))
            ).collect()
        )
        == baseline
    )
    assert (
        Counter(
            count_sampled_words(
                build_mix_plan(create_corpus_df(spark, ROWS), seed=1)
            ).collect()
        )
        != baseline
    )


def test_mixed_corpus_contains_exactly_the_sampled_words(spark, mix):
    mixed_rows = apply_mix(
        with_conflicting_columns(create_corpus_df(spark, ROWS), "epoch"), mix
    ).collect()
    texts = {row[0]: row[1] for row in ROWS}
    assert all(
        len(split_words(row.text)) == row.taken and row.key == "mine"
        for row in mixed_rows
    )
    assert all(texts[row.doc_id].startswith(row.text) for row in mixed_rows)
    assert sum(row.taken for row in mixed_rows) == sum(
        row.taken for row in count_sampled_words(mix).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_empty_mix(spark, rows):
    docs = create_corpus_df(spark, rows)
    empty_plan = plan_mix(docs, assign_round_robin_weights(docs))
    assert [row.taken for row in count_sampled_words(empty_plan).collect()] == [
        0
    ] * len(rows)
    assert apply_mix(docs, empty_plan).collect() == []


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_corpus_df(
        spark, [(0, "", "en", source) for source in (None, "a", "é", "B", "a", "")]
    )
    assert list(assign_round_robin_weights(docs).items()) == [
        ("", 5),
        ("B", 2),
        ("a", 1),
        ("é", 5),
        (None, 2),
    ]


def test_report_totals_match_corpus_size(spark, small_dir):
    rows = source_mix(spark, small_dir).collect()
    total_words = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in rows) == pytest.approx(total_words, rel=0.01)
