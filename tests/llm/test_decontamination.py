"""Test retrieval against brute-force scoring, and leak detection across positions and formats."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
    split_words,
)
from tickloom.llm.block_max_wand import InvertedIndex
from tickloom.llm.decontamination import (
    LeakSearchConfig,
    drop_leaks,
    find_leaks,
    flag_leaks,
)
from tickloom.llm.queries import benchmark_leaks
from tickloom.sources.parquet import read_tables

ITEM_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
QUESTION_SCHEMA = pa.schema(
    [("item_id", pa.int64()), ("question", pa.string()), ("answer", pa.string())]
)
BENCHMARK_TEXTS = [f"Été {generate_text(seed, 15 + seed)}" for seed in range(40)] + [
    generate_text(40, 500)
]


@pytest.mark.parametrize("block", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_retrieval_matches_brute_force_scoring(block, threshold):
    rng = np.random.default_rng(block)
    term_probs = 1 / np.arange(1, 201) ** 0.7
    weights = rng.random((150, 200)) ** 3 * (rng.random((150, 200)) < term_probs) / 3
    query_matrix = rng.random((80, 200)) < term_probs
    entries, terms = np.nonzero(weights)
    index = InvertedIndex(terms, entries, weights[entries, terms], block)
    queries, query_terms = np.nonzero(query_matrix)
    term_ids = index.term_ids(query_terms)

    hits = index.retrieve(queries[term_ids >= 0], term_ids[term_ids >= 0], threshold)

    scores = query_matrix @ weights.T
    expected = {pair: scores[pair] for pair in zip(*np.nonzero(scores >= threshold))}
    assert len(hits) == len(expected) > 0
    assert {(query, entry): score for query, entry, score in hits} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("shard_words", [1_000_000, 1_200])
def test_flags_embedded_items_but_not_reordered_words(spark, shard_words):
    contaminated = {
        **{
            f"{generate_text(-offset, offset)} {BENCHMARK_TEXTS[39]} {generate_text(99, 70)}": [
                39
            ]
            for offset in range(50, 200, 13)
        },
        f"“{BENCHMARK_TEXTS[1].upper().replace(' ', ', ')}”": [1],
        f"{generate_text(100, 50_000)} {BENCHMARK_TEXTS[2]}\n{BENCHMARK_TEXTS[3]}": [
            2,
            3,
        ],
        BENCHMARK_TEXTS[30].replace(split_words(BENCHMARK_TEXTS[30])[20], "changed"): [
            30
        ],
        " ".join(split_words(BENCHMARK_TEXTS[40])[100:450]): [40],
        " ".join(split_words(BENCHMARK_TEXTS[40])[:40]): [40],
    }
    clean = [
        None,
        "",
        "?!",
        generate_text(101, 900),
        " ".join(sorted(split_words(BENCHMARK_TEXTS[9]))),
        BENCHMARK_TEXTS[9][:40],
    ]
    items = create_corpus_df(
        spark,
        [*enumerate(BENCHMARK_TEXTS), (50, None), (51, "..."), (1, BENCHMARK_TEXTS[1])],
        ITEM_SCHEMA,
    )
    docs = create_docs_from_texts(spark, [*contaminated, *clean])
    flagged = flag_leaks(
        docs, items, LeakSearchConfig(shard_words=shard_words)
    ).collect()
    assert {row.text: row.item_ids for row in flagged} == contaminated | dict.fromkeys(
        clean, []
    )
    assert all(row.contaminated == bool(row.item_ids) for row in flagged)


def test_flags_all_13_word_excerpts_and_no_12_word_excerpts(spark):
    item_words = split_words(BENCHMARK_TEXTS[40])
    long_excerpts, short_excerpts = (
        [" ".join(item_words[i : i + size]) for i in range(len(item_words) - size + 1)]
        for size in (13, 12)
    )
    contaminated = [
        f"{'filler ' * (i % 200)}{excerpt} filler"
        for i, excerpt in enumerate(long_excerpts)
    ]
    clean = [*short_excerpts, " ".join(item_words[:7]), " ".join(item_words[7:14])]
    items = create_corpus_df(
        spark, [*enumerate(BENCHMARK_TEXTS), (41, BENCHMARK_TEXTS[40])], ITEM_SCHEMA
    )
    flagged = collect_by_id(
        flag_leaks(create_docs_from_texts(spark, [*contaminated, *clean]), items)
    )
    expected = [[40, 41]] * len(contaminated) + [[]] * len(clean)
    assert [flagged[doc_id].item_ids for doc_id in range(len(expected))] == expected

    flagged_by_score = flag_leaks(
        create_docs_from_texts(spark, contaminated),
        items,
        LeakSearchConfig(min_score=0.01),
    ).collect()
    assert all(
        flagged[row.doc_id].score == pytest.approx(row.score)
        for row in flagged_by_score
    )


def test_question_and_answer_are_verified_separately(spark):
    question = generate_text(1, 30)
    answer = generate_text(2, 8)
    items = create_corpus_df(
        spark,
        [(7, question, answer), (8, None, None), (9, generate_text(3, 9), "x")],
        QUESTION_SCHEMA,
    )
    docs = create_docs_from_texts(
        spark, [f"{question} {generate_text(4, 300)} {answer}", question, answer]
    )
    pairs = find_leaks(docs, items).select(
        "doc.id", "question_overlap", "answer_overlap", "leaked"
    )
    assert sorted(map(tuple, pairs.collect())) == [(0, 1, 1, True), (1, 1, 0, True)]


def test_drop_leaks_keeps_clean_rows_with_duplicate_or_null_ids(spark):
    clean = [
        (1, generate_text(200, 50)),
        (1, generate_text(200, 50)),
        (None, "fine"),
        (2, None),
    ]
    docs = with_conflicting_columns(
        create_corpus_df(
            spark, [*clean, (1, BENCHMARK_TEXTS[0]), (None, BENCHMARK_TEXTS[0])]
        ),
        "leaked",
    )
    clean_df = drop_leaks(
        docs, create_corpus_df(spark, [(None, BENCHMARK_TEXTS[0])], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(clean)


def test_handles_empty_corpus_or_benchmark(spark):
    assert drop_leaks(
        create_docs_from_texts(spark, BENCHMARK_TEXTS),
        create_corpus_df(spark, [], ITEM_SCHEMA),
    ).count() == len(BENCHMARK_TEXTS)
    assert (
        flag_leaks(
            create_corpus_df(spark, []),
            create_corpus_df(spark, enumerate(BENCHMARK_TEXTS), ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_report_lists_exactly_the_items_in_each_document(spark, medium_dir):
    def normalize(text):
        return " ".join(split_words(text.lower().replace(".", " ").replace(",", " ")))

    docs, items = read_tables(spark, medium_dir, "documents", "benchmark")
    report = collect_by_id(benchmark_leaks(spark, medium_dir))
    item_texts = {item.item_id: normalize(item.text) for item in items.collect()}
    for doc in docs.collect():
        text = normalize(doc.text)
        assert report[doc.doc_id].item_ids == [
            item_id for item_id, item_text in item_texts.items() if item_text in text
        ]
    assert any(row.contaminated for row in report.values())
