"""Test repeated substring removal and grouping against brute-force implementations."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tickloom.llm.arrays import get_text_buffers
from tickloom.llm.queries import repeated_bytes
from tickloom.llm.repeats import remove_repeats, find_repeat_groups
from tickloom.llm.suffix_array import find_anchored_runs, find_maximal_repeats
from tickloom.sources.parquet import read_table

PASSAGE = generate_text(0, 200)
TEXTS = [
    *(None, "", "short", "short"),
    *(f"<{PASSAGE[:199]}>", f"[{PASSAGE[300:500]}]"),
    *(
        f"{generate_text(seed, 30)} {PASSAGE} {generate_text(-seed, 30)}"
        for seed in range(1, 25)
    ),
    *(f"é{generate_text(30, 50)}!", f"©{generate_text(30, 50)}?"),
    f"{generate_text(31, 60)} then {generate_text(31, 60)}",
    *("a" * 200, "b" * 201, "xyz" * 900, "\0" * 30_000),
    *(
        generate_text(32, 60)[:150],
        generate_text(32, 60)[150:300],
        generate_text(32, 60),
    ),
    *(
        generate_text(33, 40_000),
        generate_text(33, 40_000)[100_000:],
        generate_text(34, 50),
        generate_text(34, 50),
    ),
]
SMALL_TEXTS = st.lists(st.text("ab\0", max_size=30).map(str.encode), max_size=4)


def brute_force_repeat_removal(
    texts: list[str | None], min_bytes: int = 200
) -> list[tuple]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + min_bytes] for i in range(len(data) - min_bytes + 1)]
        for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = []
    for data, doc_windows in zip(encoded, windows):
        repeat_mask = bytearray(len(data))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                repeat_mask[i : i + min_bytes] = b"x" * min_bytes
        kept_bytes = bytes(
            byte for byte, is_repeated in zip(data, repeat_mask) if not is_repeated
        )
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        results.append((len(data), len(data) - len(kept_bytes), spans, kept_bytes))
    return results


def run_repeat_removal(spark, texts, **options) -> list[tuple]:
    rows = sorted(
        remove_repeats(create_docs_from_texts(spark, texts), **options).collect()
    )
    return [
        (r.n_bytes, r.n_removed, list(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in rows
    ]


def brute_force_occurrences(
    texts: list[bytes], substring: bytes
) -> set[tuple[int, int]]:
    lookahead = re.compile(b"(?=" + re.escape(substring) + b")")
    return {
        (row, m.start())
        for row, text in enumerate(texts)
        for m in lookahead.finditer(text)
    }


@pytest.mark.parametrize("max_variants", [1_000, 2])
def test_removal_matches_brute_force_regardless_of_bucket_size(spark, max_variants):
    assert run_repeat_removal(
        spark, TEXTS, max_variants=max_variants
    ) == brute_force_repeat_removal(TEXTS)


def test_removal_matches_brute_force_on_binary_alphabet(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    assert run_repeat_removal(
        spark, texts, min_bytes=15, max_variants=5
    ) == brute_force_repeat_removal(texts, 15)


@settings(deadline=None)
@given(SMALL_TEXTS, st.integers(1, 5))
def test_maximal_repeats_match_brute_force(texts, min_length):
    substrings = {
        t[a:b]
        for t in texts
        for a in range(len(t))
        for b in range(a + min_length, len(t) + 1)
    }
    expected = set()
    for substring in substrings:
        occurrences = brute_force_occurrences(texts, substring)
        left_contexts = {
            texts[row][offset - 1] if offset else (row,) for row, offset in occurrences
        }
        right_contexts = {
            texts[row][offset + len(substring) :][:1] or row
            for row, offset in occurrences
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected |= {(row, offset, len(substring)) for row, offset in occurrences}
    buffers = get_text_buffers(pa.array(texts, pa.binary()))
    actual = find_maximal_repeats(*buffers, np.zeros(len(texts), bool), min_length)
    assert sorted(zip(actual["row"], actual["offset"], actual["length"])) == sorted(
        expected
    )


@settings(deadline=None)
@given(SMALL_TEXTS, st.integers(1, 6))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, width):
    runs = find_anchored_runs(*get_text_buffers(pa.array(texts, pa.binary())), 6, width)
    positions, anchors = [], {}
    for row, start, length, anchor, _ in zip(*runs.values()):
        for offset in range(start, start + length - 5):
            positions.append((row, offset))
            assert anchors.setdefault(texts[row][offset : offset + 6], anchor) == anchor
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 5)
    ]


def test_groups_are_maximal_and_include_nested_occurrences(spark):
    embedded_text = f"{generate_text(40, 99)}é{PASSAGE}-{generate_text(41, 99)}"
    duplicate_text = f"{generate_text(42, 99)}+{PASSAGE}"
    texts = [
        f"1{PASSAGE}2",
        f"3{PASSAGE}4{embedded_text}5{PASSAGE}6",
        embedded_text,
        duplicate_text,
        duplicate_text,
    ]
    encoded = [text.encode() for text in texts]
    groups = defaultdict(set)
    for row in find_repeat_groups(create_docs_from_texts(spark, texts)).collect():
        groups[row.group_id].add((row.doc_id, row.start, row.length))
    expected = (
        {
            (*position, len(substring))
            for position in brute_force_occurrences(encoded, substring)
        }
        for substring in map(str.encode, (PASSAGE, embedded_text, duplicate_text))
    )
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


def test_removal_handles_edge_case_inputs(spark):
    rows = [(1, PASSAGE), (1, PASSAGE), (None, None), (2, TEXTS[30]), (None, TEXTS[31])]
    actual = remove_repeats(
        with_conflicting_columns(
            create_corpus_df(spark, rows), "spans", "kept", "n_bytes"
        )
    ).collect()
    expected = [(1, ""), (1, ""), (None, None), (2, "\ufffd!"), (None, "\ufffd?")]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    assert {row.kept for row in actual} == {"mine"}
    assert remove_repeats(create_corpus_df(spark, [])).collect() == []


def test_report_matches_brute_force(spark, small_dir):
    texts = dict(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    report = collect_by_id(repeated_bytes(spark, small_dir))
    for doc_id, (n_bytes, n_removed, spans, kept_bytes) in zip(
        texts, brute_force_repeat_removal(texts.values())
    ):
        assert report[doc_id][1:] == (
            n_bytes,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
