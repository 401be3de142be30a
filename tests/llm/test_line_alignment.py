"""Test that line deduplication removes exactly the blocks found in an earlier document."""

import random
from collections import Counter
from itertools import combinations_with_replacement

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    collect_by_id,
    create_docs_from_texts,
    generate_text,
    create_corpus_df,
    with_conflicting_columns,
)
from tickloom.llm.line_alignment import (
    find_common_blocks,
    find_patience_matches,
    remove_common_blocks,
)
from tickloom.llm.queries import deduplicated_lines
from tickloom.sources.parquet import read_table

A, B, C, D, E, F, G = (generate_text(seed, 20) for seed in range(7))
SHORT_LINES = [f"short line {i}" for i in range(6)]


def get_remaining_lines(
    spark, documents: list[list[str]], **options
) -> list[list[str]]:
    docs = create_docs_from_texts(spark, map("\n".join, documents))
    rows = collect_by_id(remove_common_blocks(docs, **options))
    return [rows[doc_id].text.split("\n") for doc_id in range(len(documents))]


@given(st.lists(st.integers(0, 8)), st.lists(st.integers(0, 8)))
def test_matches_pair_equal_items_in_order(old, new):
    matches = find_patience_matches(old, new)
    assert all(old[a] == new[b] for a, b in matches)
    assert all(a < c and b < d for (a, b), (c, d) in zip(matches, matches[1:]))
    assert bool(matches) == bool(set(old) & set(new))
    assert len(find_patience_matches(old, old)) == len(old)


@given(st.permutations(range(9)))
def test_unique_items_match_longest_increasing_subsequence(new):
    lis_lengths = []
    for item in new:
        lis_lengths.append(
            1
            + max(
                (n for n, previous in zip(lis_lengths, new) if previous < item),
                default=0,
            )
        )
    assert len(find_patience_matches(range(9), new)) == max(lis_lengths)


def test_repeated_items_are_matched_around_unique_anchors():
    assert find_patience_matches("x-a-b-y", "z-a-b-") == [(i, i) for i in range(1, 6)]


def test_matches_block_duplicated_on_one_side():
    assert find_patience_matches("xabyabz", "-ab-") == [(1, 1), (2, 2)]


def test_removes_blocks_from_later_documents_but_keeps_isolated_short_lines(spark):
    documents = [
        [A, "", B, "Yes.", C, *SHORT_LINES],
        [D, f" {A}\r", "", B, E, "Yes."],
        [F, *SHORT_LINES, D, G],
        [A, "", B, "Yes.", C, *SHORT_LINES],
        [SHORT_LINES[0], "new", SHORT_LINES[1], "twice " * 20, "twice " * 20],
    ]
    expected = [documents[0], [D, E, "Yes."], [F, G], [""], documents[4]]
    assert get_remaining_lines(spark, documents) == expected


def test_rare_line_also_matches_latest_document_containing_it(spark):
    documents = [*([line] for line in SHORT_LINES), SHORT_LINES, [A, *SHORT_LINES]]
    assert get_remaining_lines(spark, documents)[-2:] == [SHORT_LINES, [A]]


def test_removes_all_duplicates_of_footer_whose_lines_first_appear_separately(spark):
    bodies = [generate_text(100 + i, 20) for i in range(40)]
    documents = [
        *([line] for line in SHORT_LINES),
        *([body, *SHORT_LINES] for body in bodies),
    ]
    assert get_remaining_lines(spark, documents) == [
        *documents[:7],
        *([body] for body in bodies[1:]),
    ]


def test_removes_repeated_and_reordered_blocks(spark):
    documents = [
        [A, B, *SHORT_LINES],
        [B, C, A],
        [A, D, A, E, A],
        [*SHORT_LINES, F, A, B, *SHORT_LINES],
    ]
    assert get_remaining_lines(spark, documents) == [documents[0], [C], [D, E], [F]]


def test_block_removal_matches_brute_force(spark):
    rng = random.Random(0)
    parts = [
        [A],
        [B],
        [C],
        [""],
        [""],
        SHORT_LINES,
        SHORT_LINES[:3],
        *([line] for line in SHORT_LINES),
    ]
    documents = [sum(rng.choices(parts, k=rng.randint(1, 12)), []) for _ in range(200)]
    seen, expected = set(), []
    for lines in documents:
        non_empty_indices = [i for i, line in enumerate(lines) if line]
        blocks = {
            range(first, last + 1): tuple(filter(None, lines[first : last + 1]))
            for first, last in combinations_with_replacement(non_empty_indices, 2)
        }
        removed_indices = {
            i for span, block in blocks.items() if block in seen for i in span
        }
        expected.append(
            [line for i, line in enumerate(lines) if i not in removed_indices] or [""]
        )
        seen |= {block for block in blocks.values() if len("".join(block)) >= 50}
    assert get_remaining_lines(spark, documents) == expected


def test_frequent_block_produces_one_pair_per_duplicate(spark):
    docs = create_docs_from_texts(
        spark, (f"{generate_text(100 + doc_id, 9)}\n{A}\nMenu" for doc_id in range(300))
    )
    blocks = find_common_blocks(docs).select(
        "doc.id", "earlier.id", "first_line", "n_lines"
    )
    assert sorted(map(tuple, blocks.collect())) == [
        (doc_id, 0, 1, 2) for doc_id in range(1, 300)
    ]


def test_aligns_very_long_document_without_truncation(spark):
    lines = [f"line number {i}" for i in range(50_000)]
    assert get_remaining_lines(spark, [lines, ["new", *lines[7:-7], "end"]])[1] == [
        "new",
        "end",
    ]


def test_aligns_long_document_with_thousands_of_its_fragments(spark):
    parts = [f"{A} {i}" for i in range(10_000)]
    documents = [
        *([part] for part in parts[::2]),
        parts,
        *([part] for part in parts[1::2]),
    ]
    assert get_remaining_lines(spark, documents) == [
        *documents[:5_000],
        parts[1::2],
        *[[""]] * 5_000,
    ]


def test_handles_nulls_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [
        (None, A),
        (5, A),
        (5, A),
        (6, A),
        (6, A),
        (6, B),
        (1, None),
        (2, ""),
        (3, ""),
    ]
    deduped_rows = remove_common_blocks(
        with_conflicting_columns(create_corpus_df(spark, rows), "removed", "n_lines")
    ).collect()
    expected = [
        (None, ""),
        (5, A),
        (5, A),
        (6, ""),
        (6, ""),
        (6, B),
        (1, None),
        (2, ""),
        (3, ""),
    ]
    assert Counter((row.doc_id, row.text) for row in deduped_rows) == Counter(expected)
    assert {(row.removed, row.n_lines) for row in deduped_rows} == {("mine", 1)}
    assert remove_common_blocks(create_corpus_df(spark, [])).collect() == []


def test_report_empties_duplicates_and_preserves_all_distinct_lines(spark, small_dir):
    def get_distinct_lines(rows):
        return {
            line.strip() for row in rows.values() for line in row.text.split("\n")
        } - {""}

    before = collect_by_id(read_table(spark, small_dir, "documents"))
    after = collect_by_id(deduplicated_lines(spark, small_dir))
    assert after.keys() == before.keys() and get_distinct_lines(
        after
    ) == get_distinct_lines(before)
    assert (
        max(Counter(row.text for row in before.values() if len(row.text) > 99).values())
        > 1
    )
    assert (
        max(Counter(row.text for row in after.values() if len(row.text) > 99).values())
        == 1
    )
