"""Line deduplication by pairwise alignment.

Overlapping documents are found by hashing the shortest runs of lines that reach the minimum block
size. Each document is aligned with its earlier matches using patience diff, and any shared runs
left unmatched are extended into additional blocks. Common blocks are then removed from the later
document. An isolated short line that two documents happen to share is not a block and is kept.

Each line produces at most three runs and each run matches at most one earlier document, so the
pair count is linear in corpus size rather than quadratic in the number of duplicates. Pairs carry
only the positions of shared lines, so a very long document is not replicated for every match.
Text is shuffled once, to remove the lines.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.arrays import (
    Batches,
    expand_group_indices,
    extend_hashes,
    counts_to_offsets,
    mark_run_starts,
)
from tickloom.llm.columns import (
    DOC_KEY_TYPE,
    build_doc_key,
    indices,
    select_keyed_texts,
    let,
    pack_columns,
    unpack_columns,
)
from tickloom.scratch import Store, materialize, workspace

_PADDING = " \t\v\f\r"


def find_common_blocks(docs: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Find blocks of ``n_lines``, starting at ``first_line`` of ``doc``, that occur in ``earlier``.

    Lines are split on line feeds, numbered from 0 and compared by 64-bit hash after trimming
    whitespace. A block is a run of lines that are consecutive in both documents, ignoring blank
    lines, and total at least ``min_block_chars`` characters.

    Blocks may overlap. Together they cover every block a document shares with any earlier one,
    regardless of how many documents contain it, how often or in what order.
    """
    with workspace(docs.sparkSession) as store:
        doc_lines = store(_extract_nonblank_lines(docs))
        pairs = store(
            _find_overlapping_pairs(
                store(_hash_shortest_runs(doc_lines, min_block_chars)), store
            )
        )
        shared = _find_shared_lines(
            pairs.drop("runs"), store(_build_line_index(doc_lines))
        )
        return materialize(
            _align_pairs(shared.join(pairs, ["doc", "earlier"]), min_block_chars)
        )


def remove_common_blocks(docs: DataFrame, min_block_chars: int = 50) -> DataFrame:
    """Remove duplicate blocks from ``text`` and add ``n_lines`` and ``n_removed_lines``.

    Blocks come from :func:`find_common_blocks`. The first document containing a line always keeps
    it, so no line is removed from the corpus entirely.
    Null and empty texts count as one line and are unchanged. Long texts are aligned in full.
    Duplicate rows are treated as one document and get the same removals, rows without an id are
    ordered last, and empty input produces an empty result.
    """
    blocks = find_common_blocks(docs, min_block_chars)
    block_lines = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    removals = (
        blocks.select("doc", F.explode(block_lines).alias("line"))
        .groupBy("doc")
        .agg(F.collect_set(F.col("line").cast("int")).alias("removed"))
    )

    def rebuild_text(lines: Column) -> Column:
        kept_indices = F.array_except(indices(F.size(lines)), "removed")
        return F.array_join(F.transform(kept_indices, lambda i: F.get(lines, i)), "\n")

    lines = F.split("row.text", "\n")
    return unpack_columns(
        pack_columns(docs, doc=build_doc_key()).join(
            removals.hint("shuffle_hash"), "doc", "left"
        ),
        text=F.when(F.isnull("removed"), F.col("row.text")).otherwise(
            let(lines, rebuild_text)
        ),
        n_lines=F.coalesce(F.array_size(lines), F.lit(1)).cast("bigint"),
        n_removed_lines=F.zeroifnull(F.array_size("removed")).cast("bigint"),
    )


def _extract_nonblank_lines(docs: DataFrame) -> DataFrame:
    """Extract metadata for non-blank lines and add their count to each ``doc`` key."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        content = F.btrim(line, F.lit(_PADDING))
        fields = F.xxhash64(content).alias("line"), F.length(content).alias("length")
        return F.struct(*fields, line_number.alias("number"))

    nonblank_lines = F.filter(
        F.transform(F.split("text", "\n"), build_line_struct), lambda x: x["length"] > 0
    )
    return (
        select_keyed_texts(docs)
        .select("doc", F.explode(F.array(nonblank_lines)).alias("outline"))
        .withColumn("doc", F.col("doc").withField("lines", F.size("outline")))
    )


def _build_line_index(doc_lines: DataFrame) -> DataFrame:
    """Index the positions of each distinct ``line`` in each ``doc``.

    Each entry in ``places`` has a ``rank`` among non-blank lines and an original line ``number``.
    """
    return (
        doc_lines.select("doc", F.posexplode("outline").alias("rank", "one"))
        .groupBy("doc", "one.line", "one.length")
        .agg(F.collect_set(F.struct("rank", "one.number")).alias("places"))
    )


def _hash_shortest_runs(doc_lines: DataFrame, min_block_chars: int) -> DataFrame:
    """Hash each minimal block-sized ``run``: ``size`` lines from line ``number`` of ``doc``.

    The shortest runs starting and ending at each line together cover any block without extending
    past it. Adjacent line pairs that reach the block size are also included, to cover the blank
    lines between them.
    """

    def hash_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_counts = batch["outline"].value_lengths().to_numpy()
            fields = batch["outline"].flatten().flatten()
            line_hashes, lengths, line_numbers = (field.to_numpy() for field in fields)
            rows = expand_group_indices(line_counts)[0]
            starts, sizes = _compute_run_extents(rows, lengths, max(min_block_chars, 1))
            run_hashes = np.zeros(len(starts), np.uint64)
            active = np.arange(len(starts))
            for step in range(sizes.max(initial=0)):
                active = active[sizes[active] > step]
                next_hashes = line_hashes[starts[active] + step].view(np.uint64)
                run_hashes[active] = extend_hashes(run_hashes[active], next_hashes)
            yield pa.record_batch(
                {
                    "doc": batch["doc"].take(rows[starts]),
                    "run": run_hashes.view(np.int64),
                    "number": line_numbers[starts],
                    "size": sizes.astype(np.int32),
                }
            )

    key_type = doc_lines.schema["doc"].dataType.simpleString()
    return doc_lines.mapInArrow(
        hash_runs, f"doc {key_type}, run bigint, number int, size int"
    )


def _compute_run_extents(
    rows: np.ndarray, lengths: np.ndarray, min_chars: int
) -> tuple:
    """Return the start and size of each minimal run, given every line's row and length."""
    offsets = counts_to_offsets(lengths)
    positions = np.arange(len(rows))
    pair_starts = np.flatnonzero(offsets[2:] - offsets[:-2] >= min_chars)
    starts = np.concatenate(
        [
            positions,
            offsets.searchsorted(offsets[1:] - min_chars, "right") - 1,
            pair_starts,
        ]
    )
    ends = np.concatenate(
        [offsets.searchsorted(offsets[:-1] + min_chars) - 1, positions, pair_starts + 1]
    )
    padded_rows = np.append(rows, -1)
    valid = np.flatnonzero(padded_rows[starts] == padded_rows[ends])
    valid = valid[np.lexsort((ends[valid], starts[valid]))]
    distinct = valid[mark_run_starts(starts[valid], ends[valid])]
    return starts[distinct], ends[distinct] - starts[distinct] + 1


def _find_overlapping_pairs(runs: DataFrame, store: Store) -> DataFrame:
    """Pair each ``doc`` with every ``earlier`` document where one of its ``runs`` first occurs."""
    first_occurrences = store(
        runs.groupBy("run")
        .agg(
            F.count("*").alias("copies"),
            F.min(F.struct("doc", "number")).alias("first"),
        )
        .where(F.col("copies") > 1)
        .selectExpr("run", "first.doc AS earlier", "first.number AS old_number")
    )
    return (
        store(
            runs.join(first_occurrences, "run")
            .where(F.col("earlier") != F.col("doc"))
            .drop("run")
        )
        .groupBy("doc", "earlier")
        .agg(F.collect_set(F.struct("number", "size", "old_number")).alias("runs"))
    )


def _find_shared_lines(pairs: DataFrame, line_index: DataFrame) -> DataFrame:
    """Find each pair's ``shared`` lines by looking up the shorter document's in the longer one."""
    later_is_shorter = F.col("doc.lines") <= F.col("earlier.lines")

    def choose_column(if_later_is_shorter: str, otherwise: str) -> Column:
        return F.when(later_is_shorter, F.col(if_later_is_shorter)).otherwise(
            F.col(otherwise)
        )

    shorter = line_index.selectExpr(
        "doc AS shorter", "line", "length", "places AS in_shorter"
    )
    longer = line_index.selectExpr("doc AS longer", "line", "places AS in_longer")
    old = choose_column("in_longer", "in_shorter")
    new = choose_column("in_shorter", "in_longer")
    return (
        pairs.withColumns(
            {
                "shorter": choose_column("doc", "earlier"),
                "longer": choose_column("earlier", "doc"),
            }
        )
        .join(shorter, "shorter")
        .join(longer, ["longer", "line"])
        .groupBy("doc", "earlier")
        .agg(
            F.collect_list(
                F.struct(old.alias("old"), new.alias("new"), "length")
            ).alias("shared")
        )
    )


def _align_pairs(pairs: DataFrame, min_block_chars: int) -> DataFrame:
    def align_pair(
        doc: dict, earlier: dict, shared: list[dict], runs: list[dict]
    ) -> Iterator[dict]:
        old, old_numbers = _build_diff_sequence(
            (line["old"] for line in shared), earlier.pop("lines"), "old only"
        )
        new, new_numbers = _build_diff_sequence(
            (line["new"] for line in shared), doc.pop("lines"), "new only"
        )
        aligned = [
            (start, start + count)
            for start, count in _runs(find_patience_matches(old, new))
            if sum(shared[i]["length"] for i in new[start : start + count])
            >= min_block_chars
        ]
        old_index, new_index = (
            {line: i for i, line in enumerate(side)}
            for side in (old_numbers, new_numbers)
        )
        anchors = [
            (new_index[run["number"]], run["size"], old_index[run["old_number"]])
            for run in runs
        ]
        for start, end in [
            *aligned,
            *_find_unaligned_blocks(old, new, aligned, anchors),
        ]:
            first = new_numbers[start]
            last = new_numbers[end - 1]
            yield {
                "doc": doc,
                "earlier": earlier,
                "first_line": first,
                "n_lines": last - first + 1,
            }

    def align_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (batch.slice(row, 1).to_pylist()[0] for row in range(len(batch)))
            if blocks := [block for pair in rows for block in align_pair(**pair)]:
                yield pa.RecordBatch.from_pylist(blocks)

    schema = (
        f"doc {DOC_KEY_TYPE}, earlier {DOC_KEY_TYPE}, first_line bigint, n_lines bigint"
    )
    return pairs.mapInArrow(align_partition, schema)


def _find_unaligned_blocks(
    old: Sequence, new: Sequence, aligned: list[tuple], anchors: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) in ``new`` for blocks that a single diff misses, such as moved blocks.

    An anchor is a shared run's (start in ``new``, size, start in ``old``). Each anchor not yet
    contained in a block starts a new one, which is extended while both sequences match.
    """
    pending, covered_end = aligned[::-1], 0
    for start, size, old_start in sorted(anchors):
        while pending and pending[-1][0] <= start:
            covered_end = max(covered_end, pending.pop()[1])
        if start + size > covered_end:
            covered_end = start + size
            shift = old_start - start
            while (
                covered_end < min(len(new), len(old) - shift)
                and new[covered_end] == old[covered_end + shift]
            ):
                covered_end += 1
            yield start, covered_end


def _build_diff_sequence(
    positions: Iterable[list[dict]], n_lines: int, sentinel: str
) -> tuple[Sequence, Sequence]:
    """Encode a document as a sequence of shared-line indexes, along with their line numbers.

    Each run of unshared lines collapses to one ``sentinel``, since none of them can match.
    """
    by_rank = {
        pos["rank"]: (i, pos["number"])
        for i, group in enumerate(positions)
        for pos in group
    }
    ranks = {0, *by_rank, *(rank + 1 for rank in by_rank)} - {n_lines}
    return tuple(zip(*(by_rank.get(rank, (sentinel, None)) for rank in sorted(ranks))))


def find_patience_matches(old: Sequence, new: Sequence) -> list[tuple[int, int]]:
    """Return the index pairs matched by patience diff, in increasing order in both sequences.

    The common prefix and suffix are matched first. Between them, the longest common subsequence of
    items that occur once on each side is matched, and the remaining gaps are aligned the same way.
    If there are no such items, an item's nth occurrence is paired with its nth on the other side.
    """
    matches = []
    gaps = [(0, len(old), 0, len(new))]
    while gaps:
        old_start, old_end, new_start, new_end = gaps.pop()
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_start] == new[new_start]
        ):
            matches.append((old_start, new_start))
            old_start = old_start + 1
            new_start = new_start + 1
        while (
            old_start < old_end
            and new_start < new_end
            and old[old_end - 1] == new[new_end - 1]
        ):
            old_end, new_end = old_end - 1, new_end - 1
            matches.append((old_end, new_end))
        if old_start == old_end or new_start == new_end:
            continue
        old_index = _index_occurrences(old, old_start, old_end)
        new_index = _index_occurrences(new, new_start, new_end)
        common = [key for key in new_index if key in old_index]
        unique = [
            key
            for key in common
            if (key[0], 2) not in old_index and (key[0], 2) not in new_index
        ]
        anchors = _longest_increasing_subsequence(
            [(old_index[key], new_index[key]) for key in unique or common]
        )
        for old_pos, new_pos in anchors:
            gaps.append((old_start, old_pos, new_start, new_pos))
            old_start, new_start = old_pos + 1, new_pos + 1
        if anchors:
            gaps.append((old_start, old_end, new_start, new_end))
        matches += anchors
    return sorted(matches)


def _index_occurrences(items: Sequence, start: int, end: int) -> dict[tuple, int]:
    """Map (item, n) to the position of the item's nth occurrence, in order of position."""
    counts, positions = Counter(), {}
    for pos, item in enumerate(items[start:end], start):
        counts[item] += 1
        positions[item, counts[item]] = pos
    return positions


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing first elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[0])
        pile_tops[pile : pile + 1] = [pair[0]]
        piles[pile : pile + 1] = [(pair, piles[pile - 1] if pile else None)]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _runs(matches: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield (start in the new sequence, length) for each run of consecutive matches."""
    diagonals = ((old - index, new - index) for index, (old, new) in enumerate(matches))
    index = 0
    for _, run in groupby(diagonals):
        count = len(list(run))
        yield matches[index][1], count
        index += count
