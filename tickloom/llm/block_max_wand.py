"""Threshold retrieval using block-max WAND, with blocks defined as ranges of entry IDs.

Summing the block maxima of a query's terms identifies the blocks that could contain a match, and
WAND then runs only on those (Ding and Suel, SIGIR 2011; Dimopoulos, Nepomnyachiy and Suel, WSDM
2013). All queries in a batch advance their cursors in lockstep, so each step is vectorized.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from tickloom.llm.arrays import counts_to_offsets, mark_run_starts

# Upper bounds are floating-point sums; this tolerance stops rounding errors from pruning a match.
_SCORE_TOLERANCE = 1e-6
_BOUNDS_BATCH_SIZE = 1 << 17

Match = tuple[int, int, float]


class InvertedIndex:
    """An index with one posting list per term and block, sorted by entry, and its maximum weight."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block: int = 4,
    ):
        order = np.lexsort((entries, terms))
        terms = terms[order]
        entries = entries[order]
        weights = weights[order]
        list_starts = np.flatnonzero(mark_run_starts(terms, entries // block))
        self._block = entries[list_starts] // block
        self._block_max = np.maximum.reduceat(weights, list_starts)
        self._first_list = np.flatnonzero(mark_run_starts(terms[list_starts]))
        self._list_count = np.diff(self._first_list, append=len(list_starts))
        self._terms = pd.Index(terms[list_starts][self._first_list])

        # End each list with a zero-weight sentinel posting past the last entry to stop its cursor.
        self._beyond = int(entries.max(initial=0)) + 1
        self._blocks = -(-self._beyond // block)
        lengths = np.diff(list_starts, append=len(entries))
        self._entry = np.insert(entries, list_starts + lengths, self._beyond)
        self._weight = np.insert(weights, list_starts + lengths, 0)
        self._bound = np.repeat(self._block_max, lengths + 1)
        self._first_posting = list_starts + np.arange(len(list_starts))

    def term_ids(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 if it is not in the index."""
        return self._terms.get_indexer(terms)

    def retrieve(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[Match]:
        """Return every (query, entry, score) with a score of at least ``threshold``.

        The score is the sum of the entry's weights for the query's terms. ``query_ids`` and
        ``term_ids`` are parallel arrays, and duplicate terms within a query count once.
        """
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[mark_run_starts(pairs)]
        query_ids = pairs >> 32
        term_ids = pairs & 0xFFFFFFFF
        is_start = mark_run_starts(query_ids)
        cumulative_cost = np.cumsum(
            self._list_count[term_ids] + is_start * self._blocks
        )
        batch_starts = np.flatnonzero(is_start)[
            mark_run_starts(cumulative_cost[is_start] // _BOUNDS_BATCH_SIZE)
        ]
        matches = []
        for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
            batch_query_ids = query_ids[batch][is_start[batch]]
            query_indices = np.cumsum(is_start[batch]) - 1
            cells, cursors = self._live_cursors(
                query_indices, term_ids[batch], threshold
            )
            for matched_cells, entries, scores in self._pivot(
                cells, cursors, threshold
            ):
                matches += zip(
                    batch_query_ids[matched_cells // self._blocks].tolist(),
                    entries,
                    scores,
                )
        return matches

    def _live_cursors(
        self, query_indices: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple:
        """Return the cell and initial cursor of each posting list left after block-max pruning.

        A cell is a (query, block) pair. It is pruned if its block maxima sum to below ``threshold``.
        """
        counts = self._list_count[term_ids]
        list_ids = np.repeat(
            self._first_list[term_ids] - counts_to_offsets(counts)[:-1], counts
        )
        list_ids += np.arange(len(list_ids))
        cells = np.repeat(query_indices * self._blocks, counts) + self._block[list_ids]
        is_candidate = (
            np.bincount(cells, self._block_max[list_ids])
            >= threshold - _SCORE_TOLERANCE
        )
        candidates = np.flatnonzero(is_candidate[cells])
        return cells[candidates], self._first_posting[list_ids[candidates]]

    def _pivot(
        self, cells: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        """Run WAND in every cell, and yield the matching cells, entries and scores of each step."""
        while len(cursors):
            order = np.argsort(cells * self._beyond + self._entry[cursors])
            cells, cursors = cells[order], cursors[order]

            # The pivot is the first entry where the cumulative upper bound reaches the threshold.
            starts = np.flatnonzero(mark_run_starts(cells))
            sizes = np.diff(starts, append=len(cursors))
            bound_sums = np.cumsum(self._bound[cursors])
            pivot_idx = np.searchsorted(
                bound_sums,
                np.append(0, bound_sums)[starts] + threshold - _SCORE_TOLERANCE,
            )
            has_pivot = pivot_idx < starts + sizes
            active_cells = cells[starts[has_pivot]]
            pivots = self._entry[cursors[pivot_idx[has_pivot]]]
            cell_idx = np.repeat(np.arange(len(pivots)), sizes[has_pivot])
            cursors = cursors[np.repeat(has_pivot, sizes)]

            # No earlier entry can match, so advance the cursors to the pivot and score only that.
            while (before_pivot := self._entry[cursors] < pivots[cell_idx]).any():
                cursors += before_pivot
            on_pivot = self._entry[cursors] == pivots[cell_idx]
            scores = np.bincount(cell_idx, self._weight[cursors] * on_pivot)
            is_match = scores >= threshold
            yield active_cells[is_match], pivots[is_match].tolist(), scores[
                is_match
            ].tolist()
            cursors += on_pivot
            has_more = self._entry[cursors] < self._beyond
            cells = active_cells[cell_idx[has_more]]
            cursors = cursors[has_more]
