"""Rolling hashes for splitting text into fragments, and a per-task enhanced suffix array."""

from collections.abc import Iterator

import numpy as np

from tickloom.llm.arrays import expand_group_indices, mark_run_starts, hash_spans

# Sentinel for a preceding byte that is missing or differs between occurrences.
DIVERSE = -1

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_SIZE = 1 << 16


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 32-bit hash of each sliding window of ``width`` bytes using prefix doubling."""
    hashes, current_width = data.astype(np.uint32), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] + np.uint32(current_width)
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint32(15)
        combined += hashes[step:]
        hashes = combined
        current_width = current_width + step
    return hashes


def find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int, anchor_size: int
) -> dict:
    """Group each text's sliding windows into runs that share an anchor (minimizer).

    A window's anchor is its ``anchor_size``-byte substring with the lowest hash, so identical
    windows have the same anchor regardless of position. Returns each run's ``row``, ``start``,
    ``length`` in bytes (less than two windows), ``anchor`` hash and whether the anchor ``recurs``
    within the run.
    """
    n_candidates = window_size - anchor_size + 1
    n_windows = max(len(data) - window_size + 1, 0)
    anchor_positions = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, _CHUNK_SIZE):
        hashes = window_hashes(
            data[start : start + _CHUNK_SIZE + window_size - 1], anchor_size
        )
        anchor_positions[start : start + _CHUNK_SIZE] = start + _sliding_argmin(
            hashes, n_candidates
        )

    is_run_start = mark_run_starts(anchor_positions)
    is_run_start[offsets[offsets < n_windows]] = True
    starts = np.flatnonzero(is_run_start)
    rows = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts, n_windows)[1:], offsets[rows + 1] - window_size + 1
    )
    starts, ends, rows = (column[starts < ends] for column in (starts, ends, rows))
    anchors = hash_spans(
        data, anchor_positions[starts], np.full(len(starts), anchor_size)
    )

    # In periodic text the anchor position shifts every period. Merge these runs to limit their number.
    group_starts = np.flatnonzero(mark_run_starts(rows, anchors))
    group_offsets = np.repeat(
        starts[group_starts], np.diff(group_starts, append=len(starts))
    )
    first_runs = np.flatnonzero(
        mark_run_starts(group_offsets, (starts - group_offsets) // anchor_size)
    )
    last_runs = np.append(first_runs, len(starts))[1:] - 1
    return {
        "row": rows[first_runs],
        "start": (starts - offsets[rows])[first_runs].astype(np.int32),
        "length": (ends[last_runs] - starts[first_runs] + window_size - 1).astype(
            np.int32
        ),
        "anchor": anchors[first_runs].view(np.int64),
        "recurs": last_runs > first_runs,
    }


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window of ``width`` values."""
    minima = values * 2.0**20 + np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return minima.astype(np.int64) & (1 << 20) - 1


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> dict:
    """Find all occurrences of maximal repeats of at least ``min_length`` bytes across the texts.

    Texts flagged in ``is_duplicated`` are treated as appearing twice. Returns each occurrence's
    ``row``, ``offset``, ``length`` and ``repeat`` hash.
    """
    rows, positions = _select_candidate_suffixes(
        data, offsets, is_duplicated, min_length
    )
    n_originals = len(rows)
    rows, positions = (
        np.append(column, column[is_duplicated[rows]]) for column in (rows, positions)
    )
    starts = offsets[rows] + positions
    content = data.tobytes()
    suffixes = [
        content[a:b] for a, b in zip(starts.tolist(), offsets[rows + 1].tolist())
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    lcp = [
        _common_prefix_length(suffixes[a], suffixes[b])
        for a, b in zip(order, order[1:])
    ]
    order = np.array(order, np.int64)
    prev_bytes = _preceding_bytes(data, starts, positions)[order].tolist()

    intervals = list(left_diverse_intervals(lcp, prev_bytes, min_length))
    lengths, interval_starts, interval_ends = (
        np.array(intervals, np.int64).reshape(-1, 3).T
    )
    repeat_ids, indices = expand_group_indices(interval_ends - interval_starts)
    indices = order[interval_starts[repeat_ids] + indices]
    repeat_ids = repeat_ids[indices < n_originals]
    indices = indices[indices < n_originals]
    return {
        "row": rows[indices],
        "offset": positions[indices].astype(np.int32),
        "length": lengths[repeat_ids].astype(np.int32),
        "repeat": hash_spans(data, starts[order[interval_starts]], lengths)[
            repeat_ids
        ].view(np.int64),
    }


def left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield the intervals that are maximal repeats.

    ``lcp`` holds the longest common prefix length of each sorted suffix and the next. An interval
    (length, start, end) is always right-maximal, and is left-maximal if its ``prev_bytes`` differ.
    """
    stack = []
    for index, (prev_byte, depth) in enumerate(zip(prev_bytes, [*lcp, 0])):
        start = index
        while stack and stack[-1][0] >= depth:
            length, start, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
            if length > depth and prev_byte == DIVERSE:
                yield length, start, index + 1
        if depth >= min_length:
            stack.append((depth, start, prev_byte))


def _select_candidate_suffixes(
    data: np.ndarray, offsets: np.ndarray, is_duplicated: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and positions of suffixes that may belong to a left-diverse interval.

    A suffix is pruned if its first window is unique or is always preceded by the same byte.
    Hash collisions only add extra candidates.
    """
    rows, positions = expand_group_indices(
        np.maximum(np.diff(offsets) - min_length + 1, 0)
    )
    starts = offsets[rows] + positions
    hashes = window_hashes(data, min_length)[starts].astype(np.int64)
    sorted_keys = np.sort(hashes << 31 | np.arange(len(starts)))
    order = sorted_keys & (1 << 31) - 1
    group_starts = np.flatnonzero(mark_run_starts(sorted_keys >> 31))
    group_sizes = np.diff(group_starts, append=len(order))
    prev_bytes = _preceding_bytes(data, starts, positions)[order]
    min_byte = np.minimum.reduceat(prev_bytes, group_starts)
    max_byte = np.maximum.reduceat(prev_bytes, group_starts)
    is_repeated = (group_sizes > 1) | is_duplicated[rows[order[group_starts]]]
    candidates = order[
        np.repeat(
            is_repeated & ((min_byte != max_byte) | (min_byte == DIVERSE)), group_sizes
        )
    ]
    return rows[candidates], positions[candidates]


def _preceding_bytes(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    return np.where(positions > 0, data[starts - 1].astype(np.int16), DIVERSE)


def _common_prefix_length(first: bytes, second: bytes) -> int:
    size = min(len(first), len(second))
    differing_bits = (
        int.from_bytes(first[:size]) ^ int.from_bytes(second[:size])
    ).bit_length()
    return size - (differing_bits + 7) // 8
