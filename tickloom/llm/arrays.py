"""NumPy views of text in Arrow batches, for vectorized word and byte operations within a task."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterable[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SLICE_BYTES = 1 << 19


def slice_batches(
    batches: Batches, column: str, target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            mark_run_starts(np.cumsum(lengths) // target_bytes)
        )
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to an Arrow binary array with the bytes of each row as one value."""
    binary_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(binary_type, len(matrix), buffers).cast(pa.binary())


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(sequences: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Extend each sequence hash in ``sequences`` with the corresponding element of ``symbols``."""
    return mix64(sequences + GOLDEN_GAMMA) + symbols


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return mix64(
            chunks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_idx, chunk_idx = expand_group_indices(tail_chunk_counts)
    offsets = 8 * (chunk_idx + 1)
    tail_hashes = hash_chunks(
        starts[long_spans][span_idx] + offsets, lengths[long_spans][span_idx] - offsets
    )
    tail_hashes = mix64(tail_hashes + offsets.view(np.uint64))
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_chunk_counts)[:-1]
    )
    return mix64(hashes + lengths.astype(np.uint64))


def hash_words(
    texts: pa.Array, separators: str = string.whitespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased word and the offsets delimiting each text's words."""
    data, offsets = get_text_buffers(texts)
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_word_byte = data != ord(" ")
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
