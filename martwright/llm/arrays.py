"""Vectorised building blocks for the work that tasks do on Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in portions of this size, whose temporary arrays stay in the CPU's cache.
CHUNK_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of integers into unsigned 64-bit hashes."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of these sizes start, followed by where the last one ends."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """All members of the ranges ``[start, start + size)``, as (range number, member)."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (starts - sizes_to_offsets(sizes)[:-1])[owner]


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each run of equal values."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(opens)
    return starts, np.diff(starts, append=len(values))


def portions(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit``, or hold a single heavier element."""
    totals, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(totals, totals[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    """Texts as UTF-8 bytes, with null as the empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    return texts.cast(pa.large_binary()).fill_null(b"")


def iter_text_chunks(
    texts: pa.Array, limit: int = CHUNK_BYTES
) -> Iterator[pa.LargeBinaryArray]:
    """The texts as bytes, a few whole ones at a time."""
    texts = as_bytes(texts)
    return (texts[part] for part in portions(pc.binary_length(texts).to_numpy(), limit))


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with at most ``limit`` bytes of ``text`` or a single row."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        yield from (batch[part] for part in portions(lengths, limit))


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the texts' offsets in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """One binary value for each slice of a flat array."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary_array(matrix: np.ndarray) -> pa.BinaryArray:
    """One binary value for each row of a matrix."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(
    values: np.ndarray | pa.Array, owner: np.ndarray, rows: int
) -> pa.ListArray:
    """One list per row, from values that are sorted by the row that owns them."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


class HashIndex:
    """A fixed set of 64-bit hashes, with a bit filter that turns most strangers away at once."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.unique(hashes)
        bits = min(len(self.hashes).bit_length() + 6, 25)
        self._shift = np.uint64(64 - bits)
        self._filter = np.zeros(1 << bits, bool)
        self._filter[self.hashes >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are members, and each one's number in the sorted set."""
        likely = np.flatnonzero(
            self._filter.take((hashes >> self._shift).view(np.int64))
        )
        number = np.searchsorted(self.hashes, hashes[likely]).clip(
            max=len(self.hashes) - 1
        )
        member = self.hashes[number] == hashes[likely]
        return likely[member], number[member]
