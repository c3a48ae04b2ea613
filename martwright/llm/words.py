"""Split a batch of texts into words and hash their shingles (word n-grams).

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Splitting
operates on bytes and needs no Unicode tables, so results are identical across runtimes.
"""

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    as_bytes,
    flatten_bytes,
    to_list_array,
    mix64,
    expand_ranges,
)

_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64
)
_LONG_WORD_BYTES = 32


class Words:
    """Flattened words of a batch; text ``t`` has ``counts[t]`` words starting at ``first[t]``."""

    def __init__(self, texts: pa.Array):
        data, offsets = flatten_bytes(as_bytes(texts))
        # Separators stop words from spanning texts; the trailing padding allows eight-byte reads.
        text_buffers = (
            data[start:end].data for start, end in zip(offsets, offsets[1:])
        )
        self._folded = b"\0".join([b"", *text_buffers, bytes(8)]).translate(
            _NORMALIZATION_TABLE
        )
        self.origins = offsets + np.arange(1, len(offsets) + 1)
        in_word = np.frombuffer(self._folded, np.uint8) != 0
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.first = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.first)
        self.hashes = self._hash_words()

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.first, positions, "right") - 1

    def spelled(self, positions: np.ndarray) -> pa.LargeBinaryArray:
        """Return the normalized words at ``positions``, for checks that cannot rely on hashes."""
        offsets = np.append(self._edges, len(self._folded))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self._folded)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_separators.take(2 * positions)

    def spelled_by_text(self) -> pa.ListArray:
        """Return the list of normalized words for each text."""
        positions = np.arange(len(self.hashes))
        words = self.spelled(positions).cast(pa.binary())
        return to_list_array(words, self.text_of(positions), len(self.counts))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle at each position, even if it crosses a text boundary."""
        combined = self.hashes.copy()
        for shift in range(1, width):
            combined *= GOLDEN_GAMMA
            combined[:-shift] += self.hashes[shift:]
        return mix64(combined)

    def shingles_by_text(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle.

        A text with fewer than ``width`` words produces one shingle; an empty text produces none.
        """
        hashes = self.shingles(width)
        for length in np.unique(self.counts[(self.counts > 0) & (self.counts < width)]):
            text_starts = self.first[:-1][self.counts == length]
            hashes[text_starts] = self.shingles(length)[text_starts]
        shingle_counts = np.where(
            self.counts < width, self.counts > 0, self.counts - width + 1
        )
        text_idx, positions = expand_ranges(self.first[:-1], shingle_counts)
        return text_idx, hashes[positions]

    def _hash_words(self) -> np.ndarray:
        starts = self.starts
        lengths = self.ends - self.starts
        sliding_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        hashes = mix64(
            sliding_view[starts] & _PREFIX_BYTE_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = sliding_view[starts[pending] + offset] & _PREFIX_BYTE_MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self._folded[starts[word_idx] : self.ends[word_idx]]
            )
        return hashes
