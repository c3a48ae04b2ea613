"""Length-limited canonical Huffman codes with vectorized block encoding and decoding."""

from functools import cached_property

import numpy as np

from martwright.llm.arrays import sizes_to_offsets, runs

# A code and its offset within a byte must fit in the 32 bits that the decoder reads at once.
MAX_CODE_BITS = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal prefix code lengths of at most ``max_bits`` using package-merge.

    Based on Larmore and Hirschberg, "A fast algorithm for optimal length-limited Huffman codes"
    (1990).
    """
    alphabet_size = len(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or alphabet_size > 1 << max_bits:
        raise ValueError(
            f"cannot give {alphabet_size} symbols codes of at most {max_bits} bits"
        )
    if alphabet_size < 2:
        return np.ones(alphabet_size, np.int64)
    frequency_order = np.argsort(counts, kind="stable")
    weights, levels = np.empty(0, np.int64), []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([counts[frequency_order], packages])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        levels.append(order < alphabet_size)
    lengths = np.zeros(alphabet_size, np.int64)
    num_selected = 2 * alphabet_size - 2
    for is_symbol in reversed(levels):
        num_symbols = int(is_symbol[:num_selected].sum())
        lengths[frequency_order[:num_symbols]] += 1
        num_selected = 2 * (num_selected - num_symbols)
    return lengths


class HuffmanCode:
    """A canonical Huffman code, with codes assigned in order of length, then symbol."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((symbols, lengths))
        self._symbols = symbols[order].astype(np.int64)
        self._lengths = lengths[order].astype(np.int64)
        self._width = int(lengths.max(initial=1))

    @cached_property
    def _encoding(self) -> tuple[np.ndarray, np.ndarray]:
        """Lookup tables from symbol to code (left-aligned in a 64-bit word) and code length."""
        table_size = self._symbols.max() + 1
        codes = np.zeros(table_size, np.uint64)
        lengths = np.zeros(table_size, np.uint8)
        table_offsets = sizes_to_offsets(1 << (self._width - self._lengths))[:-1]
        codes[self._symbols] = table_offsets.astype(np.uint64) << np.uint64(
            64 - self._width
        )
        lengths[self._symbols] = self._lengths
        return codes, lengths

    @cached_property
    def _decoding(self) -> np.ndarray:
        """Lookup table from lookahead bits to the next symbol, as ``symbol << 5 | length``."""
        entries = (self._symbols << 5 | self._lengths).astype(np.uint32)
        return np.repeat(entries, 1 << (self._width - self._lengths))

    def encode(self, symbols: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded payload and the bit offset of every ``interval``-th symbol.

        ``symbols`` must not be empty.
        """
        codes, lengths = (table.take(symbols) for table in self._encoding)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        offsets = sizes_to_offsets(lengths)
        starts = offsets[:-1]
        # Each code is packed into the 32-bit word where it starts and may spill into the next.
        packed = np.add.reduceat(
            codes >> (starts & 31).view(np.uint64), runs(starts >> 5)[0]
        )
        words = np.append(packed >> np.uint64(32), np.uint64(0))
        words[1:] |= packed & np.uint64(0xFFFFFFFF)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::interval].copy(),
        )

    def decode(
        self, payload: bytes, checkpoints: np.ndarray, interval: int
    ) -> np.ndarray:
        """Decode ``interval`` symbols from each checkpoint; output past the payload is undefined.

        All checkpoints advance in lockstep, with one table lookup per symbol.
        """
        padded = payload + bytes(interval * self._width // 8 + 8)
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.int64
        )
        table = self._decoding
        bit_offsets = checkpoints.astype(np.int64)
        entries = np.empty((interval, len(bit_offsets)), np.uint32)
        for row in entries:
            lookahead = word_at_byte.take(bit_offsets >> 3) >> (
                32 - self._width - (bit_offsets & 7)
            )
            table.take(lookahead & (len(table) - 1), out=row, mode="clip")
            bit_offsets += row & 31
        return (entries.T >> 5).ravel()
