"""Sliding windows over benchmark items, matched within a single task using prefix filtering."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.arrays import HashIndex, to_list_array, portions, expand_ranges
from martwright.llm.words import Words

HITS_TYPE = "struct<n_words long, hit_words array<long>, item_ids array<string>>"
WINDOW_SCHEMA = (
    "item_id string, words array<binary>, shingles array<long>, width int, needed long"
)

_CANDIDATE_BATCH_SIZE = 1 << 16


class WindowRule(NamedTuple):
    """Window size and shingle width in words, and the fraction of shingles a match requires."""

    size: int
    width: int
    containment: float


class PrefixIndex(NamedTuple):
    """Inverted index of prefix shingles; shingle s has postings ``first[s]:first[s + 1]``."""

    shingles: HashIndex
    first: np.ndarray
    window: np.ndarray
    offset: np.ndarray


class BenchmarkWindows:
    """Sliding word windows over a batch of benchmark items (item_id, text)."""

    def __init__(self, items: pa.RecordBatch | pa.Table, rule: WindowRule):
        size, width, containment = rule
        self._item_ids = pa.array(items["item_id"].to_pylist(), pa.string())
        words = Words(items["text"])
        self._spelled = words.spelled(np.arange(len(words.hashes)))
        sizes = np.minimum(words.counts, size)
        self._item, self._start = expand_ranges(
            words.first[:-1], (words.counts - sizes + 1) * (sizes > 0)
        )
        self._size = sizes[self._item]
        self._width = np.minimum(self._size, width)
        self._n_shingles = self._size - self._width + 1
        self._needed = np.ceil(containment * self._n_shingles - 1e-9).astype(np.int64)

        self._widths = np.unique(self._width).tolist()
        width_at = np.repeat(np.minimum(sizes, width), words.counts)
        self._shingle_at = np.zeros(len(words.hashes), np.uint64)
        for shingle_width in self._widths:
            self._shingle_at[width_at == shingle_width] = words.shingles(shingle_width)[
                width_at == shingle_width
            ]
        self.shingles = HashIndex(self._shingle_at)

    def rows(self) -> pa.RecordBatch:
        """Return one ``WINDOW_SCHEMA`` row per window; a match requires ``needed`` shingles."""
        n_windows = len(self._start)
        word_window_idx, word_idx = expand_ranges(self._start, self._size)
        shingle_window_idx, shingle_idx = expand_ranges(self._start, self._n_shingles)
        return pa.record_batch(
            {
                "item_id": self._item_ids.take(self._item),
                "words": to_list_array(
                    self._spelled.take(word_idx).cast(pa.binary()),
                    word_window_idx,
                    n_windows,
                ),
                "shingles": to_list_array(
                    self._shingle_at[shingle_idx].view(np.int64),
                    shingle_window_idx,
                    n_windows,
                ),
                "width": self._width.astype(np.int32),
                "needed": self._needed,
            }
        )

    def count(self, texts: pa.Array, counts: np.ndarray) -> None:
        """Add each benchmark shingle's frequency in ``texts`` to ``counts`` in place."""
        words = Words(texts)
        for width in self._widths:
            positions, shingle_idx = self.shingles.find(words.shingles(width))
            np.add.at(
                counts,
                shingle_idx[
                    positions + width <= words.first[words.text_of(positions) + 1]
                ],
                1,
            )

    def prefixes(self, counts: np.ndarray) -> PrefixIndex:
        """Index each window's k + 1 rarest shingles, where a match may be missing at most k."""
        frequencies = counts[np.searchsorted(self.shingles.hashes, self._shingle_at)]
        window_idx = [np.empty(0, np.int64)]
        offsets = [np.empty(0, np.int64)]
        for chunk in portions(self._n_shingles, _CANDIDATE_BATCH_SIZE):
            sizes = self._n_shingles[chunk]
            shingle_window_idx, positions = expand_ranges(np.zeros_like(sizes), sizes)
            shingle_window_idx += chunk.start
            order = np.lexsort(
                (
                    frequencies[self._start[shingle_window_idx] + positions],
                    shingle_window_idx,
                )
            )
            in_prefix = (
                positions
                <= self._n_shingles[shingle_window_idx]
                - self._needed[shingle_window_idx]
            )
            window_idx.append(shingle_window_idx[in_prefix])
            offsets.append(positions[order][in_prefix])
        window_idx = np.concatenate(window_idx)
        offsets = np.concatenate(offsets)
        hashes = self._shingle_at[self._start[window_idx] + offsets]
        order = np.argsort(hashes)
        index = HashIndex(hashes)
        posting_starts = np.append(
            np.searchsorted(hashes[order], index.hashes), len(hashes)
        )
        return PrefixIndex(index, posting_starts, window_idx[order], offsets[order])

    def hits(self, texts: pa.Array, prefix_index: PrefixIndex) -> pa.StructArray:
        """Return each text's word count, matched word positions and matched benchmark item ids."""
        words = Words(texts)
        n_items = max(len(self._item_ids), 1)
        is_hit = np.zeros(len(words.hashes), bool)
        pairs = np.empty(0, np.int64)
        for text_idx, starts, window_idx in self._candidates(words, prefix_index):
            is_match = self._contained(words, starts, window_idx)
            is_hit[
                expand_ranges(starts[is_match], self._size[window_idx[is_match]])[1]
            ] = True
            pairs = np.union1d(
                pairs, text_idx[is_match] * n_items + self._item[window_idx[is_match]]
            )
        positions = np.flatnonzero(is_hit)
        hit_text_idx = words.text_of(positions)
        hit_words = to_list_array(
            positions - words.first[hit_text_idx], hit_text_idx, len(texts)
        )
        item_ids = to_list_array(
            self._item_ids.take(pairs % n_items), pairs // n_items, len(texts)
        )
        names = ["n_words", "hit_words", "item_ids"]
        return pa.StructArray.from_arrays([words.counts, hit_words, item_ids], names)

    def _candidates(self, words: Words, prefix_index: PrefixIndex) -> Iterator[tuple]:
        """Yield (text, start word, window) indices of prefix matches whose window fits the text."""
        for width in self._widths:
            positions, shingle_idx = prefix_index.shingles.find(words.shingles(width))
            posting_starts = prefix_index.first[shingle_idx]
            posting_counts = prefix_index.first[shingle_idx + 1] - posting_starts
            for chunk in portions(posting_counts, _CANDIDATE_BATCH_SIZE):
                match_idx, posting_idx = expand_ranges(
                    posting_starts[chunk], posting_counts[chunk]
                )
                match_positions = positions[chunk][match_idx]
                window_idx = prefix_index.window[posting_idx]
                text_idx = words.text_of(match_positions)
                sizes = self._size[window_idx]
                starts = match_positions - prefix_index.offset[posting_idx]
                long_enough = words.counts[text_idx] >= sizes
                in_bounds = (starts >= words.first[text_idx]) & (
                    starts + sizes <= words.first[text_idx + 1]
                )
                if (is_candidate := long_enough & in_bounds).any():
                    yield text_idx[is_candidate], starts[is_candidate], window_idx[
                        is_candidate
                    ]

    def _contained(
        self, words: Words, starts: np.ndarray, window_idx: np.ndarray
    ) -> np.ndarray:
        """Check which candidates meet the containment threshold, using exact word comparison."""
        candidate_idx, offsets = expand_ranges(
            np.zeros_like(starts), self._size[window_idx]
        )
        word_window_idx = window_idx[candidate_idx]
        expected = self._spelled.take(self._start[word_window_idx] + offsets)
        is_word_match = pc.equal(
            words.spelled(starts[candidate_idx] + offsets), expected
        )
        mismatches = np.append(
            0, np.cumsum(~is_word_match.to_numpy(zero_copy_only=False))
        )
        shingle_idx = np.flatnonzero(offsets < self._n_shingles[word_window_idx])
        is_shingle_match = (
            mismatches[shingle_idx + self._width[word_window_idx[shingle_idx]]]
            == mismatches[shingle_idx]
        )
        match_counts = np.bincount(
            candidate_idx[shingle_idx[is_shingle_match]], minlength=len(window_idx)
        )
        return match_counts >= self._needed[window_idx]
