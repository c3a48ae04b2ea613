"""Maximal repeat detection with an enhanced suffix array, and text segmentation to distribute it.

A *window* is ``min_length`` consecutive bytes, and its *anchor* (minimizer) is the minimum hash of
its short substrings. Equal windows have equal anchors, so suffixes with different anchors never
share a ``min_length``-byte prefix, and each anchor's suffixes can be sorted and scanned
independently. Adjacent windows usually share an anchor; a run of them forms a *segment*, which
stores their bytes only once.

The scan follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix
arrays" (2004).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    portions,
    expand_ranges,
    runs,
)

_MAX_ANCHOR_BYTES = 32
_OCCURRENCE_BATCH_SIZE = 1 << 16
# Sentinel for a suffix with no preceding byte, or an interval whose preceding bytes differ.
_LEFT_DIVERSE = -1


class Segments(NamedTuple):
    """Text ranges, by text index and byte offset, that contain each window exactly once."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray


class RepeatGroups(NamedTuple):
    """A batch of repeats and their occurrences.

    Each repeat has a ``length`` and an ``earliest`` offset. Each occurrence has a repeat index
    (``group``) and an offset (``place``).
    """

    length: np.ndarray
    earliest: np.ndarray
    group: np.ndarray
    place: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Segments:
    """Split texts wherever the anchor changes. Segments are shorter than ``2 * min_length``."""
    anchor_length = min(max(min_length // 3, 8), _MAX_ANCHOR_BYTES)
    hashes_per_window = min_length - anchor_length + 1
    hashes = _hash_substrings(data, anchor_length)
    anchors = _widen_windows(hashes, 1, hashes_per_window, np.minimum)
    start_limits = np.maximum(offsets[1:] - min_length + 1, offsets[:-1])

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(anchors)] = anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[start_limits] = True
    # Also split a run where its anchor first leaves the window. If the run continues, the anchor
    # recurs in it and a window may too. This gives every repeated window's anchor two segments.
    anchor_starts = np.flatnonzero(hashes[: len(anchors)] == anchors)
    first_in_run = runs(
        np.searchsorted(np.flatnonzero(is_boundary), anchor_starts, "right")
    )[0]
    is_boundary[anchor_starts[first_in_run] + 1] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    # The anchor never changes in periodic text, so split long runs into several segments.
    segment_counts = np.where(
        bounds[:-1] < start_limits[text_idx],
        -(-np.diff(bounds) // hashes_per_window),
        0,
    )
    run, segment_idx = expand_ranges(np.zeros_like(segment_counts), segment_counts)
    start = bounds[run] + segment_idx * hashes_per_window
    length = np.minimum(bounds[run + 1] - start, hashes_per_window) + min_length - 1
    return Segments(
        text_idx[run],
        start - offsets[text_idx[run]],
        length,
        anchors[start].view(np.int64),
    )


def find_maximal_repeats(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Iterator[RepeatGroups]:
    """Yield the strings' maximal repeats of at least ``min_length`` bytes, in bounded batches.

    A repeat is maximal if it cannot be extended left or right by the same byte in all occurrences.
    """
    string_idx, starts = expand_ranges(
        offsets[:-1], (np.diff(offsets) - min_length + 1).clip(min=0)
    )
    prev_bytes = np.where(
        starts == offsets[string_idx], _LEFT_DIVERSE, data[starts - 1].astype(np.int16)
    )
    candidates = _select_candidate_suffixes(
        _hash_substrings(data, min_length)[starts], prev_bytes
    )
    if not len(candidates):
        return

    content = data.tobytes()
    bounds = zip(
        starts[candidates].tolist(), offsets[string_idx[candidates] + 1].tolist()
    )
    suffixes = [content[start:end] for start, end in bounds]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    suffix_array = starts[candidates[order]]
    prev_bytes = prev_bytes[candidates[order]]
    lcp = _compute_lcp_array([suffixes[i] for i in order])
    lcp[lcp < min_length] = 0

    intervals = find_left_diverse_intervals(lcp.tolist(), prev_bytes.tolist())
    lengths, first, last = np.fromiter(intervals, np.dtype((np.int64, 3))).T
    sizes = last - first + 1
    for chunk in portions(sizes, _OCCURRENCE_BATCH_SIZE):
        group, rank = expand_ranges(first[chunk], sizes[chunk])
        earliest = np.minimum.reduceat(
            suffix_array[rank], sizes_to_offsets(sizes[chunk])[:-1]
        )
        yield RepeatGroups(lengths[chunk], earliest, group, suffix_array[rank])


def find_left_diverse_intervals(
    lcp: list[int], prev_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (prefix length, first, last) for each LCP interval that cannot be extended left.

    ``lcp[i]`` is the longest common prefix length of sorted suffixes i and i + 1, or 0 for the last
    suffix. The stack holds the open intervals, which form a path from the root of the interval
    tree. Each tracks the byte preceding all its suffixes so far and propagates it to its parent
    when popped.
    """
    stack = [[0, 0, _LEFT_DIVERSE]]
    for last, (depth, prev_byte) in enumerate(zip(lcp, prev_bytes)):
        first = last
        while depth <= stack[-1][0]:
            if stack[-1][2] != prev_byte:
                stack[-1][2] = _LEFT_DIVERSE
            if depth == stack[-1][0]:
                break
            length, first, prev_byte = stack.pop()
            if prev_byte == _LEFT_DIVERSE:
                yield length, first, last
        else:
            stack.append([depth, first, prev_byte])


def _select_candidate_suffixes(
    window_hashes: np.ndarray, prev_bytes: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes whose first window is repeated and left-diverse.

    Only these suffixes can start a maximal repeat.
    """
    order = np.argsort(window_hashes)
    starts, sizes = runs(window_hashes[order])
    min_byte, max_byte = (
        ufunc.reduceat(prev_bytes[order], starts) for ufunc in (np.minimum, np.maximum)
    )
    return order[
        np.repeat(
            (sizes > 1) & ((min_byte != max_byte) | (min_byte == _LEFT_DIVERSE)), sizes
        )
    ]


def _compute_lcp_array(suffixes: list[bytes]) -> np.ndarray:
    lengths = np.array([len(suffix) for suffix in suffixes])
    padded = (
        np.array(suffixes, f"S{lengths.max() + 1}")
        .view(np.uint8)
        .reshape(len(suffixes), -1)
    )
    mismatch = padded[:-1] != padded[1:]
    mismatch[:, -1] = True
    return np.append(
        np.minimum(mismatch.argmax(axis=1), np.minimum(lengths[:-1], lengths[1:])), 0
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes. ``length`` must be at least 8."""
    if len(data) < length:
        return np.empty(0, np.uint64)
    hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    return _mix_hashes(
        _widen_windows(hashes, 8, length, lambda head, tail: _mix_hashes(head) + tail)
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    mixed = hashes * GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
