"""Detect license notices anywhere in a text using MinHash LSH over sliding windows.

Templates are grouped by length. For each group, a text is scanned in windows twice as long as the
group's templates with 50% overlap, so every notice falls entirely within some window. A window's
MinHash bands retrieve candidate templates, which are verified by exact containment: the fraction
of a template's shingles present in the window.

A window that meets the containment threshold has a known minimum Jaccard similarity with the
template. The number of bands is derived from that bound to reach the target collision probability.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, col, sort_array

from martwright.llm.arrays import HashIndex, mix64, expand_ranges, runs
from martwright.llm.frames import broadcast, apply_text_udf
from martwright.llm.license_templates import TEMPLATES
from martwright.llm.words import Words

ROWS_PER_BAND = 2
MAX_TEMPLATE_BYTES = 16 << 20

_MATCHES_TYPE = (
    "array<struct<license string, start long, end long, containment double>>"
)
_MATCHES = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "containment": pa.float64(),
        }
    )
)


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.8,
    shingle_words: int = 3,
    collision_probability: float = 0.9999,
) -> DataFrame:
    """Add ``license_matches`` (license, start, end, containment) and their distinct ``licenses``.

    ``templates`` maps each license to its template texts. They are broadcast, so their total size
    is limited to ``MAX_TEMPLATE_BYTES``. A match has at least the fraction ``containment`` of a
    template's shingles within one window, and is found with at least ``collision_probability``.
    Case and punctuation are ignored. Positions are UTF-8 byte offsets. When matches overlap, the
    one with the highest score (matched minus missing shingles) is reported; ties are broken by
    position, then name.

    A null or empty text has no matches. Rows are scanned independently, without a shuffle. Existing
    columns with either output name are replaced.
    """
    index = LicenseIndex(templates, containment, shingle_words, collision_probability)
    broadcast_index = broadcast(docs.sparkSession, index)
    matches = apply_text_udf(
        lambda texts: broadcast_index.value.scan(texts), _MATCHES_TYPE
    )
    license_names = sort_array(array_distinct(col("license_matches")["license"]))
    return docs.withColumn("license_matches", matches).withColumn(
        "licenses", license_names
    )


def compute_band_count(similarity: float, probability: float) -> int:
    """Return the band count at which sets of Jaccard ``similarity`` collide with ``probability``."""
    return math.ceil(
        math.log(1 - probability) / math.log(1 - similarity**ROWS_PER_BAND)
    )


class _Template(NamedTuple):
    license: str
    hashes: np.ndarray
    shingles: frozenset[tuple[bytes, ...]]
    needed: int


class _Match(NamedTuple):
    shortfall: int
    start: int
    end: int
    license: str
    containment: float


class _BandIndex:
    """LSH band index for templates of at most ``stride`` shingles."""

    def __init__(self, templates: list[_Template], stride: int, probability: float):
        self.templates, self.stride = templates, stride
        self.least_needed = min(template.needed for template in templates)
        self.shingles = HashIndex(
            np.concatenate([template.hashes for template in templates])
        )
        min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        hash_count = ROWS_PER_BAND * compute_band_count(min_similarity, probability)
        self._multipliers = mix64(np.arange(hash_count)) | 1
        keys = np.array([self._band_keys(template.hashes) for template in templates])
        order = np.argsort(keys, axis=None)
        self._keys = keys.ravel()[order]
        self._owners = order // keys.shape[1]

    def _band_keys(self, shingles: np.ndarray) -> np.ndarray:
        signature = (shingles[:, None] * self._multipliers).min(axis=0)
        return mix64(signature).reshape(ROWS_PER_BAND, -1).sum(axis=0)

    def retrieve(self, shingles: np.ndarray) -> list[_Template]:
        """Return the templates that share at least one band with a window."""
        keys = self._band_keys(shingles)
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        return [
            self.templates[i]
            for i in set(self._owners[expand_ranges(starts, ends - starts)[1]])
        ]


class LicenseIndex:
    """License templates, indexed for scanning."""

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        containment: float,
        width: int,
        probability: float,
    ):
        if not (0 < containment <= 1 and 0 < probability < 1):
            raise ValueError(
                "containment must be in (0, 1], and the probability in (0, 1)"
            )
        encoded_templates = [
            (name, text.encode()) for name, texts in templates.items() for text in texts
        ]
        if sum(len(text) for _, text in encoded_templates) > MAX_TEMPLATE_BYTES:
            raise ValueError(
                "too many templates for one scan; divide them between several"
            )
        self._width = width
        by_stride = defaultdict(list)
        all_hashes = [np.empty(0, np.uint64)]
        for name, text in encoded_templates:
            words = Words(pa.array([text]))
            if words.counts[0] < width:
                raise ValueError(f"a template of {name} has fewer than {width} words")
            hashes = words.shingles_by_text(width)[1]
            shingles = frozenset(self._spelled(words, 0, len(hashes)))
            min_overlap = math.ceil(containment * len(shingles) - 1e-9)
            template = _Template(name, hashes, shingles, min_overlap)
            by_stride[1 << (len(hashes) - 1).bit_length()].append(template)
            all_hashes.append(hashes)
        self._groups = [
            _BandIndex(group, stride, probability)
            for stride, group in by_stride.items()
        ]
        self._shingles = HashIndex(np.concatenate(all_hashes))

    def scan(self, texts: pa.Array) -> pa.ListArray:
        """Return the license matches of each text, ordered by position."""
        words, matches = Words(texts), defaultdict(set)
        hashes = words.shingles(self._width)
        hit_positions = self._shingles.find(hashes)[0]
        for group in self._groups:
            positions = hit_positions[group.shingles.find(hashes[hit_positions])[0]]
            for text_id, start, end in self._windows(words, positions, group):
                candidates = group.retrieve(hashes[start:end])
                matches[text_id].update(
                    self._verified(words, text_id, start, end, candidates)
                )
        return pa.array(
            [
                _resolve_overlaps(matches.get(text_id, ()))
                for text_id in range(len(texts))
            ],
            _MATCHES,
        )

    def _windows(
        self, words: Words, positions: np.ndarray, group: _BandIndex
    ) -> Iterator[tuple]:
        """Return (text_id, start, end) for each of a group's windows that could pass verification.

        A window is pruned if it has fewer of the group's shingles than any one template requires.
        """
        text_starts = words.first[words.text_of(positions)]
        aligned = positions - (positions - text_starts) % group.stride
        starts = np.sort(
            np.concatenate([aligned, (aligned - group.stride)[aligned > text_starts]])
        )
        run_starts, hit_counts = runs(starts)
        starts = starts[run_starts[hit_counts >= group.least_needed]]
        text_ids = words.text_of(starts)
        ends = np.minimum(
            starts + 2 * group.stride, words.first[text_ids + 1] - self._width + 1
        )
        return zip(
            *(column[starts < ends].tolist() for column in (text_ids, starts, ends))
        )

    def _spelled(self, words: Words, start: int, end: int) -> list[tuple[bytes, ...]]:
        tokens = words.spelled(np.arange(start, end + self._width - 1)).to_pylist()
        return list(zip(*(tokens[offset:] for offset in range(self._width))))

    def _verified(
        self,
        words: Words,
        text_id: int,
        start: int,
        end: int,
        templates: list[_Template],
    ) -> Iterator[_Match]:
        shingles = self._spelled(words, start, end)
        text_offset = words.origins[text_id]
        for template in templates:
            overlap = len(template.shingles.intersection(shingles))
            size = len(template.shingles)
            if overlap >= template.needed:
                positions = [
                    i
                    for i, shingle in enumerate(shingles, start)
                    if shingle in template.shingles
                ]
                start_byte = words.starts[positions[0]]
                end_byte = words.ends[positions[-1] + self._width - 1]
                span = int(start_byte - text_offset), int(end_byte - text_offset)
                yield _Match(
                    size - 2 * overlap, *span, template.license, overlap / size
                )


def _resolve_overlaps(matches: Iterable[_Match]) -> list[tuple]:
    """Greedily select the best non-overlapping matches and return them ordered by position."""
    selected = []
    covered = bytearray(max((match.end for match in matches), default=0))
    for _, start, end, name, containment in sorted(matches):
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            selected.append((name, start, end, containment))
    return sorted(selected, key=lambda match: match[1])
