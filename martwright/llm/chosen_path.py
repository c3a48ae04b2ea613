"""The task-local part of the Chosen Path set similarity search.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). A set is
embedded as 128 MinHash values. A bucket of sets is split by sampling ``1 / threshold`` signature
positions and regrouping the sets by their value at each, so that a pair at the threshold shares
one sub-bucket on average, and less similar pairs are eventually separated. A bucket's *path* is
the hash of the values chosen so far.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import (
    to_list_array,
    matrix_to_binary_array,
    mix64,
    portions,
    expand_ranges,
    runs,
)
from martwright.llm.words import Words

NUM_MINHASHES = 128
# Buckets near the root are always large, so the first splits skip the bucket size check.
MIN_DEPTH = 3
MAX_DEPTH = 12
SMALL_BUCKET_SIZE = 32

EMBEDDING_TYPE = "struct<sketch binary, paths array<long>>"

_PERMUTATIONS = mix64(np.arange(NUM_MINHASHES)).astype(np.uint32) | 1
_PAIR_BATCH_SIZE = 1 << 15


class ChosenPathSearch:
    """Similarity search that finds a pair at ``threshold`` with probability at least ``recall``.

    Uses enough repetitions to meet that target even when buckets are split to ``MAX_DEPTH``.
    """

    def __init__(self, threshold: float, recall: float):
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
        self._branches, self._extra_branch = divmod(1 / threshold, 1)
        match_counts = np.arange(NUM_MINHASHES + 1)
        binomial_coeffs = np.array(
            [float(math.comb(NUM_MINHASHES, count)) for count in match_counts]
        )
        pmf = (
            binomial_coeffs
            * threshold**match_counts
            * (1 - threshold) ** (NUM_MINHASHES - match_counts)
        )
        # Allocate 10% of the false negative budget to the sketch comparison.
        self.min_agreement = int(
            np.searchsorted(np.cumsum(pmf), (1 - recall) / 10, "right")
        )
        miss_prob = np.where(
            match_counts < self.min_agreement,
            1,
            self._dies_out(match_counts / NUM_MINHASHES),
        )
        self.runs = 1
        while pmf @ miss_prob**self.runs > 1 - recall:
            self.runs += 1

    def _dies_out(self, similarity: np.ndarray) -> np.ndarray:
        """Return the probability that a pair shares no bucket at ``MAX_DEPTH`` in a single run."""
        miss_prob = np.zeros_like(similarity)
        for _ in range(MAX_DEPTH):
            branch_miss_prob = 1 - similarity * (1 - miss_prob)
            miss_prob = branch_miss_prob**self._branches * (
                1 - self._extra_branch * (1 - branch_miss_prob)
            )
        return miss_prob

    def embed(self, texts: pa.Array, shingle_width: int) -> pa.StructArray:
        """Return each text's sketch (one byte per MinHash) and bucket paths at ``MIN_DEPTH``."""
        text_indices, shingles = Words(texts).shingles_by_text(shingle_width)
        starts, _ = runs(text_indices)
        nonempty_rows = text_indices[starts]
        shingles = shingles.astype(np.uint32)
        signatures = np.zeros((len(texts), NUM_MINHASHES), np.uint32)
        for position, multiplier in enumerate(_PERMUTATIONS):
            signatures[nonempty_rows, position] = np.minimum.reduceat(
                shingles * multiplier, starts
            )
        members = np.repeat(nonempty_rows, self.runs)
        paths = np.tile(mix64(np.arange(self.runs)), len(nonempty_rows))
        for _ in range(MIN_DEPTH):
            parents, paths = self.split(signatures, members, paths)
            members = members[parents]
        sketches = matrix_to_binary_array(mix64(signatures).astype(np.uint8))
        buckets = to_list_array(paths.view(np.int64), members, len(texts))
        return pa.StructArray.from_arrays([sketches, buckets], ["sketch", "paths"])

    def split(
        self, signatures: np.ndarray, members: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Split buckets one level deeper and return each new entry's parent index and path."""
        branch_counts = int(self._branches) + (
            mix64(paths) / 2.0**64 < self._extra_branch
        )
        parents, branches = expand_ranges(np.ones(len(paths), np.int64), branch_counts)
        branch_hashes = mix64(paths[parents] + branches.astype(np.uint64))
        minhashes = signatures[
            members[parents], (branch_hashes % NUM_MINHASHES).astype(np.int64)
        ]
        return parents, mix64(branch_hashes ^ minhashes)

    def candidates(
        self, sketches: np.ndarray, paths: np.ndarray, depths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Recursively split complete buckets, yielding enough pairs to connect similar rows.

        Rows that match their bucket's first row (the pivot) are connected through it and need no
        pairwise comparison. A bucket therefore counts as small once few non-matching rows remain,
        and a cluster of near-duplicates, which no split would shrink, takes linear time.
        """
        members = np.argsort(sketches[:, :8].copy().view(np.uint64).ravel())
        paths, depths = paths[members], depths[members]
        while len(members):
            order = np.argsort(paths, kind="stable")
            members = members[order]
            paths = paths[order]
            depths = depths[order]
            starts, sizes = runs(paths)
            bucket_start = np.repeat(starts, sizes)
            bucket_size = np.repeat(sizes, sizes)
            matches_pivot = self.agree(
                sketches[members], sketches[members[bucket_start]]
            )
            yield members[matches_pivot], members[bucket_start[matches_pivot]]

            num_unmatched = np.repeat(
                np.add.reduceat(~matches_pivot, starts, dtype=np.int64), sizes
            )
            is_leaf = (num_unmatched <= SMALL_BUCKET_SIZE) | (depths >= MAX_DEPTH)
            probes = np.flatnonzero(is_leaf & ~matches_pivot)
            for batch in portions(bucket_size[probes], _PAIR_BATCH_SIZE):
                probe_indices, candidate_indices = expand_ranges(
                    bucket_start[probes[batch]], bucket_size[probes[batch]]
                )
                left = members[probes[batch][probe_indices]]
                right = members[candidate_indices]
                is_similar = self.agree(
                    sketches.take(left, axis=0), sketches.take(right, axis=0)
                )
                yield left[is_similar], right[is_similar]

            parents, paths = self.split(sketches, members[~is_leaf], paths[~is_leaf])
            members = members[~is_leaf][parents]
            depths = depths[~is_leaf][parents] + 1

    def agree(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the sketch pairs that match in at least ``min_agreement`` positions."""
        return (left == right).view(np.uint8).sum(
            axis=1, dtype=np.uint8
        ) >= self.min_agreement
