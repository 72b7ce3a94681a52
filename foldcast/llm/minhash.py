"""Shingle sets and MinHash signatures: the executor-side logic of near-deduplication."""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from foldcast.llm.words import (
    GOLDEN_RATIO_64,
    LOWERCASE_TABLE,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)

# Number of shingles hashed at a time, so that the intermediate products fit in the CPU cache.
_STRIDE = 256


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over shingles of ``width`` words, with a Jaccard threshold of ``percent``.

    Each band has ``rows`` minhashes. The number of bands and the minimum signature agreement are
    chosen so that each filter has a false negative rate of at most ``miss_rate`` for a pair exactly
    at the threshold.
    """

    percent: int = 80
    width: int = 5
    rows: int = 6
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError(
                "Need a percent from 1 to 100 and a miss rate between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        """The number of LSH bands."""
        band_miss_prob = 1 - (self.percent / 100) ** self.rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching minhashes a candidate pair needs to be verified."""
        n_hashes = self.bands * self.rows
        threshold = self.percent / 100
        if threshold == 1:
            return n_hashes
        log_odds = math.log(threshold / (1 - threshold))
        log_p_zero = n_hashes * math.log(1 - threshold)
        pmf = (
            math.exp(math.log(math.comb(n_hashes, n)) + n * log_odds + log_p_zero)
            for n in range(n_hashes)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    @cached_property
    def _coefficients(self) -> np.ndarray:
        shape = (2, self.bands * self.rows)
        return np.random.default_rng(self.seed).integers(
            2**64, size=shape, dtype=np.uint64
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text.

        A text shorter than ``width`` words is a single shingle, and a text without words has none.
        """
        words = split_words(texts, LOWERCASE_TABLE)
        counts = np.maximum(words.counts - self.width + 1, words.counts > 0)
        starts = concat_ranges(words.firsts[:-1], counts)
        ends = np.minimum(starts + self.width, np.repeat(words.firsts[1:], counts))
        hashes = words.phrase_hashes(starts, ends)
        sets = []
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            shingles = np.sort(hashes[start:stop])
            is_first = np.ones(stop - start, bool)
            np.not_equal(shingles[1:], shingles[:-1], out=is_first[1:])
            sets.append(shingles[is_first])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set, using multiply-add-shift hash functions."""
        multipliers, offsets = self._coefficients
        minhashes = np.full((len(sets), len(multipliers)), 2**64 - 1, np.uint64)
        for signature, shingles in zip(minhashes, sets):
            keys = (shingles >> 32)[:, None]
            for start in range(0, len(keys), _STRIDE):
                hashed = keys[start : start + _STRIDE] * multipliers
                hashed += offsets
                np.minimum(signature, hashed.min(axis=0), out=signature)
        return (minhashes >> 32).astype(np.uint32)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key per signature and band, salted so that bands do not share buckets."""
        keys = np.arange(self.bands, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = mix64(keys + signatures[:, row :: self.rows])
        return keys.view(np.int64)

    def unite(
        self, texts: pa.Array, labels: np.ndarray, sides: np.ndarray
    ) -> np.ndarray:
        """Merge the clusters of near-duplicate texts, assigning each cluster its lowest label.

        Texts with equal labels start in the same cluster. A pair must share a bucket, have enough
        matching minhashes, and then pass an exact Jaccard check. Pairs already in the same cluster
        are skipped, so a large group of near-duplicates takes linear time. If ``sides`` has more
        than one distinct value, only pairs from different sides are compared.
        """
        sets = self.shingle_sets(texts)
        labels = labels.copy()
        signatures = self.signatures(sets)
        buckets = self.buckets(signatures)
        sizes = np.array([len(shingles) for shingles in sets])
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        offsets = lengths_to_offsets(sizes)
        in_current = np.zeros(len(unique_shingles), bool)
        if (sides == sides[0]).all():
            sides = np.arange(len(sets))
        for i in range(len(sets)):
            candidates = np.flatnonzero((sides > sides[i]) & (labels != labels[i]))
            candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
            agreement = (signatures[candidates] == signatures[i]).sum(axis=1)
            if (
                not len(candidates := candidates[agreement >= self.least_agreement])
                or not sizes[i]
            ):
                continue
            current_ids = shingle_ids[offsets[i] : offsets[i + 1]]
            in_current[current_ids] = True
            is_shared = in_current[
                shingle_ids[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_current[current_ids] = False
            n_shared = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * n_shared
                >= self.percent * (sizes[i] + sizes[candidates] - n_shared)
            ]
            merged_labels = np.append(labels[matches], labels[i])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels
