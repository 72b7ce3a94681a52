"""A compressed word-level FM-index for one shard, with queries vectorised across sequences."""

from functools import cache

import numpy as np

from foldcast.llm.words import lengths_to_offsets

# Terminates every sequence. Word ids start at 1.
SEPARATOR = 0

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with a cumulative popcount per 64-bit word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros(len(bits) // 64 * 64 + 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.counts = lengths_to_offsets(np.bitwise_count(self.words)).astype(np.int32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        low_bits = self.words.take(word_index) & _LOW_BIT_MASKS.take(positions & 63)
        return np.add(
            self.counts.take(word_index), np.bitwise_count(low_bits), dtype=np.int64
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level, using about log2(alphabet) bits per symbol.

    Uses the wavelet matrix layout: each level's nodes are concatenated, left children first
    (Claude and Navarro, 2012).
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self.levels = []
        for bit in range((alphabet_size - 1).bit_length()):
            is_right = (symbols & (1 << bit)) != 0
            self.levels.append(
                (BitVector(is_right), len(is_right) - np.count_nonzero(is_right))
            )
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
        self.leaves = self._descend(
            np.arange(alphabet_size), np.zeros(alphabet_size, np.int64)
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        for bit, (bit_vector, n_zeros) in enumerate(self.levels):
            ones_before = bit_vector.rank(positions)
            positions = positions - ones_before
            positions += (n_zeros + ones_before - positions) * ((symbols >> bit) & 1)
        return positions

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        return self._descend(symbols, positions) - self.leaves[symbols]


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by their first ``depth`` symbols, using prefix doubling."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks << 32
        keys[: max(len(text) - step, 0)] += ranks[step:] + 1
        order = np.argsort(keys)
        prefix_length = prefix_length + step
        if prefix_length == depth:
            return order
        keys = keys[order]
        ranks[order] = lengths_to_offsets(keys[1:] != keys[:-1])


class FMIndex:
    """An index of ``SEPARATOR``-terminated sequences, for matches of up to ``depth`` symbols.

    Stores the Burrows-Wheeler transform as a wavelet tree, a longest common prefix (LCP) array with
    one byte per row, and a sampled suffix array holding only the first occurrence of each distinct
    n-gram of ``depth`` symbols. The text itself is not stored.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        if not 0 < depth < 256:
            raise ValueError("The depth must be from 1 to 255")
        self.depth, self.size = depth, len(text)
        suffixes = _build_suffix_array(text, depth)
        self.smaller = lengths_to_offsets(np.bincount(text))
        self.transform = WaveletTree(text[suffixes - 1], len(self.smaller) - 1)

        padded = np.append(text, np.full(depth, SEPARATOR, text.dtype))
        self.shared = np.zeros(self.size + 1, np.uint8)
        is_complete = np.ones(self.size, bool)
        matches_previous = np.ones(self.size - 1, bool)
        for step in range(depth):
            column = padded[step:].take(suffixes)
            is_complete &= column != SEPARATOR
            matches_previous &= (column[1:] == column[:-1]) & is_complete[1:]
            self.shared[1:-1] += matches_previous
        is_group_start = self.shared[:-1] < depth
        self.sampled = BitVector(is_group_start & is_complete)
        first_positions = np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
        self.samples = first_positions[is_complete[is_group_start]].astype(np.int32)

    def matching_statistics(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match at every position of ``SEPARATOR``-terminated query sequences.

        Returns the match lengths, capped at ``depth``, and each match's first position in the
        indexed text (-1 for matches shorter than ``depth``). Each sequence is scanned once with
        backward search. A match that cannot be extended by the next symbol is truncated on the
        right until it can.
        """
        lengths = np.zeros(len(queries), np.int64)
        source_positions = np.full(len(queries), -1)
        ends = np.flatnonzero(queries == SEPARATOR)
        cursors = ends[queries[ends - 1] != SEPARATOR] - 1
        ranges = np.repeat([[0], [self.size]], len(cursors), axis=1)
        length = np.zeros_like(cursors)

        @cache
        def lcp_boundaries(prefix_len: int) -> np.ndarray:
            return (
                np.flatnonzero(self.shared < prefix_len)
                if prefix_len
                else np.array([0, self.size])
            )

        while len(cursors):
            in_alphabet = queries[cursors] < len(self.smaller) - 1
            symbols = np.where(in_alphabet, queries[cursors], SEPARATOR).astype(
                np.int64
            )
            next_ranges = self.smaller[symbols] + self.transform.rank(symbols, ranges)
            extended = in_alphabet & (next_ranges[0] < next_ranges[1])
            ranges = np.where(extended, next_ranges, ranges)
            length = length + extended
            resolved = extended | (length == 0)
            at_max_depth = length == self.depth
            lengths[cursors] = length
            source_positions[cursors[at_max_depth]] = self.samples[
                self.sampled.rank(ranges[0, at_max_depth])
            ]

            parent_length = np.maximum(self.shared[ranges[0]], self.shared[ranges[1]])
            length = np.where(resolved, length - at_max_depth, parent_length)
            truncated = np.flatnonzero(at_max_depth | ~resolved)
            for prefix_len in np.flatnonzero(np.bincount(length[truncated])).tolist():
                selected = truncated[length[truncated] == prefix_len]
                upper = np.searchsorted(
                    lcp_boundaries(prefix_len), ranges[0, selected], side="right"
                )
                ranges[:, selected] = (
                    lcp_boundaries(prefix_len)[upper - 1],
                    lcp_boundaries(prefix_len)[upper],
                )
            cursors = cursors - resolved
            active = queries[cursors] != SEPARATOR
            cursors = cursors[active]
            ranges = ranges.compress(active, axis=1)
            length = length[active]
        return lengths, source_positions
