"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20
_WHITESPACE = b" \t\n\v\f\r"
_PUNCTUATION = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that define word boundaries by mapping delimiters to spaces.
CASE_SENSITIVE_TABLE = bytes.maketrans(_WHITESPACE, b" " * len(_WHITESPACE))
LOWERCASE_TABLE = CASE_SENSITIVE_TABLE.lower()
ALPHANUMERIC_TABLE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)).lower()

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open intervals. Adjacent intervals are not merged."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_boundary = starts[1:] >= max_ends[:-1]
    return starts[np.r_[True, is_boundary]], max_ends[np.r_[is_boundary, True]]


@dataclass(frozen=True)
class TokenizedBatch:
    """The words of a batch of texts, indexed consecutively across the batch.

    ``data`` holds the translated UTF-8 bytes. ``starts`` and ``ends`` are the byte offsets of the
    words, and ``origins`` the start offsets of the texts. Text ``i`` contains the word indices
    from ``firsts[i]`` up to, but excluding, ``firsts[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    firsts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def owners(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.firsts, word_idx, side="right") - 1

    def packed(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[offsets] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            self.packed(self.starts, lengths)
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        if len(long_idx := np.flatnonzero(lengths > 8)):
            extra_chunks = (lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, extra_chunks)
            offsets = 8 * concat_ranges(np.ones_like(long_idx), extra_chunks)
            chunks = self.packed(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            chunks = mix64(chunks - offsets.view(np.uint64) * GOLDEN_RATIO_64)
            hashes[long_idx] = mix64(
                hashes[long_idx]
                + np.add.reduceat(chunks, lengths_to_offsets(extra_chunks)[:-1])
            )
        return hashes

    def phrase_hashes(self, start_idx: np.ndarray, end_idx: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each half-open word range."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[end_idx] - prefix_sums[start_idx]) * inverse_powers[start_idx]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(num_words, GOLDEN_RATIO_64).cumprod(),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.full(num_words + 1, _GOLDEN_RATIO_INVERSE).cumprod()

    def spellings(self) -> pa.LargeBinaryArray:
        """Return the translated bytes of each word as an Arrow array."""
        offsets = lengths_to_offsets(self.ends - self.starts)
        word_bytes = self.data[self.data != _SPACE]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def character_spans(
        self, start_idx: np.ndarray, end_idx: np.ndarray
    ) -> pa.ListArray:
        """Convert sorted word ranges to per-text lists of ``start``/``end`` code point offsets."""
        text_idx = self.owners(start_idx)
        continuation_offsets = np.flatnonzero(self.data.view(np.int8) < -0x40)

        def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
            return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

        text_starts = to_char_offsets(self.origins[text_idx])
        bounds = [
            to_char_offsets(offsets) - text_starts
            for offsets in (self.starts[start_idx], self.ends[end_idx - 1])
        ]
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(self.firsts))).astype(np.int32),
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
        )


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedBatch:
    """Split each text into words. Null texts are treated as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(empty, texts, space)
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    content = padded.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    data = np.frombuffer(content.translate(translation_table) + b" " * 8, np.uint8)
    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    ends = boundaries[1::2] + 1
    return TokenizedBatch(
        data, starts, ends, offsets[:-1] + 1, np.searchsorted(starts, offsets)
    )
