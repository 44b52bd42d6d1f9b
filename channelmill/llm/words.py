"""Vectorised word hashing, shingling and MinHash signatures for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from channelmill.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    sum_lists,
    mix64,
    owners,
    ranges,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Maps lowercase letters that do not round-trip through uppercase to equivalents of the same byte length that do.
_CASE_FOLDS = {"ß": "ss", "ς": "σ"}


def is_not_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 32) & (data - 9 > 4)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 letter bytes: ASCII letters and all non-ASCII except two punctuation and symbol ranges."""
    mask = ((data | 32) - 97 < 26) | (data > 127)
    for lead_byte, length in (
        (0xC2, 2),
        (0xE2, 3),
    ):  # U+0080 to U+00BF and U+2000 to U+2FFF
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(length)] = False
    return mask


def _hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte blocks. Most words fit in the first block."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * _HASH_BASE
    )

    long_words = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_words] - 1) // 8
    word_index = np.repeat(long_words, extra_block_counts)
    offset = 8 * ranges(1, extra_block_counts)
    extra_blocks = (
        uint64_view[starts[word_index] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_index] - offset, 8)]
    )
    hashes[long_words] += sum_lists(
        mix64(extra_blocks + offset.view(np.uint64) * _HASH_BASE),
        lengths_to_offsets(extra_block_counts),
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Hashed words for a batch of texts. Text ``i`` covers the word indices ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    byte_starts: np.ndarray
    byte_ends: np.ndarray

    @classmethod
    def split(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Split each text into words, one per contiguous run of bytes selected by ``word_mask``."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask > continues_word[:-1])
        ends = np.flatnonzero(word_mask > continues_word[1:]) + 1
        return cls(
            _hash_bytes(data, starts, ends - starts),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalisation."""
        data, offsets = get_bytes_and_offsets(texts)
        return cls.split(data, offsets, is_not_space(data))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Split texts into case-folded runs of letters and digits, dropping punctuation."""
        data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
        folded = data.tobytes()
        for letter, replacement in _CASE_FOLDS.items():
            folded = folded.replace(letter.encode(), replacement.encode())
        data = np.frombuffer(folded, np.uint8)
        return cls.split(data, offsets, is_letter(data) | (data - 48 < 10))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def char_positions(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's start and end offsets within its source text, in code points."""
        data, text_offsets = get_bytes_and_offsets(texts)
        char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
        text_start = char_offsets[text_offsets][owners(self.bounds)]
        return (
            char_offsets[self.byte_starts] - text_start,
            char_offsets[self.byte_ends] - text_start,
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash short word spans in constant time each, using a polynomial rolling hash."""
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.hashes) + 1, base, np.uint64))
            for base in (_HASH_BASE, _HASH_BASE_INVERSE)
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.hashes * powers[:-1])]
        )
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return signed hashes for word spans of any length, where a polynomial hash would allow crafted collisions."""
        lengths = ends - starts
        positional_hashes = mix64(
            self.hashes[ranges(starts, lengths)]
            + ranges(1, lengths).view(np.uint64) * _HASH_BASE_INVERSE
        )
        return sum_lists(positional_hashes, lengths_to_offsets(lengths)).view(np.int64)

    def shingles(
        self, starts: np.ndarray, ends: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and per-span offsets. A shorter, non-empty span yields one shingle."""
        lengths = ends - starts
        counts = np.maximum(lengths - width + 1, lengths > 0)
        shingle_starts = ranges(starts, counts)
        return self.span_hashes(
            shingle_starts,
            shingle_starts + np.repeat(np.minimum(lengths, width), counts),
        ), lengths_to_offsets(counts)


def compute_minhash_signatures(
    shingles: np.ndarray, offsets: np.ndarray, count: int, seed: int
) -> np.ndarray:
    """Return ``count`` MinHash values per non-empty set. Each value's collision probability is the Jaccard similarity."""
    multipliers = (
        np.random.default_rng(seed).integers(1 << 64, size=count, dtype=np.uint64) | 1
    )
    signatures = np.empty((count, len(offsets) - 1), np.uint64)
    permuted = np.empty_like(shingles)
    for multiplier, row in zip(multipliers, signatures):
        np.minimum.reduceat(
            np.multiply(shingles, multiplier, out=permuted), offsets[:-1], out=row
        )
    return np.ascontiguousarray(signatures.T)
