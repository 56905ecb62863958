"""Vectorized word tokenization and 64-bit hashing of words and n-grams for batches of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from oddtape.llm.batches import (
    to_binary_array,
    get_value_bytes,
    get_lengths,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_digit(data: np.ndarray) -> np.ndarray:
    return (data >= ord("0")) & (data <= ord("9"))


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a UTF-8 byte mask of A-Z, a-z and non-ASCII characters outside punctuation blocks."""
    lowercase = data | 0x20
    mask = ((lowercase >= ord("a")) & (lowercase <= ord("z"))) | (data >= 0x80)
    # Exclude U+0080 to U+00BF and U+2000 to U+2FFF, given their lead bytes and encoded widths.
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        mask[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = False
    return mask


@dataclass(frozen=True)
class Words:
    """Byte offsets and lengths of the words in a batch of texts, with the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        chunk_counts = (self.widths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        chunks = windows[np.repeat(self.starts, chunk_counts) + chunk_offsets]
        remaining_bytes = np.repeat(self.widths, chunk_counts) - chunk_offsets
        chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return row_sums(
            mix64(mix64(chunks) + remaining_bytes.view(np.uint64)), chunk_counts
        )

    def dictionary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        words = to_binary_array(
            self.data[concat_ranges(self.starts, self.widths)], self.widths
        )
        encoded = words.view(pa.string()).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_runs(texts: pa.Array, byte_classes: np.ndarray) -> Words:
    """Split texts into runs of bytes with the same class, treating class 0 as a delimiter."""
    offsets = lengths_to_offsets(get_lengths(texts))
    is_boundary = np.zeros(len(byte_classes) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    counts = np.diff(np.searchsorted(starts, offsets))
    return Words(
        get_value_bytes(texts), starts, boundaries[word_runs + 1] - starts, counts
    )


def split_on_spaces(texts: pa.Array) -> Words:
    return split_runs(texts, ~is_space(get_value_bytes(texts)))


def string_hashes(strings: pa.Array) -> np.ndarray:
    widths = get_lengths(strings)
    return Words(
        get_value_bytes(strings),
        lengths_to_offsets(widths)[:-1],
        widths,
        np.ones_like(widths),
    ).hashes()


def ngram_hashes(
    hashes: np.ndarray, counts: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each word, for n from 1 to `order`.

    N-grams that would begin before their text are padded with a start-of-text sentinel.
    """
    text_starts = lengths_to_offsets(counts)[:-1][counts > 0]
    ngrams = hashes
    yield ngrams
    for _ in range(order - 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[text_starts] = 1
        ngrams = mix64(prefix_hashes * _GOLDEN_GAMMA + hashes)
        yield ngrams
