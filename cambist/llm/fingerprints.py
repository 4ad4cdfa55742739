"""Vectorized 64-bit hashing of words, word n-grams and byte windows over batches of texts."""

import numpy as np
import pyarrow as pa

from cambist.llm.batches import flatten_bytes, counts_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of the eight bytes at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_word_spans(
    data: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start offsets and lengths, splitting on ASCII whitespace and at the offsets in ``boundaries``."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[boundaries] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return starts, np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word hashes and the word count per text."""
    data, offsets = flatten_bytes(texts)
    starts, lengths = find_word_spans(data, offsets)
    windows = _sliding_uint64_view(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    if len(long_words := np.flatnonzero(lengths > 8)):
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_chunk_counts)
        byte_offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = (
            windows[starts[word_ids] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - byte_offsets, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + byte_offsets.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, counts_to_offsets(extra_chunk_counts)[:-1]
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def hash_ngrams(
    word_hashes: np.ndarray, word_counts: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return word n-gram hashes and counts per text. A non-empty text with fewer than ``n`` words is one n-gram."""
    ngram_counts = np.where(word_counts > 0, np.maximum(word_counts - n + 1, 1), 0)
    # Zero-pad each text so that its n-grams do not cross into the next one.
    padded_offsets = counts_to_offsets(word_counts + n - 1)
    padded = np.zeros(padded_offsets[-1] + n - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(n):
        hashes = mix64(hashes + padded[shift : shift + len(hashes)])
    return hashes[concat_ranges(padded_offsets[:-1], ngram_counts)], ngram_counts


def hash_windows(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of ``width`` bytes by repeatedly doubling the hashed width."""
    hashed_width = min(width, 8)
    hashes = (
        _sliding_uint64_view(data)[: max(len(data) - hashed_width + 1, 0)]
        & _LOW_BYTE_MASKS[hashed_width]
    )
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        hashes = mix64(hashes[:-step] + np.uint64(hashed_width)) + hashes[step:]
        hashed_width += step
    return mix64(hashes + GOLDEN_GAMMA)
