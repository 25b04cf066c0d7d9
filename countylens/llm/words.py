"""Vectorized hashing of words and word shingles for batches of text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countylens.llm.batches import byte_view, mixed, lengths_to_offsets, concat_ranges

# Lookup tables of the bytes that count as part of a word. Both include all non-ASCII bytes.
NOT_BLANK = np.arange(256) > 0x20
ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word, in order, and the per-text offsets."""
    # Pad each text with spaces to terminate its last word and make it safe to read words in 8-byte blocks.
    data, offsets = byte_view(
        pc.binary_join_element_wise(pc.utf8_lower(texts.cast(pa.string())), "", " " * 8)
    )
    boundaries = np.flatnonzero(np.diff(is_word_byte[data], prepend=False))
    starts, ends = boundaries[0::2], boundaries[1::2]
    block_counts = (ends - starts + 7) >> 3
    block_indices = concat_ranges(np.zeros_like(starts), block_counts)
    block_starts = np.repeat(starts, block_counts) + 8 * block_indices
    excess_bits = 8 * np.maximum(block_starts + 8 - np.repeat(ends, block_counts), 0)
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[
        block_starts
    ] << excess_bits.view(np.uint64)
    hashes = np.add.reduceat(
        mixed(blocks + block_indices.view(np.uint64) * ODD_MULTIPLIER),
        lengths_to_offsets(block_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes, concatenated, and the per-text offsets.

    A shingle is ``shingle_size`` whitespace-separated words. Shorter texts, including empty ones, yield one shingle.
    """
    word_hashes, offsets = hash_words(texts, NOT_BLANK)
    word_counts = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_size))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift in range(shingle_size):
        shingles = shingles * ODD_MULTIPLIER + padded[shift : shift + len(shingles)]
    shingles = mixed(shingles)
    shingle_sets = [
        distinct(shingles[start : end - shingle_size + 1])
        for start, end in zip(padded_offsets, padded_offsets[1:])
    ]
    return np.concatenate(shingle_sets), lengths_to_offsets(
        [len(shingle_set) for shingle_set in shingle_sets]
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than the hashing in ``np.unique``."""
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
