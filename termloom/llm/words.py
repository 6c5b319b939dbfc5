"""Vectorised tokenisation of text batches, and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termloom.llm.batches import lengths_to_offsets, concat_ranges, to_utf8_bytes

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class WordOffsets(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> WordOffsets:
    """Split a batch of texts on ASCII whitespace and return the word offsets."""
    data, text_bounds = to_utf8_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordOffsets(
        data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return splitmix64_mix(first * _GOLDEN_RATIO + second)


def hash_words(words: WordOffsets) -> np.ndarray:
    """Hash each word in eight-byte blocks. Words can be of any length."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(words.data), "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        excess_bits = (8 * (8 - np.minimum(remaining_bytes, 8))).astype(np.uint64)
        return combine(
            remaining_bytes.astype(np.uint64),
            splitmix64_mix(blocks[offsets] << excess_bits),
        )

    lengths = words.ends - words.starts
    hashes = hash_blocks(words.starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    if len(long_word_ids):
        n_extra_blocks = (lengths[long_word_ids] - 1) // 8
        word_ids = np.repeat(long_word_ids, n_extra_blocks)
        block_offsets = 8 * concat_ranges(
            np.ones(len(long_word_ids), np.int64), n_extra_blocks
        )
        extra_hashes = hash_blocks(
            words.starts[word_ids] + block_offsets, lengths[word_ids] - block_offsets
        )
        hashes[long_word_ids] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra_blocks)[:-1]
        )
    return hashes


def reduce_sliding_windows(values: np.ndarray, width: int, merge=combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeated doubling. The default ``merge`` hashes the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values


def find_window_starts(words: WordOffsets, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of each ``width``-word window that lies within a single text."""
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(
        words.bounds[:-1], counts
    )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles. A shorter text is a single shingle."""
    words = split_words(texts)
    hashes = hash_words(words)
    shingles = reduce_sliding_windows(hashes, width)
    shingle_sets = []
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start < width:
            shingle_sets.append(reduce_sliding_windows(hashes[start:end], end - start))
        else:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            shingle_sets.append(
                sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
            )
    return shingle_sets
