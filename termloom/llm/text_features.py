"""Language-agnostic document features for distinguishing prose from low-quality text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from termloom.llm.batches import offsets_to_segment_ids, find_run_starts
from termloom.llm.words import (
    WordOffsets,
    reduce_sliding_windows,
    split_words,
    find_window_starts,
    hash_words,
)

# Each byte belongs to the first class that lists it.
_BYTE_CLASSES = {
    "letter": bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)),
    "capital": bytes(range(0x41, 0x5B)),
    "digit": b"0123456789",
    "line_break": b"\n",
    "space": b" \t\v\f\r",
    "full_stop": b".",
    "punctuation": b",;:'\"-()",
    "exclamation": b"!?",
    "symbol": bytes(range(0x80)),
}
_BYTE_TO_CLASS = np.array(
    [
        next(i for i, members in enumerate(_BYTE_CLASSES.values()) if byte in members)
        for byte in range(256)
    ],
    np.uint8,
)
_REPEAT_WIDTHS = (1, 2, 5)

FEATURE_NAMES = (
    *(f"share_of_{name}_bytes" for name in _BYTE_CLASSES),
    *(f"share_of_words_ending_in_{name}" for name in _BYTE_CLASSES),
    *(f"share_of_repeated_{width}_grams" for width in _REPEAT_WIDTHS),
    "log_words",
    "log_word_length",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per text, ordered by ``FEATURE_NAMES``. All features are 0 for empty text."""
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    word_bytes = np.bincount(
        offsets_to_segment_ids(words.bounds), words.ends - words.starts, len(texts)
    )
    hashes = hash_words(words)
    return np.column_stack(
        [
            _byte_class_fractions(words.data, words.text_bounds),
            _byte_class_fractions(words.data[words.ends - 1], words.bounds),
            *(
                _duplicate_ngram_fraction(words, hashes, width)
                for width in _REPEAT_WIDTHS
            ),
            np.log1p(n_words),
            np.log1p(word_bytes / np.maximum(n_words, 1)),
        ]
    )


def _byte_class_fractions(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    n_texts = len(bounds) - 1
    n_classes = len(_BYTE_CLASSES)
    counts = np.bincount(
        offsets_to_segment_ids(bounds) * n_classes + _BYTE_TO_CLASS[data],
        minlength=n_texts * n_classes,
    )
    return counts.reshape(n_texts, n_classes) / np.maximum(np.diff(bounds), 1)[:, None]


def _duplicate_ngram_fraction(
    words: WordOffsets, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Return the fraction of each text's ``width``-word n-grams that duplicate an earlier one in that text."""
    n_texts = len(words.bounds) - 1
    text_ids, window_starts = find_window_starts(words, width)
    # Pack the text index into the high bits so that a single sort groups the duplicates within every text.
    text_bits = np.uint64(n_texts.bit_length())
    keys = np.sort(
        text_ids.astype(np.uint64) << (64 - text_bits)
        | reduce_sliding_windows(hashes, width)[window_starts] >> text_bits
    )
    n_ngrams = np.bincount(text_ids, minlength=n_texts)
    return (
        n_ngrams - np.bincount(text_ids[find_run_starts(keys)], minlength=n_texts)
    ) / np.maximum(n_ngrams, 1)
