"""Plain Python reference implementations for verifying the Spark jobs, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Hashable, Mapping
from random import Random

import numpy as np
import pyarrow.parquet as pq

from termloom.functions.stop_words import STOP_WORDS
from termloom.functions.text import CONTRACTIONS

_STOP_WORDS = frozenset(STOP_WORDS)


def read(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of row dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def song_texts(data_dir: str) -> dict[int, str | None]:
    """Return the raw text of each song, keyed by document ID."""
    return {song["doc_id"]: song["raw_text"] for song in read(data_dir, "song_files")}


def without_contractions(text: str) -> str:
    """Remove contractions by applying each pattern once, in order."""
    for pattern in CONTRACTIONS:
        text = re.sub(pattern, "", text, flags=re.ASCII | re.IGNORECASE)
    return text


def raw_words(text: str | None) -> list[str]:
    """Return lowercase tokens with contractions and punctuation removed."""
    cleaned = without_contractions(text or "").translate(
        str.maketrans("", "", string.punctuation)
    )
    return re.findall(r"\S+", cleaned.lower(), flags=re.ASCII)


def words(text: str | None) -> list[str]:
    """Return the cleaned tokens, excluding stop words."""
    return [word for word in raw_words(text) if word not in _STOP_WORDS]


def counts(texts: Mapping[Hashable, str | None]) -> dict[Hashable, Counter]:
    """Return term frequencies per document, skipping texts that have no tokens before stop word removal."""
    return {key: Counter(words(text)) for key, text in texts.items() if raw_words(text)}


def frequencies(documents: Mapping[Hashable, Counter]) -> Counter:
    """Return the document frequency of each token."""
    return Counter(token for document in documents.values() for token in document)


def weights(
    documents: Mapping[Hashable, Counter],
) -> dict[Hashable, dict[Hashable, float]]:
    """Return the TF-IDF weights of each document."""
    doc_freq = frequencies(documents)
    return {
        key: {
            token: tf * math.log((len(documents) + 1) / (doc_freq[token] + 1))
            for token, tf in document.items()
        }
        for key, document in documents.items()
    }


def build_normalized_matrix(
    texts: Mapping[int, str | None],
) -> tuple[list[int], list[str], np.ndarray]:
    """Return the IDs, vocabulary and dense L2-normalized TF-IDF matrix of the documents with a positive weight."""
    vectors = {
        key: vector
        for key, vector in sorted(weights(counts(texts)).items())
        if any(vector.values())
    }
    tokens = sorted({token for vector in vectors.values() for token in vector})
    column_by_token = {token: j for j, token in enumerate(tokens)}
    matrix = np.zeros((len(vectors), len(tokens)))
    for row, vector in zip(matrix, vectors.values()):
        row[[column_by_token[token] for token in vector]] = list(vector.values())
    return list(vectors), tokens, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_topic_texts(n_texts: int, n_topics: int) -> list[str]:
    """Generate synthetic texts. Text ``i`` draws most words from topic ``i % n_topics`` and the rest from any topic."""
    rng = Random(3)

    def sample_word(topic: int) -> str:
        return f"theme{topic if rng.random() < 0.9 else rng.randrange(n_topics)}word{rng.randrange(20)}"

    return [
        " ".join(sample_word(i % n_topics) for _ in range(14)) for i in range(n_texts)
    ]
