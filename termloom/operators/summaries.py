"""Extractive summaries: select the sentences whose TF-IDF vectors are most similar to their document's."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import SCORE_DECIMALS
from termloom.functions.text import (
    STANDARD_RULES,
    TextRules,
    split_sentences,
    standard_words,
)
from termloom.operators.index import index_corpus
from termloom.plans.blocks import block_count

# Pickle this module by value, so the executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "array<struct<position: bigint, sentence_no: bigint, sentence: string, score: double>>"


def summarise(
    corpus: DataFrame, n_sentences: int = 3, rules: TextRules = STANDARD_RULES
) -> DataFrame:
    """Return the top sentences by cosine similarity to their document: ``doc_id, position, sentence_no, sentence, score``.

    Sentences without a positive weight are skipped, as are those with the same words as an earlier one.
    Each text is joined to its term counts before sentence splitting, so no sentence is shuffled or stored.
    """
    if n_sentences < 0:
        raise ValueError(f"n_sentences must not be negative, but is {n_sentences}")
    spark = corpus.sparkSession
    index = index_corpus(corpus, rules=rules)
    n_docs = index.n_docs
    n_entries = index.frequencies.agg(F.sum("df")).first()[0] or 0
    n_partitions = block_count(spark, n_entries, spark.sparkContext.defaultParallelism)
    counts = (
        index.weights()
        .filter("tf_idf > 0")
        .select("doc_id", "token", "tf", "df")
        .repartition(n_partitions, "doc_id")
    )
    vectors = counts.groupBy("doc_id").agg(
        F.collect_list(F.struct("token", "tf", "df")).alias("terms")
    )
    texts = (
        corpus.select("doc_id", "raw_text")
        .repartition(n_partitions, "doc_id")
        .join(vectors.hint("merge"), "doc_id")
    )

    def summarise_batch(
        sentences: pa.Array, words: pa.Array, terms: pa.Array
    ) -> pa.Array:
        return _select_top_sentences(sentences, words, terms, n_docs, n_sentences)

    sentences = split_sentences(F.col("raw_text"))
    words = F.transform(
        sentences, lambda sentence: F.array_join(standard_words(sentence, rules), " ")
    )
    return texts.select(
        "doc_id",
        F.inline(
            F.arrow_udf(summarise_batch, _SUMMARY_SCHEMA)(sentences, words, "terms")
        ),
    )


def _select_top_sentences(
    sentences: pa.Array, words: pa.Array, terms: pa.Array, n_docs: int, k: int
) -> pa.Array:
    """Select each document's top ``k`` sentences, given their space-separated ``words`` and the document's ``terms``."""
    row_idx = _parent_indices(words)
    encoded_words = words.flatten().dictionary_encode()
    _, unique_idx = np.unique(
        row_idx * len(encoded_words.dictionary) + encoded_words.indices.to_numpy(),
        return_index=True,
    )
    scores = _sentence_cosines(
        pc.split_pattern(words.flatten().take(unique_idx), " "),
        row_idx[unique_idx],
        terms,
        n_docs,
    )
    unique_idx = unique_idx[scores > 0]
    scores = scores[scores > 0]

    order = np.lexsort(
        (unique_idx, -np.rint(scores * 10.0**SCORE_DECIMALS), row_idx[unique_idx])
    )
    position = _positions_within_group(row_idx[unique_idx[order]])
    order = order[position <= k]
    position = position[position <= k]
    top_idx = unique_idx[order]
    columns = (
        position,
        _positions_within_group(row_idx)[top_idx],
        sentences.flatten().take(top_idx),
        scores[order],
    )
    top_sentences = pa.StructArray.from_arrays(
        columns, ["position", "sentence_no", "sentence", "score"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_idx[top_idx], np.arange(len(words) + 1)).astype(np.int32),
        top_sentences,
    )


def _sentence_cosines(
    words: pa.Array, row_idx: np.ndarray, terms: pa.Array, n_docs: int
) -> np.ndarray:
    """Return the cosine similarity of each list of ``words`` to the ``terms`` at its ``row_idx``, or 0 if none match."""
    token, tf, df = terms.flatten().flatten()
    token = token.dictionary_encode()
    term_row_idx = _parent_indices(terms)
    idf = np.log((n_docs + 1.0) / (df.to_numpy() + 1.0))
    stride = len(token.dictionary) + 1
    weight = tf.to_numpy() * idf
    unit_weight = (
        weight / np.sqrt(np.bincount(term_row_idx, weight * weight))[term_row_idx]
    )

    sentence_idx, token_ids = (
        _parent_indices(words),
        pc.index_in(words.flatten(), token.dictionary).fill_null(stride - 1).to_numpy(),
    )
    term_keys = pa.array(term_row_idx * stride + token.indices.to_numpy())
    term_idx = (
        pc.index_in(pa.array(row_idx[sentence_idx] * stride + token_ids), term_keys)
        .fill_null(-1)
        .to_numpy()
    )
    sentence_term_keys, sentence_tf = np.unique(
        (sentence_idx * len(idf) + term_idx)[term_idx >= 0], return_counts=True
    )
    sentence_idx, term_idx = np.divmod(sentence_term_keys, len(idf))
    sentence_weight = sentence_tf * idf[term_idx]
    # A doc_id that appears in several rows has one entry per row for a term, and a word is scored against all of them.
    first_idx = pc.index_in(term_keys, term_keys).to_numpy()
    factors = (
        np.bincount(first_idx, unit_weight)[term_idx],
        np.bincount(first_idx)[term_idx] * sentence_weight,
    )
    dot_products, squared_norms = (
        np.bincount(sentence_idx, sentence_weight * factor, len(words))
        for factor in factors
    )
    return np.divide(
        dot_products,
        np.sqrt(squared_norms),
        out=np.zeros(len(words)),
        where=squared_norms > 0,
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))


def _positions_within_group(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's 1-based position within its group. ``group_ids`` must be sorted."""
    return np.arange(1, len(group_ids) + 1) - np.searchsorted(group_ids, group_ids)
