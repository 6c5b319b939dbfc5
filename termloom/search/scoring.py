"""Searches that use the standard matching logic with alternative scoring functions.

Each takes ``query_id, query_text`` rows and returns ``query_id, position, doc_id, doc_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.arrays import term_counts
from termloom.functions.scores import bm25_idf, bm25_saturation, idf, safe_divide
from termloom.functions.text import (
    STANDARD_RULES,
    TextRules,
    standard_words,
    extract_title_line,
)
from termloom.operators.index import TermIndex
from termloom.operators.preparation import prepare_words
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.search.keywords import DEFAULT_HITS
from termloom.search.requests import Requests
from termloom.search.retrieval import Postings

BM25_K1 = 1.2
BM25_B = 0.75


def search_cosine(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Rank by cosine similarity between the document's TF-IDF vector and the query's IDF vector."""
    requests = Requests.of_queries(queries)
    # Partial aggregation sums the squares within each task, shuffling one row per document instead of per posting.
    norms = (
        index.weights()
        .groupBy("doc_id")
        .agg(F.expr("sqrt(sum(tf_idf * tf_idf)) AS norm"))
    )
    documents = materialize(
        index.documents.select("doc_id", "terms").join(norms, "doc_id")
    )
    normalized = documents.select("*", F.inline("terms")).withColumn(
        "weight", safe_divide(F.col("tf"), F.col("norm"))
    )
    idf_weight = idf(index.n_docs, F.col("df"))
    postings = Postings(normalized, factor=idf_weight, frequencies=index.frequencies)
    query_norm = F.sqrt(
        F.sum(idf_weight * idf_weight).over(Window.partitionBy("request"))
    )
    terms = lookup_join(requests.terms(), index.frequencies, "token")
    return requests.deliver(
        postings.best(terms.withColumn("boost", safe_divide(idf_weight, query_norm)), k)
    )


def search_bm25(
    index: TermIndex,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    k1: float = BM25_K1,
    b: float = BM25_B,
) -> DataFrame:
    """Rank by BM25. ``k1`` controls term frequency saturation and ``b`` controls document length normalization."""
    requests = Requests.of_queries(queries)
    weight = bm25_saturation(F.col("tf"), F.col("n_words") / index.mean_length(), k1, b)
    weights = index.counts("n_words").withColumn("weight", weight)
    postings = Postings(
        weights,
        factor=bm25_idf(index.n_docs, F.col("df")),
        frequencies=index.frequencies,
    )
    return requests.deliver(postings.best(requests.terms(), k))


def search_title_boost(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    boost: float = 2.0,
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Rank by TF-IDF, multiplying a term's weight by ``boost`` if it appears in the document's first line."""
    requests = Requests.of_queries(queries)
    text_counts = F.map_from_entries(term_counts(F.col("words")))
    title_counts = F.map_from_entries(
        term_counts(standard_words(extract_title_line(F.col("raw_text")), rules))
    )
    boosted = F.map_zip_with(
        text_counts,
        title_counts,
        lambda _, tf, title_tf: F.when(title_tf > 0, tf * boost).otherwise(tf),
    )
    prepared = prepare_words(corpus.select("doc_id", "raw_text"), rules)
    documents, metrics = store_with_metrics(
        prepared.select("doc_id", boosted.alias("weights")), n_docs="count(*)"
    )
    weights = documents.select("doc_id", F.explode("weights").alias("token", "weight"))
    return requests.deliver(
        Postings(weights, factor=idf(metrics["n_docs"], F.col("df"))).best(
            requests.terms(), k
        )
    )
