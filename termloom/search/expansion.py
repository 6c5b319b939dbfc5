"""Query expansion: spelling correction, synonyms and pseudo-relevance feedback.

Each search takes ``query_id, query_text`` rows and returns ``query_id, position, doc_id, doc_rank``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import score_sort_keys
from termloom.functions.text import normalised_keywords
from termloom.operators.index import TermIndex
from termloom.plans.joins import join_many_to_many, lookup_join, prefilter_by_keys
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.search.requests import Requests
from termloom.search.retrieval import Postings
from termloom.search.suggestions import spelling_suggestions

EXPANSION_TERM_BOOST = 0.5


def search_corrected(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Search with queries normalised like documents, replacing out-of-vocabulary terms with the closest token."""
    requests = Requests.of_queries(queries, normalised_keywords)
    suggestions = spelling_suggestions(
        index.frequencies, requests.tokens().toDF("keyword")
    )
    corrections = materialize(suggestions.selectExpr("keyword AS token", "suggestion"))
    terms = lookup_join(requests.terms(), corrections, "token", "left")
    corrected = terms.selectExpr(
        "request", "coalesce(suggestion, token) AS token"
    ).distinct()
    return requests.deliver(Searcher(index).postings.best(corrected, k))


def search_synonyms(
    index: TermIndex,
    queries: DataFrame,
    synonyms: DataFrame,
    k: int = DEFAULT_HITS,
    boost: float = EXPANSION_TERM_BOOST,
) -> DataFrame:
    """Search with keywords expanded by the ``word`` to ``other_word`` pairs in ``synonyms``, non-transitively."""
    requests = Requests.of_queries(queries)
    pairs = (
        synonyms.select(F.col("word").alias("token"), "other_word").dropna().distinct()
    )
    expansions = join_many_to_many(requests.terms(), pairs, "token").select(
        "request", F.col("other_word").alias("token")
    )
    terms = _expand_keywords(
        requests.terms(), expansions.withColumn("boost", F.lit(boost))
    )
    return requests.deliver(Searcher(index).postings.best(terms, k))


def search_with_feedback(
    index: TermIndex,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    n_terms: int = 5,
    boost: float = EXPANSION_TERM_BOOST,
) -> DataFrame:
    """Search, add the ``n_terms`` new terms with the highest total weight in the hits, and search again."""
    requests = Requests.of_queries(queries)
    postings = Searcher(index).postings
    initial_hits = materialize(
        postings.best(requests.terms(), k).select("request", "doc_id")
    )
    expansions = _top_feedback_terms(index, requests, initial_hits, n_terms)
    return requests.deliver(
        postings.best(
            _expand_keywords(
                requests.terms(), expansions.withColumn("boost", F.lit(boost))
            ),
            k,
        )
    )


def _expand_keywords(keywords: DataFrame, expansions: DataFrame) -> DataFrame:
    """Return deduplicated ``request, token, boost`` rows. Keywords get boost 1, expansion terms their maximum boost."""
    all_terms = keywords.withColumn("typed", F.lit(1.0)).unionByName(
        expansions, allowMissingColumns=True
    )
    return all_terms.groupBy("request", "token").agg(
        F.coalesce(F.max("typed"), F.max("boost")).alias("boost")
    )


def _top_feedback_terms(
    index: TermIndex, requests: Requests, hits: DataFrame, n_terms: int
) -> DataFrame:
    """Return the ``n_terms`` terms with the highest total weight in each request's hits, excluding its keywords.

    Very long documents match many queries, so replicating their terms per query would be expensive.
    Instead, this runs as a top-k search with documents and tokens transposed, which allows the same pruning.
    """
    hit_documents = materialize(
        prefilter_by_keys(index.documents.select("doc_id", "terms"), hits, "doc_id")
    )
    doc_sizes = hit_documents.selectExpr("doc_id AS token", "bigint(size(terms)) AS df")
    weights = index.vocabulary.weigh(hit_documents.select("doc_id", F.inline("terms")))
    transposed_weights = materialize(
        weights.selectExpr("doc_id AS token", "token AS doc_id", "tf_idf AS weight")
    )
    transposed_postings = Postings(
        transposed_weights,
        frequencies=doc_sizes.groupBy("token").agg(F.sum("df").alias("df")),
    )
    terms = hits.join(requests.questions, "request").selectExpr(
        "request", "doc_id AS token", f"size(keywords) + {n_terms} AS depth"
    )
    term_scores = transposed_postings.contenders(terms).withColumnRenamed(
        "doc_id", "token"
    )
    candidates = lookup_join(
        term_scores, requests.terms(), ["request", "token"], "left_anti"
    )
    return top_k_per_group(
        candidates, ["request"], score_sort_keys("doc_rank", "token"), n_terms
    ).select("request", "token")
