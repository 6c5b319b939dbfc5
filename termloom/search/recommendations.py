"""Content-based recommendations: searches whose keywords come from documents rather than query text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.index import TermIndex
from termloom.operators.key_terms import key_term_sets
from termloom.plans.joins import join_many_to_many, lookup_join, prefilter_by_keys
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.search.requests import Requests
from termloom.search.retrieval import top_hits_by_depth


def more_like_this(
    index: TermIndex, k: int = DEFAULT_HITS, n_keywords: int = 5
) -> DataFrame:
    """Find similar documents using each document's top-weighted terms: ``doc_id, position, other_doc_id, doc_rank``.

    Duplicate documents have the same keywords, so they share one search.
    """
    requests = Requests.of(
        key_term_sets(index.weights(), "doc_id", n_keywords), "doc_id"
    )
    hits = Searcher(index).postings.best(requests.terms(), k + 1)
    candidates = requests.deliver(
        hits.selectExpr(
            "request", "position AS place", "doc_id AS other_doc_id", "doc_rank"
        )
    )
    top_hits = top_k_per_group(
        candidates.filter("doc_id <> other_doc_id"), ["doc_id"], ["place"], k
    )
    return top_hits.select("doc_id", "position", "other_doc_id", "doc_rank")


def recommend(
    index: TermIndex, ratings: DataFrame, k: int = DEFAULT_HITS, n_keywords: int = 10
) -> DataFrame:
    """Search for the top-weighted terms of each user's liked documents: ``user_id, position, doc_id, doc_rank``.

    :param ratings: ``user_id, doc_id, liked``. Documents a user has already rated, liked or not, are excluded.
    """
    user_ratings = materialize(
        ratings.dropna(subset=["user_id", "doc_id"])
        .groupBy("user_id", "doc_id")
        .agg(F.bool_or("liked").alias("liked"))
    )
    likes = user_ratings.filter("liked")
    liked_documents = prefilter_by_keys(
        index.documents.select("doc_id", "terms"), likes, "doc_id"
    )
    liked_terms = lookup_join(likes, liked_documents, "doc_id").select(
        "user_id", F.inline("terms")
    )
    user_profiles = index.vocabulary.weigh(
        liked_terms.groupBy("user_id", "token").agg(F.sum("tf").alias("tf"))
    )

    # Over-fetch by the number of rated documents, since any of them may be filtered out of the hits.
    depths = user_ratings.groupBy("user_id").agg((F.count("*") + k).alias("depth"))
    requests = Requests.of(
        key_term_sets(user_profiles, "user_id", n_keywords).join(depths, "user_id"),
        "user_id",
    )
    scores = Searcher(index).postings.contenders(requests.terms("depth"))
    candidates = top_hits_by_depth(
        scores, requests.questions.select("request", "depth")
    ).withColumnRenamed("position", "place")
    unrated_candidates = join_many_to_many(requests.askers, candidates, "request").join(
        user_ratings, ["user_id", "doc_id"], "left_anti"
    )
    return top_k_per_group(unrated_candidates, ["user_id"], ["place"], k).select(
        "user_id", "position", "doc_id", "doc_rank"
    )
