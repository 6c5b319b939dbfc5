"""Proximity search: boost documents in which the keywords occur close together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import TIE_MARGIN
from termloom.functions.text import STANDARD_RULES, TextRules
from termloom.operators.index import TermIndex, build_index_with_words
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.search.requests import Requests
from termloom.search.retrieval import best_hits

# Upper bound on the score multiplier; consecutive keywords approach it but never reach it.
_MAX_PROXIMITY_BOOST = 2.0
_SENTINEL_POSITION = 2**31 - 2


def search_proximity(
    corpus: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Search with a proximity boost, returning ``query_id, position, doc_id, n_matched, span, doc_rank``.

    ``span`` is the length of the shortest window of words containing all of the document's matched
    keywords. The standard score is multiplied by ``1 + (n_matched - 1) / span``. This is always below 2,
    so spans are only computed for documents with at least half the ``k``-th best standard score.
    """
    index = build_index_with_words(corpus, rules)
    requests = Requests.of_queries(queries)
    terms = requests.terms().withColumn("depth", F.lit(k))
    base_scores = materialize(
        Searcher(index).postings.contenders(terms, headroom=_MAX_PROXIMITY_BOOST)
    )

    kth_scores = (
        best_hits(base_scores, k)
        .filter(F.col("position") == k)
        .select("request", F.col("doc_rank").alias("last_rank"))
    )
    can_reach_top_k = (
        _MAX_PROXIMITY_BOOST * F.col("doc_rank")
        >= F.coalesce("last_rank", F.lit(0.0)) - TIE_MARGIN
    )
    multi_term_requests = requests.questions.filter(F.size("keywords") > 1).select(
        "request", "keywords"
    )
    probes = lookup_join(
        lookup_join(base_scores, multi_term_requests, "request"),
        materialize(kth_scores),
        "request",
        "left",
    ).filter(can_reach_top_k)
    probes = materialize(
        probes.select(
            "request", "doc_id", "doc_rank", F.explode("keywords").alias("token")
        )
    )

    multi_term_hits = lookup_join(
        probes, _token_positions(index, requests), ["doc_id", "token"]
    ).groupBy("request", "doc_id", "doc_rank")
    multi_term_hits = multi_term_hits.agg(
        F.count("*").alias("n_matched"),
        _shortest_span(F.collect_list("places")).alias("span"),
    )
    single_term_hits = lookup_join(
        base_scores, multi_term_requests, "request", "left_anti"
    ).withColumns({"n_matched": F.lit(1), "span": F.lit(1)})
    proximity_boost = 1 + (F.col("n_matched") - 1) / F.col("span")
    boosted_scores = multi_term_hits.unionByName(single_term_hits).withColumn(
        "doc_rank", F.col("doc_rank") * proximity_boost
    )
    return requests.deliver(
        best_hits(
            boosted_scores.select("request", "doc_id", "n_matched", "span", "doc_rank"),
            k,
        )
    )


def _token_positions(index: TermIndex, requests: Requests) -> DataFrame:
    """Return the sorted positions of each query token in each document: ``doc_id, token, places``."""
    occurrences = index.documents.select(
        "doc_id", F.posexplode("words").alias("place", "token")
    )
    matched_occurrences = lookup_join(
        occurrences, requests.tokens(), "token", "left_semi"
    )
    return matched_occurrences.groupBy("doc_id", "token").agg(
        F.sort_array(F.collect_list("place")).alias("places")
    )


def _shortest_span(position_lists: Column) -> Column:
    """Return the length of the shortest window that contains every keyword.

    Scans all positions in order. When the window start moves past a position, the window
    must extend to that keyword's next occurrence.
    """

    def pair_with_next(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda pos, i: F.struct(
                pos.alias("at"),
                F.coalesce(F.get(positions, i + 1), F.lit(_SENTINEL_POSITION)).alias(
                    "next"
                ),
            ),
        )

    def advance_window(acc: Column, occurrence: Column) -> Column:
        min_span = F.least(acc["shortest"], acc["end"] - occurrence["at"] + 1)
        return F.struct(
            F.greatest(acc["end"], occurrence["next"]).alias("end"),
            min_span.alias("shortest"),
        )

    initial_end = F.array_max(
        F.transform(position_lists, lambda positions: positions[0])
    )
    initial_state = F.struct(
        initial_end.alias("end"), (initial_end + 1).alias("shortest")
    )
    return F.aggregate(
        F.sort_array(F.flatten(F.transform(position_lists, pair_with_next))),
        initial_state,
        advance_window,
    )["shortest"].cast("long")
