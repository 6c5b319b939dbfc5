"""Result page features: duplicate collapsing, score explanations, snippets and facet counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import STANDARD_RULES, TextRules, standard_words
from termloom.operators.index import TermIndex
from termloom.plans.joins import join_many_to_many, lookup_join, prefilter_by_keys
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize
from termloom.plans.sizing import ensure_parallelism
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.search.requests import Requests
from termloom.search.retrieval import Postings


def search_collapsed(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Run the standard search, collapsing documents with identical term counts so duplicates do not fill a page.

    Returns ``query_id, position, doc_id, n_copies, doc_rank``, using the lowest id in each duplicate group.
    """
    terms_hash = F.unhex(F.sha2(F.to_json("terms"), 256)).alias("words")
    duplicate_groups = index.documents.groupBy(terms_hash).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
    )
    deduplicated_docs = materialize(
        index.documents.join(duplicate_groups, "doc_id").select(
            "doc_id", "n_copies", "terms"
        )
    )
    postings = Postings(
        deduplicated_docs.selectExpr(
            "struct(doc_id, n_copies) AS doc_id", "inline(terms) AS (token, weight)"
        )
    )

    requests = Requests.of_queries(queries)
    terms = lookup_join(
        requests.terms(), index.vocabulary.table(), "token"
    ).withColumnRenamed("idf", "boost")
    return requests.deliver(postings.best(terms, k)).select(
        "query_id", "position", "doc_id.*", "doc_rank"
    )


def explain_hits(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Return one row per standard search hit and matched keyword, with ``tf``, ``df``, ``idf`` and ``tf_idf``."""
    requests = Requests.of_queries(queries)
    weights = index.vocabulary.weigh(_matched_terms(index, requests, k))
    return requests.deliver(weights).select(
        "query_id",
        "position",
        "doc_id",
        F.col("token").alias("keyword"),
        "tf",
        "df",
        "idf",
        "tf_idf",
    )


def hit_snippets(
    index: TermIndex,
    corpus: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_HITS,
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Return each standard search hit with the first line that matches the most keywords: ``line_no, n_matched, snippet``.

    Each document is split and tokenized once, regardless of how many queries return it. Its best line
    is selected once per distinct set of matched keywords.
    """
    requests = Requests.of_queries(queries)
    hits = materialize(
        _matched_terms(index, requests, k)
        .groupBy(F.struct("request", "position").alias("hit"), "doc_id")
        .agg(F.sort_array(F.collect_list("token")).alias("keywords"))
    )
    snippet_requests = Requests.of(hits, "hit")
    texts = prefilter_by_keys(
        ensure_parallelism(corpus.select("doc_id", "raw_text")),
        snippet_requests.questions,
        "doc_id",
    )
    lines = materialize(
        texts.select(
            "doc_id",
            F.posexplode(F.split("raw_text", "\n")).alias("line_index", "line"),
        )
    )
    line_tokens = F.explode(
        F.array_distinct(standard_words(F.col("line"), rules))
    ).alias("token")
    keywords = snippet_requests.terms("doc_id")
    join_keys = ["doc_id", "token"]
    matches = (
        join_many_to_many(
            keywords,
            prefilter_by_keys(
                lines.select("doc_id", "line_index", line_tokens), keywords, join_keys
            ),
            join_keys,
        )
        .groupBy("request", "doc_id", "line_index")
        .agg(F.count("*").alias("n_matched"))
    )
    best_lines = materialize(
        top_k_per_group(matches, ["request"], [F.desc("n_matched"), "line_index"], 1)
    )
    line_keys = ["doc_id", "line_index"]
    snippets = lookup_join(
        best_lines, prefilter_by_keys(lines, best_lines, line_keys), line_keys
    ).select(
        "request",
        "doc_id",
        (F.col("line_index").cast("long") + 1).alias("line_no"),
        "n_matched",
        F.regexp_replace("line", r"\r\z", "").alias("snippet"),
    )
    return requests.deliver(
        snippet_requests.deliver(snippets).select(
            "hit.*", "doc_id", "line_no", "n_matched", "snippet"
        )
    )


def facet_counts(
    index: TermIndex, queries: DataFrame, facets: Sequence[str]
) -> DataFrame:
    """Count all matches of each query by the ``facets`` columns, which must be stored in the index.

    Returns ``query_id, facet, facet_value, n_docs, best_rank``, treating null as a facet value. Every
    match is scored, so this is intended for a list of saved searches rather than a query log.
    """
    requests = Requests.of_queries(queries)
    terms = materialize(
        lookup_join(requests.terms(), index.vocabulary.table(), "token").drop("df")
    )
    scores = (
        join_many_to_many(terms, index.counts(*facets), "token")
        .groupBy("request", "doc_id", *facets)
        .agg(F.expr("sum(tf * idf) AS doc_rank"))
    )
    facet_columns = [F.col(facet).cast("string").alias(facet) for facet in facets]
    counts = (
        scores.unpivot(["request", "doc_rank"], facet_columns, "facet", "facet_value")
        .groupBy("request", "facet", "facet_value")
        .agg(F.count("*").alias("n_docs"), F.max("doc_rank").alias("best_rank"))
    )
    return join_many_to_many(requests.askers, counts, "request").drop("request")


def _matched_terms(index: TermIndex, requests: Requests, k: int) -> DataFrame:
    """Return ``request, position, doc_id, token, tf`` for the matched keywords of each standard search hit."""
    hits = Searcher(index).postings.best(requests.terms(), k).drop("doc_rank")
    keywords = materialize(hits.join(requests.terms(), "request"))
    join_keys = ["doc_id", "token"]
    return lookup_join(
        keywords, prefilter_by_keys(index.counts(), keywords, join_keys), join_keys
    )
