"""Search variants that use the standard TF-IDF score with different matching rules.

Each takes ``query_id, query_text`` rows and returns ``query_id, position, doc_id, doc_rank``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.columns import require_columns
from termloom.functions.text import typed_keywords
from termloom.operators.index import TermIndex
from termloom.plans.joins import join_many_to_many, lookup_join, prefilter_by_keys
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.plans.sizing import is_affordable
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.search.pruning import LEAD_SIZE
from termloom.search.requests import Requests
from termloom.search.retrieval import Postings, best_hits, top_hits_by_depth

_DEPTH_GROWTH_FACTOR = 16


def search_all_keywords(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Search for documents that contain every keyword (boolean AND)."""
    requests = Requests.of_queries(queries)
    terms = requests.terms().selectExpr("*", "true AS required", "false AS excluded")
    return requests.deliver(_top_boolean_matches(index, terms, k))


def search_required_excluded(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Search with required (``+word``) and excluded (``-word``) terms. Exclusion takes precedence if a word is both."""
    requests = Requests.of_queries(queries)
    sign = F.when(F.length("token") > 1, F.substring("token", 1, 1)).otherwise("")
    word = F.when(sign.isin("+", "-"), F.substr(F.col("token"), F.lit(2))).otherwise(
        F.col("token")
    )
    parsed_terms = (
        requests.terms()
        .select("request", word.alias("token"), sign.alias("sign"))
        .groupBy("request", "token")
        .agg(
            F.expr("bool_or(sign = '+') AS required"),
            F.expr("bool_or(sign = '-') AS excluded"),
        )
    )
    return requests.deliver(_top_boolean_matches(index, parsed_terms, k))


def search_prefix(
    index: TermIndex, queries: DataFrame, k: int = DEFAULT_HITS
) -> DataFrame:
    """Search with ``word*`` matching every token that starts with ``word``. Each token counts once per query.

    Each distinct pattern gets one merged posting list shared by all queries, so a pattern
    that expands to a million tokens is still a single query term.
    """
    requests = Requests.of_queries(
        queries, lambda text: _drop_redundant_keywords(typed_keywords(text))
    )
    patterns = materialize(requests.tokens().toDF("pattern"))
    merged_postings = (
        lookup_join(index.counts(), _expand_patterns(index, patterns), "token")
        .groupBy(F.col("pattern").alias("token"), "doc_id")
        .agg(F.expr("sum(tf * idf) AS weight"))
    )
    return requests.deliver(
        Postings(materialize(merged_postings)).best(requests.terms(), k)
    )


def search_pages(index: TermIndex, queries: DataFrame, facet: str) -> DataFrame:
    """Return the requested page of results for each query, filtered by the query's ``facet`` value.

    Queries also need the columns ``facet``, ``max_docs`` and ``page_no``; nulls default to no filter,
    five hits and the first page. Positions are numbered from the first page, and weights are computed
    over the whole corpus. A page size or page number below 1 returns no rows.
    """
    require_columns(queries, ["query_id", "query_text", facet, "max_docs", "page_no"])
    page_size = F.coalesce("max_docs", F.lit(DEFAULT_HITS)).cast("long")
    page_no = F.coalesce("page_no", F.lit(1)).cast("long")
    paged_queries = queries.filter((page_size >= 1) & (page_no >= 1)).select(
        "query_id",
        typed_keywords(F.col("query_text")).alias("keywords"),
        F.col(facet).alias("within"),
        ((page_no - 1) * page_size).alias("skipped"),
        (page_no * page_size).alias("depth"),
    )
    requests = Requests.of(paged_queries, "query_id")

    # Key each posting by its document's facet value, and also by null for unfiltered queries.
    facet_postings = index.counts(facet).withColumn(
        "within", F.explode(F.array_distinct(F.array(F.lit(None), facet)))
    )
    facet_token = F.struct("within", "token").alias("token")
    indexed_terms = lookup_join(
        requests.terms("within", "depth"), index.vocabulary.table(), "token"
    )
    terms = materialize(
        indexed_terms.select(
            "request", facet_token, "depth", "df", F.col("idf").alias("boost")
        )
    )
    # Corpus-wide document frequency is an upper bound on any filtered posting list's length, which is enough to choose a plan.
    doc_freqs = materialize(terms.select("token", "df").distinct())
    query_postings = prefilter_by_keys(
        facet_postings.select(facet_token, "doc_id", F.col("tf").alias("weight")),
        doc_freqs,
        "token",
    )
    scores = Postings(query_postings, frequencies=doc_freqs).contenders(terms)

    page_hits = top_hits_by_depth(
        scores, requests.questions.select("request", "skipped", "depth")
    ).filter("position > skipped")
    hits = page_hits.select("request", "position", "doc_id", "doc_rank")
    return join_many_to_many(requests.askers, hits, "request").drop("request")


def _top_boolean_matches(index: TermIndex, terms: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` documents that satisfy the constraints in ``request, token, required, excluded``.

    Requests whose constraints cannot filter out any match use the standard search. For the rest, only
    the top hits are checked, using iterative deepening: a request is complete once those hits include
    ``k`` valid documents or cover the whole ranking, and only incomplete requests are searched deeper.
    Once the depth reaches the length of a required term's posting list, that list is checked instead.
    """
    term_stats = materialize(_with_term_statistics(index, terms))
    postings = Searcher(index).postings
    unconstrained_terms = term_stats.filter(
        "NOT has_conditions AND NOT excluded"
    ).withColumn("depth", F.lit(k))
    terms = term_stats.filter("has_conditions")
    depth = max(k, LEAD_SIZE)
    results = [postings.contenders(unconstrained_terms)]
    while True:
        terms, metrics = store_with_metrics(
            terms.withColumn(
                "by_holders", F.coalesce(F.col("rarest_df") <= depth, F.lit(False))
            ),
            n_ranked="count_if(NOT by_holders)",
            n_probes="sum(double(coalesce(rarest_df, n_matches)))",
        )
        if not metrics["n_ranked"] or is_affordable(
            terms.sparkSession, metrics["n_probes"], index.n_docs
        ):
            driving_terms = terms.filter("rarest OR (n_required = 0 AND NOT excluded)")
            results.append(
                _admitted_ranks(
                    index,
                    terms,
                    _find_matching_documents(index, driving_terms).distinct(),
                )
            )
            return best_hits(reduce(DataFrame.unionByName, results), k)

        scoring_terms = terms.filter("NOT by_holders AND NOT excluded").select(
            "request", "token"
        )
        top_hits = materialize(postings.best(scoring_terms, depth))
        candidates = top_hits.select("request", "doc_id").union(
            _find_matching_documents(index, terms.filter("by_holders AND rarest"))
        )
        valid_hits = materialize(_admitted_ranks(index, terms, candidates))
        satisfied_requests = (
            valid_hits.groupBy("request").count().filter(F.col("count") >= k)
        )
        pending_requests = materialize(
            top_hits.filter(F.col("position") == depth).join(
                satisfied_requests, "request", "left_anti"
            )
        )
        results.append(valid_hits.join(pending_requests, "request", "left_anti"))
        terms = terms.join(pending_requests, "request", "left_semi")
        depth = depth * _DEPTH_GROWTH_FACTOR


def _with_term_statistics(index: TermIndex, terms: DataFrame) -> DataFrame:
    """Add per-term and per-request frequency statistics. Drop requests that exclude a required term."""
    request_window = Window.partitionBy("request")
    doc_freq = F.coalesce("df", F.lit(0))
    required = F.col("required")
    excluded = F.col("excluded")
    may_lack_required = F.bool_or(required).over(request_window) & (
        F.count_if(~excluded).over(request_window) > 1
    )
    term_stats = lookup_join(
        terms, index.vocabulary.table(), "token", "left"
    ).withColumns(
        {
            "rarest": required
            & (
                F.row_number().over(
                    request_window.orderBy(required.desc(), doc_freq, "token")
                )
                == 1
            ),
            "n_required": F.count_if(required).over(request_window),
            "rarest_df": F.min(F.when(required, doc_freq)).over(request_window),
            "n_matches": F.sum(F.when(~excluded, doc_freq)).over(request_window),
            "has_conditions": may_lack_required
            | F.bool_or(excluded & (doc_freq > 0)).over(request_window),
            "is_futile": F.bool_or(required & excluded).over(request_window),
        }
    )
    return term_stats.filter("NOT is_futile")


def _find_matching_documents(index: TermIndex, terms: DataFrame) -> DataFrame:
    return join_many_to_many(
        terms.select("request", "token"), index.counts().drop("tf"), "token"
    ).select("request", "doc_id")


def _admitted_ranks(
    index: TermIndex, terms: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Score the candidates that contain all required terms and no excluded terms."""
    constraints = terms.filter("df > 0").select(
        "request", "token", "idf", "required", "excluded", "n_required"
    )
    probes = materialize(lookup_join(candidates, constraints, "request"))
    return (
        lookup_join(probes, index.counts(), ["doc_id", "token"])
        .groupBy("request", "doc_id")
        .agg(
            F.expr("sum(tf * idf) AS doc_rank"),
            F.expr(
                "count_if(required) = max(n_required) AND NOT bool_or(excluded) AS admitted"
            ),
        )
        .filter("admitted")
        .drop("admitted")
    )


def _expand_patterns(index: TermIndex, patterns: DataFrame) -> DataFrame:
    """Return ``pattern, token, idf``, matching each token exactly and by its wildcard prefixes of the queried lengths."""
    distinct_lengths = (
        patterns.filter(_is_prefix(F.col("pattern")))
        .select(F.length("pattern") - 1)
        .distinct()
    )
    prefix_lengths = F.lit([length for (length,) in distinct_lengths.collect()]).cast(
        "array<int>"
    )
    token = F.col("token")
    valid_lengths = F.filter(prefix_lengths, lambda length: length <= F.length(token))
    prefix_patterns = F.transform(
        valid_lengths, lambda length: F.concat(F.left(token, length), F.lit("*"))
    )
    token_patterns = index.vocabulary.table().withColumn(
        "pattern", F.explode(F.array_append(prefix_patterns, token))
    )
    return materialize(
        lookup_join(token_patterns.drop("df"), patterns, "pattern", "left_semi")
    )


def _is_prefix(keyword: Column) -> Column:
    return keyword.endswith("*") & (F.length(keyword) > 1)


def _strip_wildcard(keyword: Column) -> Column:
    return F.when(
        _is_prefix(keyword), F.left(keyword, F.length(keyword) - 1)
    ).otherwise(keyword)


def _drop_redundant_keywords(keywords: Column) -> Column:
    """Drop keywords covered by a prefix pattern in the same query, so the rest match disjoint sets of tokens."""

    def sort_key(keyword: Column) -> Column:
        """Sort each prefix pattern immediately before the keywords it covers."""
        return F.struct(
            _strip_wildcard(keyword).alias("stem"),
            (~_is_prefix(keyword)).alias("exact"),
            keyword.alias("typed"),
        )

    def append_if_uncovered(acc: Column, keyword: Column) -> Column:
        previous = F.try_element_at(acc, F.lit(-1))
        is_covered = _is_prefix(previous) & keyword["stem"].startswith(
            _strip_wildcard(previous)
        )
        return F.when(is_covered, acc).otherwise(F.array_append(acc, keyword["typed"]))

    return F.aggregate(
        F.sort_array(F.transform(keywords, sort_key)),
        F.array().cast("array<string>"),
        append_if_uncovered,
    )
