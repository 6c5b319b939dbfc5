"""Dynamic pruning: exact top-k retrieval for a batch of requests without scoring every match.

Joining all keywords to all their postings scales with queries times documents, because frequent
terms are frequent on both sides of the join. This module reads only the postings that can affect
the result, following threshold algorithms (Fagin, Lotem and Naor 2003; Turtle and Flood 1995):

1. Each token's postings are bucketed into *tiers* of nearly equal weight.
2. The k-th highest weight of any single term gives a lower bound, the *floor*, on the request's
   k-th best score.
3. To reach the floor, a document needs a term that contributes at least a *cutoff*, so only tiers
   above the cutoff are scanned. Posting lists shorter than those tiers are scanned in full.
4. If many documents tie in the only partially scanned list, only the lowest ids can make the top k,
   so only that prefix of the tier, its *lead*, is scanned. If they tie in several lists, as
   duplicate documents do, all but the lowest ids of each duplicate group are dropped first.
5. For documents that can still reach the floor, the remaining terms are looked up by key.

No heuristic limits are applied: every pruned document is provably outside the top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.hashing import hash_row_set
from termloom.functions.scores import TIE_MARGIN
from termloom.plans.joins import join_many_to_many, lookup_join
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.plans.sizing import is_affordable

LEAD_SIZE = 32

_TIER_KEYS = ["token", "tier"]
_TIERS_PER_DOUBLING = 8

# A weight's contribution to a score: null contributes nothing, and NaN sorts above every number.
_TIER_WEIGHT_EXPR = "nanvl(coalesce(weight, 0), double('inf'))"


def score_with_pruning(
    terms: DataFrame,
    postings: DataFrame,
    quality: float,
    *,
    headroom: float = 1.0,
    lead_size: int = LEAD_SIZE,
) -> DataFrame:
    """Return ``request, doc_id, doc_rank`` with exact scores for a superset of each request's top documents.

    :param terms: ``request, token, depth, boost``.
    :param postings: ``token, doc_id, weight, sure`` for the tokens in ``terms``.
    :param headroom: lowers the floor by this factor, for callers that later boost documents matching multiple terms.
    :param lead_size: number of documents to scan in a tied tier. Ties are not pruned for requests with a greater depth.
    """
    tiered_postings = postings.selectExpr(
        "token",
        "doc_id",
        "weight",
        f"coalesce(floor(log2({_TIER_WEIGHT_EXPR}) * {_TIERS_PER_DOUBLING}), -1000000) AS tier",
        "sure AND weight IS NOT NULL AND abs(weight) < double('inf') AS sure",
    )
    stored_postings, posting_metrics = store_with_metrics(
        tiered_postings, n_postings="count(*)"
    )
    term_bounds = _with_cutoffs(
        lookup_join(
            terms, materialize(_build_tiers(stored_postings, lead_size)), "token"
        ),
        quality,
        headroom,
    )
    scan_plan, scan_metrics = store_with_metrics(
        _choose_tiers(term_bounds, lead_size),
        n_read="sum(double(n_read))",
        deepest="max(depth)",
    )
    if headroom == 1 and not is_affordable(
        stored_postings.sparkSession,
        scan_metrics["n_read"],
        posting_metrics["n_postings"],
    ):
        stored_postings = _drop_excess_duplicates(
            stored_postings, scan_metrics["deepest"]
        )
    return _complete_scores(
        _find_candidates(scan_plan, stored_postings, lead_size),
        scan_plan,
        stored_postings,
    )


def _build_tiers(postings: DataFrame, lead_size: int) -> DataFrame:
    """Return one row per token with its ``df`` and its ``tiers`` in descending weight order."""
    return (
        postings.groupBy("token", "tier")
        .agg(
            F.expr(f"max({_TIER_WEIGHT_EXPR}) AS high"),
            F.expr(f"min({_TIER_WEIGHT_EXPR}) AS low"),
            F.expr("count(*) AS n"),
            F.expr("count_if(sure) AS n_sure"),
        )
        .selectExpr(
            "*",
            "sum(n_sure) OVER (PARTITION BY token ORDER BY tier DESC) AS sure_so_far",
            f"high = low AND n_sure > {lead_size} AS has_lead",
        )
        .groupBy("token")
        .agg(
            F.expr("sum(n) AS df"),
            F.expr(
                "sort_array(collect_list(struct(tier, high, low, n, sure_so_far, has_lead)), false) AS tiers"
            ),
        )
    )


def _with_cutoffs(terms: DataFrame, quality: float, headroom: float) -> DataFrame:
    """Add each request's ``floor`` and ``cutoff`` to its terms.

    A term's contribution is bounded above by ``most``, from its top weight, and below by ``penalty``,
    from any negative weights. If no term contributes more than x, a score is at most the sum of
    min(x, ``most``) over the terms. The cutoff is the x at which that sum reaches the target. With terms
    sorted by ``most``, it is the maximum even split of the remaining target across the remaining terms.
    """
    preceding_window = "PARTITION BY request ORDER BY most, token ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        terms.selectExpr(
            "*",
            "boost * greatest(tiers[0].high, 0) AS most",
            "boost * least(element_at(tiers, -1).low, 0) AS penalty",
            "boost * get(filter(tiers, t -> t.sure_so_far >= depth), 0).low AS proven",
        )
        .selectExpr(
            "*",
            "count(*) OVER (PARTITION BY request) AS n_terms",
            "sum(penalty) OVER (PARTITION BY request) AS penalties",
            "coalesce(max(proven) OVER (PARTITION BY request), double('-inf')) AS best_proven",
            f"count(*) OVER ({preceding_window}) AS n_weaker",
            f"coalesce(sum(most) OVER ({preceding_window}), 0) AS most_of_weaker",
        )
        .selectExpr(
            "*",
            f"best_proven * {(1 - 1e-12) / headroom}D + penalties * (1 + 1e-12) - {TIE_MARGIN}D AS floor",
        )
        .selectExpr(
            "*",
            f"if(penalties = 0, greatest(floor, floor / {quality}D), floor) AS target",
        )
        .selectExpr(
            "*",
            "least(floor, max((target - most_of_weaker) / (n_terms - n_weaker)) OVER (PARTITION BY request)) AS cutoff",
        )
    )


def _choose_tiers(terms: DataFrame, lead_size: int) -> DataFrame:
    """Select the tiers to scan for each term (``opened``) and bound the contribution of a skipped posting (``unread``).

    A posting list is scanned in full (``whole``) if that costs no more than looking up all candidates in it.
    If only one list remains (``alone``), a document in no other list must reach the floor on that term only.
    """
    request_window = Window.partitionBy("request")
    tier_bound_sql = "boost * greatest(t.high, 0)"
    lead_only_sql = f"(alone AND coalesce(depth <= {lead_size}, false) AND t.has_lead)"
    n_above_cutoff = F.expr(
        f"aggregate(tiers, 0L, (n, t) -> n + if({tier_bound_sql} >= cutoff, t.n, 0))"
    )
    is_longest = F.row_number().over(request_window.orderBy(F.desc("df"), "token")) == 1
    return (
        terms.withColumn(
            "whole",
            ~is_longest & (F.col("df") <= F.sum(n_above_cutoff).over(request_window)),
        )
        .withColumn(
            "alone",
            F.expr("NOT whole AND penalties = 0")
            & (F.count_if(~F.col("whole")).over(request_window) == 1),
        )
        .withColumn(
            "bar",
            F.expr(
                "CASE WHEN whole THEN double('-inf') WHEN alone THEN floor ELSE cutoff END"
            ),
        )
        .selectExpr(
            "request",
            "token",
            "boost",
            "floor",
            "target",
            "depth",
            f"transform(filter(tiers, t -> {tier_bound_sql} >= bar), t -> (t.tier AS tier, {lead_only_sql} AS lead_only)) AS opened",
            f"array_max(transform(tiers, t -> if({tier_bound_sql} < bar OR {lead_only_sql}, {tier_bound_sql}, NULL))) AS unread",
            f"aggregate(tiers, 0L, (n, t) -> n + if({tier_bound_sql} < bar OR {lead_only_sql}, 0, t.n)) AS n_read",
        )
        .selectExpr(
            "*",
            "target - coalesce(sum(unread) OVER (PARTITION BY request), 0) AS needed",
        )
    )


def _drop_excess_duplicates(postings: DataFrame, depth: int) -> DataFrame:
    """Keep only the ``depth`` lowest ids among documents with identical postings, since they tie in every request.

    A document that is not ``sure`` is never treated as a duplicate of another.
    """
    signature = hash_row_set("token", "weight", F.when(~F.col("sure"), F.col("doc_id")))
    retained_docs = top_k_per_group(
        postings.groupBy("doc_id").agg(signature.alias("signature")),
        ["signature"],
        ["doc_id"],
        depth,
    )
    return materialize(
        postings.join(
            materialize(retained_docs.select("doc_id")), "doc_id", "left_semi"
        )
    )


def _find_candidates(
    scan_plan: DataFrame, postings: DataFrame, lead_size: int
) -> DataFrame:
    """Return documents in the selected tiers that can reach the floor, with their score from fully scanned lists (``settled``)."""
    selected_tiers = scan_plan.select(
        "request", "token", "boost", "unread", "floor", "needed", F.inline("opened")
    )
    full_tier_matches = join_many_to_many(
        selected_tiers.filter("NOT lead_only"), postings, _TIER_KEYS
    )
    tied_tiers = selected_tiers.filter("lead_only")
    matches = full_tier_matches.unionByName(
        lookup_join(
            tied_tiers,
            _leading_postings(
                postings, tied_tiers.select(*_TIER_KEYS).distinct(), lead_size
            ),
            _TIER_KEYS,
        )
    )
    return (
        matches.groupBy("request", "doc_id")
        .agg(
            F.expr("sum(boost * weight) FILTER (WHERE unread IS NULL) AS settled"),
            F.expr(
                "sum(coalesce(boost * weight, 0) - coalesce(unread, 0)) >= max(needed) AS may_win"
            ),
            F.expr("sum(boost * weight) >= max(floor) AS holds_floor"),
        )
        .filter("may_win OR holds_floor")
        .select("request", "doc_id", "settled")
    )


def _leading_postings(
    postings: DataFrame, tiers: DataFrame, lead_size: int
) -> DataFrame:
    """Return the shortest prefix of each given tier, by ``doc_id``, that includes ``lead_size`` postings marked ``sure``."""
    guaranteed_postings = lookup_join(
        postings.filter("sure"), tiers, _TIER_KEYS, "left_semi"
    )
    max_doc_ids = (
        top_k_per_group(guaranteed_postings, _TIER_KEYS, ["doc_id"], lead_size)
        .groupBy(*_TIER_KEYS)
        .agg(F.max("doc_id").alias("last_id"))
    )
    return (
        lookup_join(postings, materialize(max_doc_ids), _TIER_KEYS)
        .filter("doc_id <= last_id")
        .drop("last_id")
    )


def _complete_scores(
    candidates: DataFrame, scan_plan: DataFrame, postings: DataFrame
) -> DataFrame:
    """Complete each candidate's score by looking up its weights in the posting lists that were not fully scanned."""
    pruned_terms = scan_plan.filter("unread IS NOT NULL").select(
        "request", "token", "boost"
    )
    probes = materialize(lookup_join(candidates, pruned_terms, "request", "left"))
    matched_postings = lookup_join(
        probes.filter("token IS NOT NULL"), postings, ["token", "doc_id"]
    )
    partial_scores = probes.select("request", "doc_id", "settled").unionByName(
        matched_postings.selectExpr("request", "doc_id", "boost * weight AS looked_up"),
        allowMissingColumns=True,
    )
    return partial_scores.groupBy("request", "doc_id").agg(
        F.expr(
            "coalesce(max(settled) + sum(looked_up), max(settled), sum(looked_up)) AS doc_rank"
        )
    )
