"""Nearest-neighbour search by cosine similarity of full TF-IDF document vectors.

Two optimizations avoid a pair explosion in large groups of similar texts. Documents with identical
similarity to every other document, such as duplicates, are compared once as a vector group (``shape``).
When many texts share tokens, they are compared blockwise, so only each one's top pairs are written or shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.hashing import hash_row_set
from termloom.functions.scores import TIE_MARGIN, score_sort_keys, round_score
from termloom.operators.close_pairs import (
    alias_as_other,
    compute_pair_cosines,
    entries,
    find_candidate_pairs,
    with_unit_weights_and_bounds,
)
from termloom.operators.closest import VectorBlocks
from termloom.operators.index import TermIndex
from termloom.operators.weighting import with_tf_idf
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized
from termloom.plans.sizing import is_affordable, within_broadcast_budget

MIN_COSINE = 0.4

# The fraction of the minimum cosine that prefix tokens must contribute before a pair is verified.
_PARTIAL_SCORE_RATIO = 0.25

# A document has many tokens, so each token's champion list only needs to supply a few of its candidates.
_CANDIDATES_PER_CHAMPION = 3

_SYMMETRIC_PAIRS_EXPR = "stack(2, shape, other_shape, {0}, other_shape, shape, {0}) AS (shape, other_shape, {0})"


def cosine_neighbours(
    index: TermIndex, k: int = 5, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of at least ``min_cosine``: ``doc_id, position, other_doc_id, cosine``."""
    groups = _VectorGroups.of(index, k, min_cosine)
    if _join_exceeds_task_limit(groups):
        return groups.neighbours(_find_nearest_blockwise(groups))
    vectors = groups.vectors.withColumn("floor", F.lit(min_cosine))
    return groups.neighbours(
        groups.verify(find_candidate_pairs(vectors, groups.evidence))
    )


def approx_cosine_neighbours(
    index: TermIndex, k: int = 5, min_cosine: float = MIN_COSINE, recall: float = 0.9
) -> DataFrame:
    """Return neighbours with exact cosines from a bounded number of candidates per document. Some may be missed.

    The candidate budget is adaptive. It is doubled until its second half contributes less than half of
    ``1 - recall`` of the summed cosines, measured over all documents. If each further doubling adds at
    most two thirds of the previous gain, the sum is then at least ``recall`` times the exact sum.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, but is {recall}")
    groups = _VectorGroups.of(index, k, min_cosine)
    budget = 2 * math.ceil(k / recall)
    while True:
        candidates = materialize(_champion_list_candidates(groups, budget))
        verified = groups.verify(candidates)
        half_budget_sum, full_budget_sum = _sum_top_cosines_by_budget(
            verified, candidates, k, [budget // 2, budget]
        )
        if full_budget_sum - half_budget_sum <= (1 - recall) / 2 * full_budget_sum:
            return groups.neighbours(verified)
        release_materialized(candidates, verified)
        budget *= 2


@dataclass(frozen=True)
class _VectorGroups:
    """Documents grouped by the L2-normalized weights of the tokens they share with any other document.

    :param members: ``doc_id, signature``.
    :param leaders: the ``k + 1`` lowest ids per signature, the only ones that can be returned as
        neighbours. The first is the group's representative.
    :param vectors: ``shape, shared``.
    """

    members: DataFrame
    leaders: DataFrame
    vectors: DataFrame
    k: int
    min_cosine: float

    @classmethod
    def of(cls, index: TermIndex, k: int, min_cosine: float) -> _VectorGroups:
        if min_cosine < 10 * TIE_MARGIN:
            raise ValueError(
                "min_cosine must be above 0; otherwise any two documents are neighbours"
            )
        weights = index.weights().filter("tf_idf > 0")
        # These all support map-side partial aggregation, so documents are grouped before any vector is built.
        shared_terms_hash = hash_row_set("token", "tf", where=F.col("df") > 1)
        signatures = materialize(
            weights.groupBy("doc_id")
            .agg(
                F.struct(
                    shared_terms_hash, F.expr("sum(tf * tf) FILTER (WHERE df = 1)")
                ).alias("signature"),
                F.expr(
                    "sum(tf_idf * tf_idf) FILTER (WHERE df > 1) / sum(tf_idf * tf_idf) AS own_cosine"
                ),
            )
            .filter("own_cosine IS NOT NULL")
        )
        members = signatures.select("doc_id", "signature")
        leaders = materialize(
            top_k_per_group(signatures, ["signature"], ["doc_id"], k + 1)
        )
        duplicates = members.select("doc_id").join(
            leaders.filter("position = 1"), "doc_id", "left_anti"
        )
        duplicates, metrics = store_with_metrics(
            duplicates, n="count(*)", n_bytes="sum(octet_length(string(doc_id)))"
        )
        can_broadcast = within_broadcast_budget(
            duplicates.sparkSession, metrics["n"], metrics["n_bytes"]
        )
        # Shuffle the counts and recompute the weights afterwards, which greatly reduces shuffle size.
        counts = weights.select("doc_id", "token", "tf", "df").repartition("doc_id")
        counts = counts.join(
            F.broadcast(duplicates) if can_broadcast else duplicates,
            "doc_id",
            "left_anti",
        )
        representative_vectors = materialize(
            with_unit_weights_and_bounds(with_tf_idf(counts, index.n_docs), "doc_id")
            .groupBy(F.col("doc_id").alias("shape"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(token, weight, reach)) FILTER (WHERE df > 1)) AS shared"
                )
            )
            .filter("size(shared) > 0")
        )
        return cls(members, leaders, representative_vectors, k, min_cosine)

    @property
    def evidence(self) -> float:
        """The minimum partial score that a candidate pair needs in order to be verified."""
        return _PARTIAL_SCORE_RATIO * self.min_cosine

    def verify(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate group pairs that meet ``min_cosine``, in both directions and with their ``cosine``."""
        symmetric_pairs = compute_pair_cosines(candidates, self.vectors).selectExpr(
            _SYMMETRIC_PAIRS_EXPR.format("cosine")
        )
        return materialize(
            symmetric_pairs.filter(round_score(F.col("cosine")) >= self.min_cosine)
        )

    def neighbours(self, inter_group_pairs: DataFrame) -> DataFrame:
        """Return each document's top ``k`` neighbours from its own group and the groups matched by ``verify``."""
        leaders = self.leaders.withColumn(
            "shape", F.min("doc_id").over(Window.partitionBy("signature"))
        )
        intra_group_pairs = leaders.filter("position = 2").selectExpr(
            "shape", "shape AS other_shape", "own_cosine AS cosine"
        )
        group_candidates = lookup_join(
            inter_group_pairs.unionByName(
                intra_group_pairs.filter(
                    round_score(F.col("cosine")) >= self.min_cosine
                )
            ),
            alias_as_other(leaders.select("shape", "doc_id")),
            "other_shape",
        )
        sort_keys = score_sort_keys("cosine", "other_doc_id")
        signatures = self.leaders.filter("position = 1").selectExpr(
            "doc_id AS shape", "signature"
        )
        top_candidates = (
            top_k_per_group(group_candidates, ["shape"], sort_keys, self.k + 1)
            .drop("position")
            .join(signatures, "shape")
        )
        doc_candidates = lookup_join(self.members, top_candidates, "signature").filter(
            "doc_id <> other_doc_id"
        )
        nearest = top_k_per_group(doc_candidates, ["doc_id"], sort_keys, self.k)
        return nearest.selectExpr(
            "doc_id", "position", "other_doc_id", "least(cosine, 1D) AS cosine"
        )


def _join_exceeds_task_limit(groups: _VectorGroups) -> bool:
    """Check if a self-join could yield too many rows for one task. Each row needs an entry whose bound passes against itself."""
    passes_self_bound = F.col("reach") ** 2 >= groups.min_cosine - groups.evidence
    posting_counts = (
        entries(groups.vectors)
        .groupBy("token")
        .agg(F.count("*").alias("n"), F.count_if(passes_self_bound).alias("m"))
    )
    return not is_affordable(
        posting_counts.sparkSession,
        posting_counts.selectExpr("sum(double(m) * n)").first()[0] or 0,
        0,
    )


def _champion_list_candidates(groups: _VectorGroups, budget: int) -> DataFrame:
    """Return each group's top ``budget`` candidates from its tokens' champion lists (highest-weighted postings).

    Similar documents nearly always share a rare token, whose few postings all fit in its champion list. In a
    large cluster of similar texts, the champions are the most typical members and so are similar to all others.
    A pair's ``cost`` approximates the smallest budget that would have found it.
    """
    threshold = groups.min_cosine - TIE_MARGIN
    prefix_entries = entries(groups.vectors).filter(F.col("reach") >= threshold)
    n_champions = math.ceil(budget / _CANDIDATES_PER_CHAMPION)
    champions = materialize(
        top_k_per_group(
            prefix_entries, ["token"], [F.desc("weight"), "shape"], n_champions
        )
    )
    products = lookup_join(prefix_entries, alias_as_other(champions), "token").filter(
        F.col("reach") * F.col("other_reach") >= threshold
    )
    pairs = products.filter("shape <> other_shape").groupBy(
        "shape", "size", "other_shape", "other_size"
    )
    partial_scores = pairs.agg(
        F.expr("sum(weight * other_weight) AS seen"),
        F.min("other_position").alias("cost"),
    )
    candidates = top_k_per_group(
        partial_scores.filter(F.col("seen") >= groups.evidence),
        ["shape"],
        [F.desc("seen"), "other_shape"],
        budget,
    )
    return candidates.withColumn(
        "cost", F.greatest(F.col("cost") * budget / n_champions, "position")
    )


def _sum_top_cosines_by_budget(
    verified: DataFrame, candidates: DataFrame, k: int, budgets: list[int]
) -> list[float]:
    """For each budget, sum every group's top ``k`` cosines among the pairs whose ``cost`` is within that budget."""
    costs = (
        candidates.selectExpr(_SYMMETRIC_PAIRS_EXPR.format("cost"))
        .groupBy("shape", "other_shape")
        .agg(F.expr("min(cost) AS cost"))
    )
    pairs_by_budget = verified.join(costs, ["shape", "other_shape"]).withColumn(
        "budget", F.explode(F.lit(budgets))
    )
    top_pairs = top_k_per_group(
        pairs_by_budget.filter("cost <= budget"),
        ["budget", "shape"],
        [F.desc("cosine")],
        k,
    )
    sums = dict(top_pairs.groupBy("budget").sum("cosine").collect())
    return [sums.get(budget, 0.0) for budget in budgets]


def _find_nearest_blockwise(groups: _VectorGroups) -> DataFrame:
    """Return each group's ``k`` nearest groups. A group's id is its lowest ``doc_id``, so these contain its top ``k`` documents."""
    blocks = VectorBlocks.of(groups.vectors)
    nearest = blocks.closest(groups.k, groups.min_cosine, groups.evidence)
    release_materialized(blocks.stored)
    return nearest
