"""Exact top-k retrieval for a batch of requests, for any score that is a sum over terms."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import score_sort_keys
from termloom.plans.joins import join_many_to_many, lookup_join
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.plans.sizing import (
    materialize_if_multi_source,
    fits_broadcast,
    is_affordable,
)
from termloom.search.pruning import LEAD_SIZE, score_with_pruning
from termloom.search.sweep import score_with_block_sweep


class Postings:
    """Weighted posting lists that can serve any number of requests.

    :param weights: ``token, doc_id, weight``, unique per token and document. The rows are read more
        than once, so they should be materialized or cheap to recompute. Both keys may be of any
        sortable type, and weights may be negative, null or non-finite.
    :param factor: multiplier for all weights of a token. It must be non-negative and may reference the token's ``df``.
    :param sure: false for postings that the caller may filter out of the results, so they never cause others to be pruned.
    :param frequencies: optional precomputed posting list lengths as ``token, df``, to avoid counting them.
    """

    def __init__(
        self,
        weights: DataFrame,
        *,
        factor: Column | float = 1.0,
        sure: Column | bool = True,
        frequencies: DataFrame | None = None,
    ):
        self.rows = weights.select(
            "token",
            "doc_id",
            F.expr("double(weight) AS weight"),
            F.lit(sure).alias("sure"),
        )
        self.factor = F.lit(factor)
        self.frequencies = frequencies

    def best(self, terms: DataFrame, k: int, *, quality: float = 1.0) -> DataFrame:
        """Return the top ``k`` documents for each request: ``request, position, doc_id, doc_rank``."""
        return best_hits(
            self.contenders(terms.withColumn("depth", F.lit(k)), quality=quality), k
        )

    def contenders(
        self, terms: DataFrame, *, quality: float = 1.0, headroom: float = 1.0
    ) -> DataFrame:
        """Return ``request, doc_id, doc_rank`` with exact scores for a superset of each request's top documents.

        The join cardinality is computed up front. If it is only a small multiple of the posting count,
        exhaustive scoring is cheaper than pruning, which takes several passes over the postings.
        Otherwise documents are scored with a block sweep, falling back to tiered pruning where that does not apply.

        :param terms: one row per ``request`` and ``token``, with the number of top documents to retrieve
            as ``depth``, and optionally a non-negative ``boost``. A term with null depth contributes to
            scores, but its documents are not assumed to be results; each request needs a term with non-null depth.
        :param quality: below 1, a document may be missed if its replacement has at least this fraction of its score.
        :param headroom: maximum factor by which the caller may later boost a document that matches multiple terms.
        """
        if not 0 < quality <= 1:
            raise ValueError(f"quality must be above 0 and at most 1, but is {quality}")
        boost_sql = "boost" if "boost" in terms.columns else "1D AS boost"
        terms = materialize_if_multi_source(
            terms.selectExpr("request", "token", "depth", boost_sql)
        )
        requested_tokens = terms.groupBy("token").agg(
            F.count("*").alias("n_requests"), F.max("depth").alias("deepest")
        )
        token_stats, metrics = store_with_metrics(
            self._lengths(requested_tokens).join(requested_tokens, "token"),
            postings="sum(df)",
            matches="sum(double(df) * n_requests)",
            deepest="max(deepest)",
        )
        terms = (
            lookup_join(terms, token_stats, "token")
            .withColumn("boost", F.col("boost") * self.factor)
            .select(*terms.columns)
        )

        if quality == 1 and is_affordable(
            terms.sparkSession, metrics["matches"], metrics["postings"]
        ):
            matches = join_many_to_many(
                materialize(terms), self.rows, "token", n_pairs=metrics["matches"]
            )
            return matches.groupBy("request", "doc_id").agg(
                F.expr("sum(boost * weight) AS doc_rank")
            )
        if (
            quality == 1
            and (
                scores := score_with_block_sweep(
                    terms, self.rows, token_stats, headroom
                )
            )
            is not None
        ):
            return scores
        if metrics["deepest"] <= LEAD_SIZE:
            return score_with_pruning(
                terms,
                lookup_join(self.rows, token_stats, "token", "left_semi"),
                quality,
                headroom=headroom,
            )

        def score_bucket(bucket_terms: DataFrame, depth: int) -> DataFrame:
            postings = lookup_join(
                self.rows, bucket_terms.select("token").distinct(), "token", "left_semi"
            )
            return score_with_pruning(
                bucket_terms,
                postings,
                quality,
                headroom=headroom,
                lead_size=max(depth, LEAD_SIZE),
            )

        return _apply_by_depth_bucket(
            terms, F.max("depth").over(Window.partitionBy("request")), score_bucket
        )

    def _lengths(self, requested_tokens: DataFrame) -> DataFrame:
        if self.frequencies is not None:
            return self.frequencies
        postings = (
            self.rows.join(requested_tokens, "token", "left_semi")
            if fits_broadcast(requested_tokens)
            else self.rows
        )
        return postings.groupBy("token").agg(F.count("*").alias("df"))


def best_hits(ranks: DataFrame, k: int) -> DataFrame:
    """Return each request's top ``k`` rows by ``doc_rank``, numbered by ``position``. Break ties by lowest ``doc_id``."""
    other_columns = [name for name in ranks.columns if name != "request"]
    return top_k_per_group(
        ranks, ["request"], score_sort_keys("doc_rank", "doc_id"), k
    ).select("request", "position", *other_columns)


def top_hits_by_depth(ranks: DataFrame, depths: DataFrame) -> DataFrame:
    """Like ``best_hits``, but limit each ``request`` to its ``depth`` in ``depths``, whose columns are joined to the hits."""
    return _apply_by_depth_bucket(
        lookup_join(ranks, depths, "request"), F.col("depth"), best_hits
    ).filter("position <= depth")


def _apply_by_depth_bucket(
    rows: DataFrame, depth: Column, func: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Apply ``func`` to each depth bucket with that bucket's maximum depth, so deep requests do not slow down shallow ones."""
    rows = materialize(rows.withColumn("request_depth", F.coalesce(depth, F.lit(0))))
    depth_bucket = F.ceil(
        F.log(float(LEAD_SIZE), F.greatest("request_depth", F.lit(2)))
    )
    max_depth_by_bucket = dict(
        rows.groupBy(depth_bucket).agg(F.max("request_depth")).collect()
    ) or {1: 0}
    results = (
        func(rows.filter(depth_bucket == bucket).drop("request_depth"), max_depth)
        for bucket, max_depth in max_depth_by_bucket.items()
    )
    return reduce(DataFrame.unionByName, results)
