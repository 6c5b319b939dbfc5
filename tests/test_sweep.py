"""Test blockwise document ranking against brute-force scoring."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termloom.plans.scratch import materialize
from termloom.plans.sizing import BLOCK_ENTRIES
from termloom.search.retrieval import Postings, best_hits
from tests.support import (
    FORCE_PRUNING_SETTINGS,
    assert_rows_equal,
    collect_rows,
    settings,
)
from tests.test_search import compute_brute_force_ranks, make_random_case

BLOCKWISE_CONF = {**FORCE_PRUNING_SETTINGS, BLOCK_ENTRIES: "140"}


@pytest.mark.parametrize("kind", ["counts", "near ties", "fractions"])
def test_blockwise_ranking_returns_only_top_k_hits(spark, kind):
    postings_df, terms_df = make_random_case(spark, kind)
    with settings(spark, BLOCKWISE_CONF):
        scores_df = Postings(postings_df).contenders(terms_df)
    assert_rows_equal(
        scores_df,
        collect_rows(
            best_hits(compute_brute_force_ranks(postings_df, terms_df), 5).drop(
                "position"
            )
        ),
    )


def test_blockwise_ranking_matches_brute_force_after_post_filtering(spark):
    postings_df, terms_df = make_random_case(spark, "ties")
    with settings(spark, BLOCKWISE_CONF):
        scores_df = materialize(
            Postings(postings_df, sure=F.expr("doc_id % 3 > 0")).contenders(terms_df)
        )
    for predicate in ("true", "doc_id % 6 > 0", "doc_id % 3 > 0"):
        assert_rows_equal(
            best_hits(scores_df.filter(predicate), 5),
            collect_rows(
                best_hits(
                    compute_brute_force_ranks(postings_df, terms_df).filter(predicate),
                    5,
                )
            ),
        )


def test_ranking_handles_null_negative_and_non_finite_weights(spark):
    postings_df, terms_df = make_random_case(spark, "unruly")
    with settings(spark, BLOCKWISE_CONF):
        hits_df = Postings(postings_df).best(terms_df.filter("request < 20"), 5)
    assert_rows_equal(
        hits_df,
        collect_rows(
            best_hits(
                compute_brute_force_ranks(postings_df, terms_df.filter("request < 20")),
                5,
            )
        ),
    )


def test_headroom_adds_only_multi_term_matches_that_could_reach_top_k(spark):
    postings_df, terms_df = make_random_case(spark, "fractions")
    with settings(spark, BLOCKWISE_CONF):
        scores_df = Postings(postings_df).contenders(terms_df, headroom=2.0)
    all_scores_df = compute_brute_force_ranks(postings_df, terms_df)
    thresholds_df = (
        best_hits(all_scores_df, 5)
        .groupBy("request")
        .agg(F.min("doc_rank").alias("last_rank"))
    )
    term_counts_df = (
        terms_df.join(postings_df, "token").groupBy("request", "doc_id").count()
    )
    candidates_df = all_scores_df.join(term_counts_df, ["request", "doc_id"]).join(
        thresholds_df, "request"
    )
    assert_rows_equal(
        scores_df,
        collect_rows(
            candidates_df.filter(
                "doc_rank * least(count, 2) >= last_rank - 1e-9"
            ).select(*scores_df.columns)
        ),
    )
