"""Tests for joining term counts to a vocabulary that is too large to broadcast."""

from __future__ import annotations

from termloom.operators.weighting import document_frequency, join_tf_idf
from termloom.plans.scratch import materialize
from tests.support import (
    FORCE_LARGE_INPUT_SETTINGS,
    assert_rows_equal,
    collect_rows,
    settings,
)


def test_join_does_not_rematerialize_counts(spark, stored_plans):
    token_expr = (
        "explode(array('common', repeat('long', 30), string(id), NULL)) AS token"
    )
    counts_df = materialize(
        spark.range(200).selectExpr("id AS doc_id", token_expr, "1L AS tf")
    )
    frequencies_df = materialize(document_frequency(counts_df).filter("token <> '7'"))
    expected = collect_rows(
        counts_df.join(frequencies_df, "token", "left").select("doc_id", "token", "df")
    )
    stored_plans.clear()
    with settings(spark, FORCE_LARGE_INPUT_SETTINGS):
        assert_rows_equal(
            join_tf_idf(counts_df, frequencies_df, 200).select("doc_id", "token", "df"),
            expected,
        )
    assert not any("doc_id" in plan for plan in stored_plans)
