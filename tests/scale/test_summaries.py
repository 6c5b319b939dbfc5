"""Tests for document summarisation on a large corpus."""

from __future__ import annotations

from termloom.operators.summaries import summarise
from tests.scale.support import verify_job_and_get_plan
from tests.support import assert_rows_equal, make_corpus


def test_sentences_are_not_shuffled_or_materialized(spark, awkward_dir, stored_plans):
    plan = verify_job_and_get_plan(spark, "summarise_documents", awkward_dir)
    assert not any(
        "Exchange" in line and "sentence" in line for line in plan.splitlines()
    )
    assert not any("sentence" in plan for plan in stored_plans)


def test_skips_duplicate_sentences_and_sentences_without_weighted_terms(spark):
    corpus = make_corpus(
        spark, ["The. Sea sky! sea, sky\nSky sea", "moon", "the", None]
    )
    expected = [
        (1, 1, 2, "Sea sky!", 1.0),
        (1, 2, 4, "Sky sea", 1.0),
        (2, 1, 1, "moon", 1.0),
    ]
    assert_rows_equal(summarise(corpus), expected)
    assert_rows_equal(summarise(corpus, 0), [])


def test_duplicate_rows_do_not_change_scores(spark):
    corpus = make_corpus(spark, ["sea sky", "moon"])
    assert_rows_equal(
        summarise(corpus.union(corpus)),
        [(1, 1, 1, "sea sky", 1.0), (2, 1, 1, "moon", 1.0)] * 2,
    )
