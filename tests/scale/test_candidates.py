"""Tests for candidate neighbour verification on a large corpus."""

from __future__ import annotations

from termloom import index_corpus
from termloom.operators.neighbours import approx_cosine_neighbours
from tests.scale.support import LARGE_SCALE_SETTINGS
from tests.support import assert_rows_equal, make_corpus, collect_rows, settings
from tests.test_neighbours import make_near_duplicate_texts


def test_vectors_joined_to_candidate_pairs_are_not_materialized(spark, stored_plans):
    index = index_corpus(make_corpus(spark, make_near_duplicate_texts()))
    expected = collect_rows(approx_cosine_neighbours(index))
    stored_plans.clear()
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert_rows_equal(approx_cosine_neighbours(index), expected)
    assert not any(
        "FileScan" in line and "weights#" in line
        for plan in stored_plans
        for line in plan.splitlines()
    )
