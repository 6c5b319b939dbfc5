"""Tests for blockwise nearest-neighbour search."""

from __future__ import annotations

import re

from termloom import index_corpus
from termloom.operators import closest, neighbours
from termloom.plans.sizing import BLOCK_ENTRIES, ROWS_PER_TASK
from tests import test_neighbours
from tests.support import assert_rows_equal, make_corpus, settings

SMALL_BLOCK_SETTINGS = {BLOCK_ENTRIES: "600", ROWS_PER_TASK: "1000"}


def has_pair_shuffle(plans):
    return any(
        re.search(r"hashpartitioning\(shape#[^)]*other_shape#", plan) for plan in plans
    )


def test_neighbours_are_exact_without_shuffling_candidate_pairs(
    spark, stored_plans, monkeypatch
):
    monkeypatch.setattr(closest, "_DENSE_CELLS", 1000)
    monkeypatch.setattr(closest, "_PENDING_PAIRS", 10)
    texts = test_neighbours.make_near_duplicate_texts()
    with settings(spark, SMALL_BLOCK_SETTINGS):
        neighbours_df = neighbours.cosine_neighbours(
            index_corpus(make_corpus(spark, texts))
        )
    assert_rows_equal(neighbours_df, test_neighbours.closest(texts, 5, 0.4))
    assert not has_pair_shuffle(stored_plans)
