"""Test term matrix multiplication when neither dimension is small enough to broadcast."""

from __future__ import annotations

import pytest

from termloom import index_corpus
from termloom.learning.random_walk import random_walk_scores
from termloom.plans.sizing import ROWS_PER_TASK
from tests.support import (
    FORCE_LARGE_INPUT_SETTINGS,
    assert_rows_equal,
    make_corpus,
    physical_plan,
    settings,
)

LARGE_INPUT_CONF = {**FORCE_LARGE_INPUT_SETTINGS, ROWS_PER_TASK: "10000"}


def count_doc_id_shuffles(df):
    return physical_plan(df).count("Exchange hashpartitioning(doc_id")


def test_random_walk_on_large_corpus_uses_bucketed_scan(spark, stored_plans):
    index = index_corpus(make_corpus(spark, ["sea sky"] * 40 + ["moon"]))
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(
            random_walk_scores(index, ["sea"], steps=2),
            [(doc_id, 1 / 40) for doc_id in range(1, 41)],
        )
    assert "Bucketed: true" in stored_plans[-1]
