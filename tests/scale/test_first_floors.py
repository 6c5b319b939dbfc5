"""Tests for initial score thresholds: lower bounds computed from the whole corpus before any block is searched."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.sizing import BLOCK_ENTRIES
from termloom.search import sweep
from termloom.search.retrieval import Postings, best_hits
from tests.support import (
    FORCE_PRUNING_SETTINGS,
    assert_rows_equal,
    collect_rows,
    settings,
    table,
)
from tests.test_search import POSTINGS_SCHEMA, TERMS_SCHEMA, compute_brute_force_ranks


@pytest.fixture
def waves(spark, monkeypatch) -> Iterator[list[int]]:
    """Force small search blocks and record the number of candidate rows produced in each round."""
    candidate_counts = []
    cross_blocks = sweep.cross_blocks

    def cross_blocks_spy(*args: object, **kwargs: object) -> DataFrame:
        candidates_df = cross_blocks(*args, **kwargs)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    monkeypatch.setattr(sweep, "cross_blocks", cross_blocks_spy)
    with settings(spark, {**FORCE_PRUNING_SETTINGS, BLOCK_ENTRIES: "40"}):
        yield candidate_counts
    assert candidate_counts


def assert_matches_exhaustive_search(
    postings_df: DataFrame, terms_df: DataFrame, k: int
) -> None:
    assert_rows_equal(
        Postings(postings_df).best(terms_df, k),
        collect_rows(best_hits(compute_brute_force_ranks(postings_df, terms_df), k)),
    )


def test_candidates_and_rounds_do_not_grow_with_block_count(spark, waves):
    postings_df = table(
        spark,
        [(token, doc, doc // 80 + 1.0, True) for doc in range(240) for token in (0, 1)],
        POSTINGS_SCHEMA,
    )
    assert_matches_exhaustive_search(
        postings_df,
        table(
            spark,
            [(request, request % 2, 3, 1.0) for request in range(10)],
            TERMS_SCHEMA,
        ),
        3,
    )
    assert len(waves) == 2
    # A request's top three hits may span a block boundary.
    assert sum(waves) <= 2 * 3 * 10


def test_ties_after_rounding_are_broken_by_lowest_doc_id(spark, waves):
    weights = {10: 2.0, 100: 2.0, 190: 2.0 + 1e-9}
    postings_df = table(
        spark,
        [(0, doc, weights.get(doc, 1.0), True) for doc in range(200)],
        POSTINGS_SCHEMA,
    )
    assert_matches_exhaustive_search(
        postings_df,
        table(spark, [(0, 0, 2, 1.0), (1, 0, 2, 0.0), (2, 0, 2, 1e6)], TERMS_SCHEMA),
        2,
    )


def test_skipped_equal_weight_posting_list_contributes_to_scores(spark, waves):
    rows = [(0, doc, 1.0, True) for doc in range(120)] + [
        (1, doc, 9.0, True) for doc in (7, 58, 111)
    ]
    assert_matches_exhaustive_search(
        table(spark, rows, POSTINGS_SCHEMA),
        table(spark, [(0, 0, 2, 1.0), (0, 1, 2, 1.0)], TERMS_SCHEMA),
        2,
    )


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_null_ids_are_ranked_and_duplicate_postings_are_summed(spark, waves, id_type):
    rows = [(0, doc, 1.0, True) for doc in [*range(100), None, 70, 70, 70]]
    postings_df = table(spark, rows, POSTINGS_SCHEMA).withColumn(
        "doc_id", F.col("doc_id").cast(id_type)
    )
    assert_matches_exhaustive_search(
        postings_df, table(spark, [(0, 0, 3, 1.0)], TERMS_SCHEMA), 3
    )
