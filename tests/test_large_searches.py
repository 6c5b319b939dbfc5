"""Test that searches with too many matches to join return the expected rows without shuffling the matches."""

from __future__ import annotations

import re

import pytest

from termloom.cli import JOBS
from termloom.plans.sizing import BLOCK_ENTRIES
from termloom.search import retrieval
from tests.support import assert_matches_sql, settings
from tests.test_jobs_against_sql import EXPECTED_SQL_BY_JOB

SEARCHES = [
    "tune_bm25",
    "search_cosine",
    "search_bm25",
    "search_with_feedback",
    "more_like_this",
    "recommend_songs",
    "search_corrected",
    "search_filtered_pages",
    "stream_search_live_index",
    "hit_snippets",
]


@pytest.mark.parametrize("name", SEARCHES)
def test_matches_are_aggregated_without_shuffle(
    spark, awkward_dir, stored_plans, monkeypatch, name
):
    monkeypatch.setattr(retrieval, "is_affordable", lambda *_: False)
    with settings(spark, {BLOCK_ENTRIES: "1000"}):
        assert_matches_sql(
            JOBS[name](spark, awkward_dir), EXPECTED_SQL_BY_JOB[JOBS[name]], awkward_dir
        )
    assert not any(
        re.search(r"hashpartitioning\(request#\w+, doc_id#\w+, \d+\)", plan)
        for plan in stored_plans
    )
