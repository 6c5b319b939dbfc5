"""Tests for relevance feedback over a large index."""

from __future__ import annotations

import re

from tests.scale.support import BLOOM_FILTER_PLAN_PATTERN, verify_job_and_get_plan


def test_feedback_terms_are_bloom_filtered_to_hit_documents(
    spark, awkward_dir, stored_plans
):
    plans = [
        verify_job_and_get_plan(spark, "search_with_feedback", awkward_dir),
        *stored_plans,
    ]
    assert any(
        re.search(BLOOM_FILTER_PLAN_PATTERN, plan) and "terms#" in plan
        for plan in plans
    )
