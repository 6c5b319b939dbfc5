"""Tests for filtered, paginated search over a large index."""

from __future__ import annotations

import re

from tests.scale.support import BLOOM_FILTER_PLAN_PATTERN, verify_job_and_get_plan


def test_filtered_search_applies_bloom_filter_to_postings(
    spark, awkward_dir, stored_plans
):
    plans = [
        verify_job_and_get_plan(spark, "search_filtered_pages", awkward_dir),
        *stored_plans,
    ]
    assert any(
        re.search(BLOOM_FILTER_PLAN_PATTERN, plan) and "within" in plan
        for plan in plans
    )
