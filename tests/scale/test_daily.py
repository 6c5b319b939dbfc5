"""Tests for daily search over a large index."""

from __future__ import annotations

import re

from tests.scale.support import BLOOM_FILTER_PLAN_PATTERN, verify_job_and_get_plan


def test_versioned_entries_are_bloom_filtered(spark, awkward_dir, stored_plans):
    plans = [
        verify_job_and_get_plan(spark, "stream_search_live_index", awkward_dir),
        *stored_plans,
    ]
    assert any(
        re.search(BLOOM_FILTER_PLAN_PATTERN, plan) and "until_day" in plan
        for plan in plans
    )
