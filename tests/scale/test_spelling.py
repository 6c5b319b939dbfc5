"""Tests for spelling correction with a large vocabulary."""

from __future__ import annotations

import re

from tests.scale.support import BLOOM_FILTER_PLAN_PATTERN, verify_job_and_get_plan


def test_token_deletion_variants_are_prefiltered_before_shuffle(
    spark, awkward_dir, stored_plans
):
    plans = [
        verify_job_and_get_plan(spark, "search_corrected", awkward_dir),
        *stored_plans,
    ]
    assert any(
        re.search(BLOOM_FILTER_PLAN_PATTERN, plan) and "overlay(" in plan
        for plan in plans
    )
