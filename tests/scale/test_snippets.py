"""Tests for snippet extraction on a large corpus."""

from __future__ import annotations

import re

from tests.scale.support import BLOOM_FILTER_PLAN_PATTERN, verify_job_and_get_plan


def test_index_entries_texts_and_lines_are_prefiltered_by_hits(
    spark, awkward_dir, stored_plans
):
    plans = [verify_job_and_get_plan(spark, "hit_snippets", awkward_dir), *stored_plans]
    for column in ("terms#", "raw_text#", "line#"):
        assert any(
            re.search(BLOOM_FILTER_PLAN_PATTERN, plan) and column in plan
            for plan in plans
        )
