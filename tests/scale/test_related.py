"""Tests for related-document (more-like-this) search over a large index."""

from __future__ import annotations

import re

from tests.scale.support import verify_job_and_get_plan


def test_selects_key_terms_without_materializing_entries(
    spark, awkward_dir, stored_plans
):
    plans = [
        verify_job_and_get_plan(spark, "more_like_this", awkward_dir),
        *stored_plans,
    ]
    assert not any(
        re.search(r"ReadSchema: struct<doc_id:bigint,token:string,tf:bigint>", plan)
        for plan in plans
    )
