"""Tests for cosine search over a large index."""

from __future__ import annotations

from tests.scale.support import verify_job_and_get_plan


def test_vector_norms_are_computed_without_window_sort(
    spark, awkward_dir, stored_plans
):
    plans = [
        verify_job_and_get_plan(spark, "search_cosine", awkward_dir),
        *stored_plans,
    ]
    assert not any("windowspecdefinition(doc_id" in plan for plan in plans)
