"""Helpers for running jobs as if every input were too large to broadcast."""

from __future__ import annotations

from pyspark.sql import SparkSession

from termloom.cli import JOBS
from termloom.plans.sizing import ROWS_PER_TASK
from tests.support import (
    FORCE_LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    physical_plan,
    settings,
)
from tests.test_jobs_against_sql import EXPECTED_SQL_BY_JOB

LARGE_SCALE_SETTINGS = {**FORCE_LARGE_INPUT_SETTINGS, ROWS_PER_TASK: "1000000"}

# Matches the Bloom filter join in a physical plan.
BLOOM_FILTER_PLAN_PATTERN = r"BroadcastHashJoin \[pmod\(_hash"


def verify_job_and_get_plan(spark: SparkSession, job_name: str, data_dir: str) -> str:
    """Assert that a job's output matches its reference SQL, and return the physical plan of its final step."""
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = JOBS[job_name](spark, data_dir)
        plan = physical_plan(result_df)
        assert_matches_sql(result_df, EXPECTED_SQL_BY_JOB[JOBS[job_name]], data_dir)
    return plan
