"""Tests for Bloom filter prefiltering when the key set is too large to broadcast."""

from __future__ import annotations

from termloom.plans.joins import prefilter_by_keys
from termloom.plans.sizing import BROADCAST_BYTES
from tests.scale.support import LARGE_SCALE_SETTINGS
from tests.support import physical_plan, collect_rows, settings


def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(spark):
    df = spark.range(20_000).selectExpr("string(id % 7) AS word", "id")
    keys_df = df.filter("id % 20 = 0").selectExpr("word", "int(id) AS id")
    with settings(spark, {**LARGE_SCALE_SETTINGS, BROADCAST_BYTES: "20000"}):
        filtered_df = prefilter_by_keys(df, keys_df, ["id", "word"])
        assert "Exchange hashpartitioning" not in physical_plan(filtered_df)
        assert (
            set(collect_rows(keys_df)) <= set(collect_rows(filtered_df))
            and filtered_df.count() < 1200
        )


def test_saturated_bloom_filter_does_not_drop_or_duplicate_rows(spark):
    df = spark.range(5000)
    with settings(spark, {**LARGE_SCALE_SETTINGS, BROADCAST_BYTES: "0"}):
        assert sorted(
            collect_rows(prefilter_by_keys(df, df.union(df), "id"))
        ) == collect_rows(df)
