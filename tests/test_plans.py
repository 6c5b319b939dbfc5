"""Test skewed joins, row numbering in large groups, scratch tables and snapshots."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termloom.plans.joins import (
    join_many_to_many,
    lookup_join,
    lookup_tokens,
    filter_by_keys,
)
from termloom.plans.ranking import number_rows, top_k_per_group
from termloom.plans.scratch import (
    materialize,
    store_with_metrics,
    release_materialized,
    scratch_scope,
    get_shared_folder,
    write_table,
)
from termloom.plans.sizing import ROWS_PER_TASK, ensure_parallelism
from termloom.sources.snapshots import SnapshotStore
from tests.support import assert_rows_equal, physical_plan, collect_rows, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Build 3,000 rows in which a third share one hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS token"
    return materialize(
        spark.range(3000).selectExpr("id", key_expr, "map('k', array(id)) AS payload")
    )


def largest_partition_fraction(df):
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in collect_rows(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_reduces_skew_and_matches_standard_join(
    spark, skewed, as_if_large, how
):
    lookup_df = spark.range(800).selectExpr("id % 400 AS token", "id AS name")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = lookup_join(skewed, lookup_df, "token", how)
        expected_df = skewed.join(lookup_df, "token", how)
        assert joined_df.columns == expected_df.columns
        assert_rows_equal(joined_df, collect_rows(expected_df))
        assert (
            largest_partition_fraction(joined_df)
            < 0.25
            < largest_partition_fraction(expected_df)
        )


def test_many_to_many_join_emits_each_pair_once_when_both_sides_are_skewed(
    spark, skewed, as_if_large
):
    right_df = spark.range(60).selectExpr(
        "greatest(id - 30, 0) AS token", "id AS other"
    )
    with settings(spark, NO_COALESCE_CONF | {ROWS_PER_TASK: "100"}):
        joined_df = join_many_to_many(skewed.drop("payload"), right_df, "token")
        assert_rows_equal(
            joined_df, collect_rows(skewed.drop("payload").join(right_df, "token"))
        )
        assert largest_partition_fraction(joined_df) < 0.25


def test_single_key_join_of_small_tables_distributes_output_across_partitions(spark):
    left_df, right_df = (
        materialize(
            spark.range(4000, numPartitions=1).selectExpr(
                "0 AS key", f"id AS {col_name}"
            )
        )
        for col_name in "ab"
    )
    partition_sizes = [
        n
        for _, n in join_many_to_many(left_df, right_df, "key")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 4000**2 and max(partition_sizes) < 0.4 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_vocabulary_lookup_broadcasts_only_frequent_tokens(
    skewed, as_if_large, how
):
    frequencies_df = (
        skewed.filter("token < 400").groupBy("token").agg(F.count("*").alias("df"))
    )
    joined_df = lookup_tokens(skewed, frequencies_df, how)
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and "SortMergeJoin" in physical_plan(joined_df)
    assert_rows_equal(
        joined_df, collect_rows(skewed.join(frequencies_df, "token", how))
    )


def test_filter_by_keys_uses_pushdown_for_few_keys_and_join_for_many(
    spark, skewed, as_if_large
):
    pushdown_df, joined_df = (
        filter_by_keys(skewed, spark.range(n), "id") for n in (3, 2500)
    )
    assert "PushedFilters: [In(id" in physical_plan(
        pushdown_df
    ) and "Join" in physical_plan(joined_df)
    assert (pushdown_df.count(), joined_df.count()) == (3, 2500)


def test_ensure_parallelism_does_not_shuffle_large_input(skewed, as_if_large):
    assert "Exchange" not in physical_plan(
        ensure_parallelism(materialize(skewed.coalesce(1)))
    )


@pytest.mark.parametrize("group", [[], ["token"]])
def test_distributed_row_numbering_matches_window_function(spark, skewed, group):
    order_by = [F.expr("id % 7").desc(), F.col("id")]
    expected_df = skewed.withColumn(
        "position", F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_rows_equal(
            number_rows(skewed, group, order_by), collect_rows(expected_df)
        )


def test_top_k_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = physical_plan(
        top_k_per_group(skewed, ["token"], ["id"], 3)
    ).split("Exchange")[-1]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_top_k_is_exact_for_large_k(spark):
    df = materialize(spark.range(3000).selectExpr("id", "0 AS key"))
    assert_rows_equal(
        top_k_per_group(df, ["key"], ["id"], 1500), [(i, 0, i + 1) for i in range(1500)]
    )


def test_metrics_are_collected_during_write(spark):
    assert store_with_metrics(spark.range(5), n="count(*)", total="sum(id)")[1] == {
        "n": 5,
        "total": 10,
    }
    assert store_with_metrics(
        spark.range(5).filter("id < 0").distinct(), n="count(*)", total="sum(id)"
    )[1] == {"n": 0, "total": 0}


def test_scratch_scope_deletes_only_its_own_tables(spark, tmp_path):
    (tmp_path / "not ours").write_text("keep")
    with settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ), settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
        with scratch_scope(spark):
            file = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
            assert file.is_relative_to(tmp_path) and file.exists()
    assert [entry.name for entry in tmp_path.iterdir()] == ["not ours"]


def test_only_scratch_tables_can_be_released(spark, tmp_path):
    scratch_df = materialize(spark.range(3))
    persistent_df = write_table(spark.range(3), str(tmp_path / "kept"))
    files = [
        Path(urlsplit(df.inputFiles()[0]).path) for df in (scratch_df, persistent_df)
    ]
    release_materialized(scratch_df.select("id"), persistent_df)
    assert [file.exists() for file in files] == [True, True]
    release_materialized(scratch_df)
    assert [file.exists() for file in files] == [False, True]


def test_cluster_without_checkpoint_dir_raises():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_snapshot_is_visible_only_after_commit(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    with pytest.raises(ValueError, match="Nothing was published"):
        store.latest()
    store.publish(numbers=spark.range(2), other=spark.range(1))
    draft = store.update()
    draft.append("numbers", spark.range(2, 3))
    assert store.latest().table("numbers").count() == 2
    draft.commit()
    assert [store.latest().table(name).count() for name in ("numbers", "other")] == [
        3,
        1,
    ]


def test_removing_rows_rewrites_only_affected_parts(spark, tmp_path):
    draft = SnapshotStore(spark, tmp_path).replace()
    draft.append("numbers", spark.range(3))
    draft.append("numbers", spark.range(3, 6).selectExpr("nullif(id, 3) AS id"))
    unaffected_part, affected_part = draft.parts("numbers")
    draft.remove("numbers", F.col("id") > 4)
    assert unaffected_part in draft.parts(
        "numbers"
    ) and affected_part not in draft.parts("numbers")
    assert_rows_equal(draft.table("numbers"), [(0,), (1,), (2,), (None,), (4,)])


def test_folder_is_superseded_when_no_retained_snapshot_references_it(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    first_snapshot = store.publish(changing=spark.range(1), lasting=spark.range(1))
    draft = store.update()
    draft.put("changing", spark.range(2))
    draft.commit()
    assert store.superseded_folders(keep=2) == []
    assert store.superseded_folders(keep=1) == [
        f"{tmp_path}/{first_snapshot.parts('changing')[0]}"
    ]


def test_store_finds_latest_snapshot_and_rejects_conflicting_commit(spark, tmp_path):
    store = SnapshotStore(spark, tmp_path)
    for version in range(1, 11):
        store.replace().commit(written_as=version)
        assert store.latest().facts == {"written_as": version}
    stale_draft = store.update()
    concurrent_draft = store.update()
    concurrent_draft.commit()
    with pytest.raises(FileExistsError):
        stale_draft.commit()
