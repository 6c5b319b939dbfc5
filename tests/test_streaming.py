"""Test that streaming results are independent of micro-batch boundaries, crashes and restarts."""

from __future__ import annotations

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from termloom.jobs import search_sql, streams, streams_sql
from termloom.operators.changes import CorpusStore
from termloom.sources.snapshots import Draft, SnapshotStore
from termloom.sources.tables import STREAM_SCHEMAS
from termloom.streaming import journal
from tests import plain
from tests.small_tables import START
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    make_corpus,
    collect_rows,
    run_sql,
    running,
    table,
    wait_until,
)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash in the middle of a micro-batch."""


class FileStreamFeeder:
    """A copy of the test tables in which the streamed tables start empty and receive rows one file at a time."""

    def __init__(self, source: str, target_dir: Path, *streamed_tables: str):
        shutil.copytree(
            source,
            target_dir,
            ignore=lambda *_: [
                f"{table_name}.parquet" for table_name in streamed_tables
            ],
        )
        self.folder = str(target_dir)
        self.rows = {
            table_name: pq.read_table(f"{source}/{table_name}.parquet")
            for table_name in streamed_tables
        }
        for table_name in streamed_tables:
            (target_dir / f"{table_name}.parquet").mkdir()

    def deliver(self, table_name, rows):
        table_dir = Path(self.folder, f"{table_name}.parquet")
        pq.write_table(rows, table_dir / ".arriving")
        (table_dir / ".arriving").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )


def run_with_crash_and_restart(spark, monkeypatch, job, table_name, source, tmp_path):
    """Process half of the rows, crash between writing and committing the rest, then restart the job."""
    feeder = FileStreamFeeder(source, tmp_path / "tables", table_name)
    output_dir = tmp_path / "output"
    rows = feeder.rows[table_name]
    feeder.deliver(table_name, rows.slice(len(rows) // 2))
    assert not job(spark, feeder.folder, output_dir).isEmpty()

    def simulate_crash(*_, **__):
        raise SimulatedCrash

    feeder.deliver(table_name, rows.slice(0, len(rows) // 2))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Draft, "commit", simulate_crash)
        job(spark, feeder.folder, output_dir)
    assert not spark.streams.active
    return job(spark, feeder.folder, output_dir)


@pytest.mark.parametrize(
    ("job", "name", "sql"),
    [
        (streams.search_stream, "search_queries", search_sql.STANDARD_HITS),
        (
            streams.stream_vocabulary,
            "song_files",
            streams_sql.VOCABULARY_WITH_OCCURRENCES,
        ),
        (
            streams.stream_saved_search_alerts,
            "song_changes",
            streams_sql.SAVED_SEARCH_ALERTS,
        ),
    ],
    ids=["hits", "vocabulary", "alerts"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, monkeypatch, awkward_dir, tmp_path, job, name, sql
):
    assert_matches_sql(
        run_with_crash_and_restart(
            spark, monkeypatch, job, name, awkward_dir, tmp_path
        ),
        sql,
        awkward_dir,
    )


def test_restart_applies_or_quarantines_each_change_exactly_once(
    spark, monkeypatch, awkward_dir, tmp_path
):
    result_df = run_with_crash_and_restart(
        spark,
        monkeypatch,
        streams.stream_index_changes,
        "song_changes",
        awkward_dir,
        tmp_path,
    )
    assert_matches_sql(result_df, streams_sql.WEIGHTS_WITH_LAST_CHANGE, awkward_dir)
    invalid_change_ids = {
        (row["change_id"],)
        for row in plain.read(awkward_dir, "song_changes")
        if row["op"] not in ("put", "delete")
    }
    assert_rows_equal(
        SnapshotStore(spark, tmp_path / "output")
        .latest()
        .table("quarantine")
        .select("change_id"),
        invalid_change_ids,
    )


def test_restart_counts_or_quarantines_each_query_exactly_once(
    spark, monkeypatch, awkward_dir, tmp_path
):
    result_df = run_with_crash_and_restart(
        spark,
        monkeypatch,
        streams.stream_keyword_trends,
        "search_queries",
        awkward_dir,
        tmp_path,
    )
    assert_matches_sql(result_df, streams_sql.HOURLY_KEYWORD_COUNTS, awkward_dir)
    late_query_ids = {
        (row["query_id"],)
        for row in plain.read(awkward_dir, "search_queries")
        if not row["submitted_at"]
        or row["received_at"] - row["submitted_at"] > timedelta(hours=24)
    }
    assert_rows_equal(
        SnapshotStore(spark, tmp_path / "output" / "trends")
        .latest()
        .table("set_aside")
        .select("query_id"),
        late_query_ids,
    )


def test_early_queries_are_deferred_until_daily_index_is_complete(
    spark, awkward_dir, tmp_path
):
    feeder = FileStreamFeeder(awkward_dir, tmp_path / "tables", "song_changes")
    output_dir = tmp_path / "output"
    changes = feeder.rows["song_changes"]
    cutoff = START + timedelta(days=3)
    expected = collect_rows(run_sql(streams_sql.HITS_BY_DAILY_INDEX, awkward_dir))

    feeder.deliver("song_changes", changes.filter(pc.field("received_at") < cutoff))
    partial_hits_df = streams.stream_search_live_index(
        spark, feeder.folder, output_dir, cutoff.date()
    )
    assert_rows_equal(
        partial_hits_df, [hit for hit in expected if hit[1] <= cutoff.date()]
    )

    feeder.deliver("song_changes", changes)
    assert_rows_equal(
        streams.stream_search_live_index(spark, feeder.folder, output_dir), expected
    )


@pytest.mark.parametrize("order", ["ascending", "descending"])
def test_late_arriving_changes_correct_earlier_results(
    spark, awkward_dir, tmp_path, order
):
    feeder = FileStreamFeeder(awkward_dir, tmp_path / "tables", "song_changes")
    output_dir = tmp_path / "output"
    changes = feeder.rows["song_changes"].sort_by([("received_at", order)])
    feeder.deliver("song_changes", changes.slice(0, len(changes) // 2))
    provisional_hits = collect_rows(
        streams.stream_search_live_index(spark, feeder.folder, output_dir)
    )

    feeder.deliver("song_changes", changes.slice(len(changes) // 2))
    final_hits_df = streams.stream_search_live_index(spark, feeder.folder, output_dir)
    assert_matches_sql(final_hits_df, streams_sql.HITS_BY_DAILY_INDEX, awkward_dir)
    assert {hit[:4] for hit in provisional_hits} != {
        hit[:4] for hit in collect_rows(final_hits_df)
    }


def test_running_live_index_consumes_both_streams(spark, awkward_dir, tmp_path):
    feeder = FileStreamFeeder(awkward_dir, tmp_path / "tables", "song_changes")
    output_dir = tmp_path / "output"
    results_store = SnapshotStore(spark, output_dir / "answers")
    index_store = SnapshotStore(spark, output_dir / "index")
    with running(
        spark,
        streams.stream_search_live_index,
        spark,
        feeder.folder,
        output_dir,
        every="1 second",
    ) as future:
        wait_until(
            future,
            lambda: results_store.exists() and results_store.latest().parts("hits"),
        )
        feeder.deliver("song_changes", feeder.rows["song_changes"])
        wait_until(
            future,
            lambda: index_store.numbered(
                results_store.latest().facts["revision"]
            ).facts["next_batch"]
            == 1,
        )
    assert_matches_sql(future.result(), streams_sql.HITS_BY_DAILY_INDEX, awkward_dir)


def test_manifest_stays_small_over_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("termloom.sources.snapshots._PARTS_PER_MERGE", 3)
    spark.range(27, numPartitions=27).write.parquet(str(tmp_path / "in"))
    stream_df = (
        spark.readStream.schema("id bigint")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "in"))
    )
    snapshot = journal.follow(
        stream_df,
        SnapshotStore(spark, tmp_path / "out"),
        lambda draft, batch_df: draft.append("ids", batch_df),
    )
    assert_rows_equal(snapshot.table("ids"), [(i,) for i in range(27)])
    assert snapshot.facts == {"next_batch": 27} and len(snapshot.parts("ids")) == 1
    assert (
        max(file.stat().st_size for file in (tmp_path / "out" / "manifests").iterdir())
        < 600
    )


def test_small_merge_does_not_rewrite_earlier_parts(spark, tmp_path):
    store = CorpusStore(spark, tmp_path)
    store.create(make_corpus(spark, ["old"] * 40))
    for change_id, doc_ids in enumerate([(1, 2, 3), (1,)]):
        rows = [
            (change_id, doc_id, "put", "name", "/name", f"new {change_id}", START)
            for doc_id in doc_ids
        ]
        store.merge(
            table(
                spark,
                rows,
                STREAM_SCHEMAS["song_changes"].removesuffix(", received_at timestamp"),
            )
        )
    first_part, second_part = store.snapshots.latest().parts("overrides")
    assert [first_part] == store.snapshots.numbered(2).parts("overrides") and len(
        pq.read_table(tmp_path / second_part)
    ) == 1
    assert_rows_equal(
        store.documents().groupBy("raw_text").count(),
        [("old", 37), ("new 0", 2), ("new 1", 1)],
    )


def test_running_stream_commits_each_batch_on_arrival(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("termloom.sources.snapshots._MAX_UNSUMMED_PARTS", 2)
    (tmp_path / "in").mkdir()
    store = SnapshotStore(spark, tmp_path / "out")

    def process_batch(draft, batch_df):
        draft.add_to_totals("counts", batch_df.groupBy("id").count(), ["id"])
        draft.facts["n_batches"] = draft.facts.get("n_batches", 0) + 1

    stream_df = spark.readStream.schema("id bigint").parquet(str(tmp_path / "in"))
    with running(
        spark, journal.follow, stream_df, store, process_batch, "100 milliseconds"
    ) as future:
        for n in (1, 2, 3):
            spark.range(n, numPartitions=1).write.mode("append").parquet(
                str(tmp_path / "in")
            )
            wait_until(
                future,
                lambda: store.exists() and store.latest().facts.get("n_batches") == n,
            )
    assert_rows_equal(
        future.result().totals("counts", ["id"]), [(0, 3), (1, 2), (2, 1)]
    )
    assert len(future.result().parts("counts")) == 1
