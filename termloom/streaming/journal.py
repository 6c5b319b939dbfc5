"""Exactly-once processing of streaming micro-batches into a snapshot store.

Structured Streaming reads the source, maintains any deduplication state, and writes every micro-batch
to a journal through its transactional file sink. Each journaled batch is then processed with ordinary
batch operators, which can rank, merge and replan in ways streaming plans cannot. The results and the
next batch ID are committed atomically in one manifest, so an interruption never loses or duplicates
a batch. That ID is the only progress marker stored, and only the new batch's files are looked up.

Unlike ``foreachBatch``, this needs no callback port from the JVM into Python.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import DataFrame

from termloom.plans.scratch import scratch_scope
from termloom.sources.filesystem import Folder
from termloom.sources.snapshots import Draft, Snapshot, SnapshotStore

BatchHandler = Callable[[Draft, DataFrame], None]

_POLL_SECONDS = 0.5

# The file sink logs each batch's files under its batch ID, until compaction merges all logs into one.
_SINK_LOG_COMPACT_INTERVAL = "spark.sql.streaming.fileSink.log.compactInterval"
_MAX_COMPACT_INTERVAL = str(2**31 - 1)


def follow(
    stream: DataFrame,
    store: SnapshotStore,
    handle: BatchHandler,
    every: str | None = None,
) -> Snapshot:
    """Call ``handle`` with a draft of ``store`` for each micro-batch of ``stream``; return the latest snapshot.

    :param every: a trigger interval such as ``"10 seconds"``, to run until the streaming query is
        stopped. By default, the call returns once all available data has been processed.
    """
    for _ in iter_follow(stream, store, handle, every):
        pass
    return store.latest()


def iter_follow(
    stream: DataFrame, store: SnapshotStore, handle: BatchHandler, every: str | None
) -> Iterator[None]:
    """Like ``follow``, but yield whenever caught up, so that one thread can interleave several streams."""
    if not store.exists():
        store.replace().commit()
    next_batch_id = store.latest().facts.get("next_batch", 0)
    sink_log = Folder(store.spark, f"{store.path}/journal/_spark_metadata")
    with closing(_ingest_to_journal(stream, store, every)) as polls:
        for _ in polls:
            while sink_log.holds(str(next_batch_id)):
                entries = map(
                    json.loads, sink_log.read_text(str(next_batch_id)).splitlines()[1:]
                )
                files = [
                    f"{store.path}/journal/{entry['path'].rpartition('/')[2]}"
                    for entry in entries
                ]
                next_batch_id += 1
                _commit_batch(
                    store,
                    store.spark.read.schema(stream.schema).parquet(*files),
                    handle,
                    next_batch_id,
                )
            yield
    # If no data has ever arrived, commit an empty batch to initialize the store's tables.
    if "next_batch" not in store.latest().facts:
        _commit_batch(
            store, store.spark.read.schema(stream.schema).parquet(), handle, 0
        )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, however late duplicates arrive. State is unbounded: one entry per distinct key."""
    return stream.dropDuplicates([key])


def _ingest_to_journal(
    stream: DataFrame, store: SnapshotStore, every: str | None
) -> Iterator[None]:
    """Write the stream to the journal, yielding at each poll interval and once more after the query terminates."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", f"{store.path}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    conf = stream.sparkSession.conf
    original_compact_interval = conf.get(_SINK_LOG_COMPACT_INTERVAL)
    conf.set(_SINK_LOG_COMPACT_INTERVAL, _MAX_COMPACT_INTERVAL)
    try:
        query = writer.start(f"{store.path}/journal")
    finally:
        conf.set(_SINK_LOG_COMPACT_INTERVAL, original_compact_interval)
    try:
        terminated = False
        while not terminated:
            terminated = query.awaitTermination(_POLL_SECONDS)
            yield
    finally:
        query.stop()


def _commit_batch(
    store: SnapshotStore, batch: DataFrame, handle: BatchHandler, next_batch_id: int
) -> None:
    with scratch_scope(store.spark):
        draft = store.update()
        handle(draft, batch)
        draft.commit(next_batch=next_batch_id)
