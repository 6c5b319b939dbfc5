"""Streaming jobs. Each processes the available data and resumes when rerun with the same ``output``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.inputs import read_songs
from termloom.operators.changes import IndexStore
from termloom.operators.index import FILE_COLUMNS, TermIndex, load_index, store_index
from termloom.search.keywords import DEFAULT_HITS
from termloom.sources.snapshots import SnapshotStore
from termloom.sources.tables import output_folder, read_table, stream_table
from termloom.streaming.daily import DailyIndex
from termloom.streaming.documents import (
    maintain_index,
    maintain_vocabulary,
    raise_alerts,
)
from termloom.streaming.queries import answer_queries, count_keywords, keyword_trends


def search_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Run each incoming query once against a static index built before the stream starts."""
    path = output_folder(spark, output)
    queries = stream_table(spark, data_dir, "search_queries")
    index = _load_or_build_index(spark, data_dir, path, invert=True)
    return answer_queries(
        index, queries, f"{path}/answers", k, show=FILE_COLUMNS, every=every
    )


def stream_vocabulary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the vocabulary and corpus size from a stream of songs."""
    return maintain_vocabulary(
        stream_table(spark, data_dir, "song_files"),
        output_folder(spark, output),
        every=every,
    )


def stream_index_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply a stream of file inserts, updates and deletes to the stored song index."""
    store = IndexStore(spark, output_folder(spark, output))
    store.create(read_songs(spark, data_dir))
    index = maintain_index(
        store, stream_table(spark, data_dir, "song_changes"), every=every
    )
    return index.weights("last_change_id").select(
        "doc_id", "token", "tf", "tf_idf", "last_change_id"
    )


def stream_saved_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit an alert when an incoming document matches a saved search and meets its score threshold."""
    path = output_folder(spark, output)
    searches = read_table(spark, data_dir, "saved_searches")
    changes = stream_table(spark, data_dir, "song_changes")
    return raise_alerts(
        _load_or_build_index(spark, data_dir, path).vocabulary,
        searches,
        changes,
        f"{path}/alerts",
        every=every,
    )


def stream_keyword_trends(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute hourly search counts and the document frequency of each keyword, excluding late queries."""
    path = output_folder(spark, output)
    keyword_counts = count_keywords(
        stream_table(spark, data_dir, "search_queries"), f"{path}/trends", every=every
    )
    return keyword_trends(
        keyword_counts, _load_or_build_index(spark, data_dir, path).frequencies
    )


def stream_search_live_index(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    answer_through: date = date.max,
    every: str | None = None,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Run each query against the index as of the day it was received, correcting results for late-arriving changes.

    :param answer_through: defer queries received after this date, for consumers that must never see a correction.
    """
    daily_index = DailyIndex(
        spark, output_folder(spark, output), k=k, answer_through=answer_through
    )
    daily_index.create(read_songs(spark, data_dir))
    queries, changes = (
        stream_table(spark, data_dir, name)
        for name in ("search_queries", "song_changes")
    )
    return daily_index.answer(queries, every=every, changes=changes)


def _load_or_build_index(
    spark: SparkSession, data_dir: str, path: str, *, invert: bool = False
) -> TermIndex:
    """Load the stored index, or build it on the first run, so that weights stay consistent across restarts."""
    index_path = f"{path}/index"
    if SnapshotStore(spark, index_path).exists():
        return load_index(spark, index_path)
    return store_index(
        read_songs(spark, data_dir), index_path, FILE_COLUMNS, invert=invert
    )
