"""Streaming search queries against a static index."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import typed_keywords
from termloom.functions.time import utc_hour
from termloom.operators.index import TermIndex
from termloom.plans.joins import lookup_tokens
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.sources.snapshots import Draft, Snapshot, SnapshotStore
from termloom.streaming.journal import follow, deduplicate_stream

_TREND_KEYS = ["hour_start", "keyword"]


def answer_queries(
    index: TermIndex,
    queries: DataFrame,
    path: str,
    k: int = DEFAULT_HITS,
    *,
    show: Sequence[str] = (),
    every: str | None = None,
    present: Callable[[DataFrame], DataFrame] = lambda hits: hits,
) -> DataFrame:
    """Answer each ``query_id`` in a stream once, appending to the ``hits`` table in ``path``; return all hits so far.

    :param present: transforms the hits to their output schema before they are stored.
    """
    searcher = Searcher(index)

    def append_hits(draft: Draft, batch: DataFrame) -> None:
        draft.append("hits", present(searcher.search(batch, k, show=show)))

    unique_queries = deduplicate_stream(
        queries.select("query_id", "query_text"), "query_id"
    )
    return follow(
        unique_queries, SnapshotStore(queries.sparkSession, path), append_hits, every
    ).table("hits")


def count_keywords(
    queries: DataFrame,
    path: str,
    max_delay: timedelta = timedelta(hours=24),
    *,
    every: str | None = None,
) -> Snapshot:
    """Count a stream's keywords by the UTC hour of ``submitted_at``; read the counts with ``keyword_trends``.

    Queries with a null timestamp, or received more than ``max_delay`` after submission, go to the
    ``set_aside`` table. Lateness is determined per row rather than by a watermark, so the counts
    are independent of arrival order.
    """
    is_on_time = F.coalesce(
        F.unix_micros("received_at") - F.unix_micros("submitted_at")
        <= max_delay // timedelta(microseconds=1),
        F.lit(False),
    )

    def update_counts(draft: Draft, batch: DataFrame) -> None:
        draft.append("set_aside", batch.filter(~is_on_time))
        keyword_events = batch.filter(is_on_time).select(
            utc_hour(F.col("submitted_at")).alias("hour_start"),
            F.explode(typed_keywords(F.col("query_text"))).alias("keyword"),
            "user_id",
        )
        increments = keyword_events.selectExpr(
            *_TREND_KEYS, "1 AS n_queries", "0 AS n_users"
        ).unionByName(
            _record_new_users(draft, keyword_events).selectExpr(
                *_TREND_KEYS, "0 AS n_queries", "1 AS n_users"
            )
        )
        batch_counts = increments.groupBy(*_TREND_KEYS).agg(
            F.sum("n_queries").alias("n_queries"), F.sum("n_users").alias("n_users")
        )
        draft.add_to_totals("hourly_counts", batch_counts, _TREND_KEYS)

    return follow(
        deduplicate_stream(queries, "query_id"),
        SnapshotStore(queries.sparkSession, path),
        update_counts,
        every,
    )


def keyword_trends(snapshot: Snapshot, frequencies: DataFrame) -> DataFrame:
    """Return ``hour_start, keyword, n_queries, n_users, df``, where ``df`` is the keyword's document frequency."""
    counts = snapshot.totals("hourly_counts", _TREND_KEYS).withColumn(
        "token", F.col("keyword")
    )
    return lookup_tokens(counts, frequencies, "left").drop("token").fillna(0, ["df"])


def _record_new_users(draft: Draft, keyword_events: DataFrame) -> DataFrame:
    """Append and return the users not yet seen for each hour and keyword. Only the batch's hour range is read."""
    users = keyword_events.dropna(subset=["user_id"]).distinct()
    if draft.parts("users"):
        min_hour, max_hour = keyword_events.agg(
            F.unix_seconds(F.min("hour_start")), F.unix_seconds(F.max("hour_start"))
        ).first()
        in_batch_range = F.col("hour_start").between(
            *(F.timestamp_seconds(F.lit(bound or 0)) for bound in (min_hour, max_hour))
        )
        users = users.join(
            draft.table("users").filter(in_batch_range), users.columns, "left_anti"
        )
    return draft.append("users", users)
