"""Point-in-time search: each query runs against the index as of the start of its UTC day.

Instead of one index per day, a single index stores document *versions*, each with a validity range.
A day's document frequencies are the initial frequencies plus the cumulative deltas up to that day.
Queries spanning many days, such as the backlog after an outage, can therefore run in a single search.

Answered queries are retained. If a late change affects days that were already answered, those days
are recomputed and their hits replaced atomically in one manifest. The stored hits are therefore
independent of micro-batch boundaries and of the relative progress of the two streams.
"""

from __future__ import annotations

from contextlib import closing
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.scores import idf
from termloom.functions.text import STANDARD_RULES, TextRules, typed_keywords
from termloom.functions.time import utc_date
from termloom.operators.changes import CHANGE_ORDER_COLUMNS, get_latest_changes
from termloom.operators.index import TermIndex, count_terms, term_columns
from termloom.operators.preparation import with_words
from termloom.plans.joins import lookup_join, filter_by_keys, prefilter_by_keys
from termloom.plans.scratch import materialize, scratch_scope
from termloom.search.keywords import DEFAULT_HITS
from termloom.search.requests import Requests
from termloom.search.retrieval import Postings, best_hits
from termloom.sources.snapshots import Draft, Snapshot, SnapshotStore
from termloom.streaming.journal import follow, iter_follow, deduplicate_stream

# Days are counted from the Unix epoch; these sentinels sort before and after any real day.
_ALWAYS, _NEVER = -(2**31), 2**31 - 1

# Real tokens are never empty, so the empty token is a sentinel for "any document". Its frequency is the corpus size.
_ANY_DOCUMENT_TOKEN = ""


class DailyIndex:
    """A persisted index and its query results. Each change takes effect at the UTC midnight after it was received.

    ``take_changes`` and ``answer`` write to separate stores, so they may run as separate applications.

    :param answer_through: inclusive cutoff date. Later queries are deferred to a run with a later cutoff,
        instead of getting results that may need correcting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: TextRules = STANDARD_RULES,
        k: int = DEFAULT_HITS,
        answer_through: date = date.max,
    ):
        self.versions = SnapshotStore(spark, f"{path}/index")
        self.answers = SnapshotStore(spark, f"{path}/answers")
        self.rules = rules
        self.k = k
        self.last_day = (answer_through - date(1970, 1, 1)).days

    def create(self, corpus: DataFrame) -> None:
        """Index the initial corpus, unless the store already exists."""
        if not self.versions.exists():
            draft = self.versions.replace()
            versions = _as_initial_version(
                TermIndex.write(count_terms(corpus, rules=self.rules), draft).documents
            )
            draft.declare("edited", versions.schema)
            draft.declare("steps", _daily_frequency_deltas(versions, versions).schema)
            draft.commit()

    def take_changes(self, changes: DataFrame, *, every: str | None = None) -> None:
        """Ingest a change stream. Each batch commits atomically and rewrites only the affected documents."""
        follow(changes, self.versions, self._take_batch, every)

    def answer(
        self,
        queries: DataFrame,
        *,
        every: str | None = None,
        changes: DataFrame | None = None,
    ) -> DataFrame:
        """Answer a query stream; return all hits so far as ``query_id, index_day, position, doc_id, doc_rank``.

        :param changes: a change stream to ingest alongside the queries. Omit it if another application ingests it.
        """
        if changes is not None:
            self.take_changes(changes)
        dated_queries = queries.select(
            "query_id",
            "query_text",
            F.unix_date(utc_date(F.col("received_at"))).alias("day"),
        )
        with (
            closing(
                iter_follow(
                    deduplicate_stream(dated_queries, "query_id"),
                    self.answers,
                    self._answer_batch,
                    every,
                )
            ) as query_polls,
            closing(
                iter_follow(changes, self.versions, self._take_batch, every)
            ) as change_polls,
        ):
            for _ in query_polls:
                if every and changes is not None:
                    next(change_polls, None)
                self._correct_answers()
        return self.answers.latest().table("hits")

    def _take_batch(self, draft: Draft, batch: DataFrame) -> None:
        dated_changes = batch.withColumn(
            "from_day", F.unix_date(utc_date(F.col("received_at"))) + 1
        )
        tokenized = with_words(
            get_latest_changes(dated_changes, ["doc_id", "from_day"]), self.rules
        )
        _, terms = term_columns(F.col("words"))
        is_live = F.expr("op = 'put' AND n_raw_words > 0 AS live")
        revision = F.lit(draft.number)
        incoming = materialize(
            tokenized.select(
                "doc_id",
                "from_day",
                *CHANGE_ORDER_COLUMNS,
                is_live,
                terms,
                revision.alias("arrived_in"),
            )
        )
        old_versions = materialize(
            filter_by_keys(
                _read_all_versions(draft),
                incoming.select("doc_id").distinct(),
                "doc_id",
            )
        )
        new_changes = incoming.join(old_versions, "change_id", "left_anti")
        new_versions = _effective_versions(
            old_versions.unionByName(new_changes, allowMissingColumns=True)
        ).withColumn("revision", revision)
        draft.add_to_totals(
            "steps",
            _daily_frequency_deltas(draft.append("edited", new_versions), old_versions),
            ["token", "day"],
        )

    def _answer_batch(self, draft: Draft, batch: DataFrame) -> None:
        pending_queries = batch
        if draft.parts("queries"):
            pending_queries = batch.unionByName(self._withdraw_stale(draft))
        else:
            draft.facts.update(
                revision=self.versions.latest().number, answered_through=self.last_day
            )
        draft.append("queries", batch)
        self._add_hits(draft, pending_queries)

    def _correct_answers(self) -> None:
        """Recompute hits invalidated by changes since the last query batch, and answer deferred queries now due."""
        draft = self.answers.update()
        if draft.parts("queries") and (
            draft.facts["revision"] < self.versions.latest().number
            or draft.facts["answered_through"] < self.last_day
        ):
            with scratch_scope(self.answers.spark):
                stale_queries = self._withdraw_stale(draft)
                if not stale_queries.isEmpty():
                    self._add_hits(draft, stale_queries)
                draft.commit()

    def _withdraw_stale(self, draft: Draft) -> DataFrame:
        """Advance to the latest index snapshot, delete stale hits, and return the affected and deferred queries."""
        snapshot = self.versions.latest()
        answered_through = draft.facts["answered_through"]
        new_versions = snapshot.table("edited").filter(
            F.col("arrived_in") > draft.facts["revision"]
        )
        first_stale_day = new_versions.agg(
            F.least(F.min("from_day"), F.lit(answered_through + 1))
        ).first()[0]
        if first_stale_day <= answered_through:
            draft.remove(
                "hits",
                F.col("index_day") >= F.date_from_unix_date(F.lit(first_stale_day)),
            )
        draft.facts.update(
            revision=snapshot.number,
            answered_through=max(answered_through, self.last_day),
        )
        return draft.table("queries").filter(F.col("day") >= first_stale_day)

    def _add_hits(self, draft: Draft, queries: DataFrame) -> None:
        due_queries = queries.filter(F.col("day") <= draft.facts["answered_through"])
        draft.append(
            "hits",
            _search_by_day(
                self.versions.numbered(draft.facts["revision"]), due_queries, self.k
            ),
        )


def _as_initial_version(documents: DataFrame) -> DataFrame:
    """Convert documents to initial versions with an unbounded validity range.

    ``arrived_in`` is the snapshot that introduced a version, and ``revision`` is the one that last wrote its row.
    """
    return documents.selectExpr(
        "doc_id",
        f"{_ALWAYS} AS from_day",
        f"{_NEVER} AS until_day",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "true AS live",
        "terms",
        "0 AS arrived_in",
        "0 AS revision",
    )


def _read_all_versions(snapshot: Snapshot) -> DataFrame:
    """Return the version history of every document, including tombstones (``live`` is false)."""
    edited = snapshot.table("edited")
    is_current = F.col("revision") == F.max("revision").over(
        Window.partitionBy("doc_id")
    )
    unchanged = _as_initial_version(
        snapshot.table("documents").join(edited, "doc_id", "left_anti")
    )
    return unchanged.unionByName(
        edited.withColumn("is_current", is_current)
        .filter("is_current")
        .drop("is_current")
    )


def _effective_versions(versions: DataFrame) -> DataFrame:
    """Keep versions that are the latest as of their ``from_day``; set ``until_day`` to the next version's start."""
    history_window = Window.partitionBy("doc_id").orderBy("from_day")
    flagged = versions.withColumn(
        "is_newest",
        F.struct(*CHANGE_ORDER_COLUMNS)
        == F.max(F.struct(*CHANGE_ORDER_COLUMNS)).over(history_window),
    )
    until_day = F.lead("from_day", default=_NEVER).over(history_window)
    return (
        flagged.filter("is_newest").drop("is_newest").withColumn("until_day", until_day)
    )


def _daily_frequency_deltas(
    new_versions: DataFrame, old_versions: DataFrame
) -> DataFrame:
    """Return ``token, day, step``: the day-over-day document frequency delta of the new versions minus the old."""
    versions = (
        new_versions.withColumn("sign", F.lit(1))
        .unionByName(old_versions.withColumn("sign", F.lit(-1)))
        .filter("live")
    )
    tokens = versions.withColumn(
        "token", F.explode(F.array_append("terms.token", _ANY_DOCUMENT_TOKEN))
    )
    deltas = tokens.selectExpr(
        "token", "stack(2, from_day, sign, until_day, -sign) AS (day, step)"
    )
    return (
        deltas.filter(~F.col("day").isin(_ALWAYS, _NEVER))
        .groupBy("token", "day")
        .agg(F.sum("step").alias("step"))
    )


def _search_by_day(snapshot: Snapshot, queries: DataFrame, k: int) -> DataFrame:
    keywords = typed_keywords(F.col("query_text")).alias("keywords")
    requests = Requests.of(queries.select("query_id", "day", keywords), "query_id")
    terms = lookup_join(
        requests.terms("day"),
        _daily_idf(snapshot, requests.questions),
        ["token", "day"],
    )
    candidates = _version_postings(snapshot, requests).contenders(
        terms.withColumn("depth", F.lit(k))
    )
    valid_candidates = (
        lookup_join(candidates, requests.questions.select("request", "day"), "request")
        .filter("doc_id.from_day <= day AND day < doc_id.until_day")
        .selectExpr(
            "request",
            "date_from_unix_date(day) AS index_day",
            "doc_id.doc_id",
            "doc_rank",
        )
    )
    return requests.deliver(best_hits(valid_candidates, k)).select(
        "query_id", "index_day", "position", "doc_id", "doc_rank"
    )


def _version_postings(snapshot: Snapshot, requests: Requests) -> Postings:
    """Build postings whose ``doc_id`` identifies a version. Only versions valid on every query day are ``sure``."""
    first_day, last_day = (
        day or 0 for day in requests.questions.agg(F.min("day"), F.max("day")).first()
    )
    term_counts = (
        _read_all_versions(snapshot)
        .filter(f"live AND from_day <= {last_day} AND until_day > {first_day}")
        .selectExpr(
            "struct(doc_id, from_day, until_day) AS doc_id",
            "inline(terms) AS (token, weight)",
        )
    )
    query_postings = materialize(
        prefilter_by_keys(term_counts, materialize(requests.tokens()), "token")
    )
    return Postings(
        query_postings,
        sure=F.expr(
            f"doc_id.from_day <= {first_day} AND doc_id.until_day > {last_day}"
        ),
    )


def _daily_idf(snapshot: Snapshot, queries: DataFrame) -> DataFrame:
    """Return ``token, day, boost``, where ``boost`` is the keyword's IDF on each day it was queried."""
    query_tokens = queries.select(
        F.explode(F.array_append("keywords", _ANY_DOCUMENT_TOKEN)).alias("token"), "day"
    ).distinct()
    initial_frequencies = snapshot.table("frequencies").selectExpr(
        "token", f"{_ALWAYS} AS day", "df AS step"
    )
    deltas = initial_frequencies.unionByName(snapshot.table("steps")).join(
        query_tokens, "token", "left_semi"
    )
    initial_corpus_size = F.when(
        F.col("token") == _ANY_DOCUMENT_TOKEN, snapshot.facts["n_docs"]
    ).otherwise(0)
    doc_frequency = initial_corpus_size + F.coalesce(
        F.sum("step").over(Window.partitionBy("token").orderBy("day")), F.lit(0)
    )
    daily_frequencies = materialize(
        deltas.unionByName(query_tokens, allowMissingColumns=True)
        .withColumn("df", doc_frequency)
        .filter("step IS NULL")
    )
    corpus_sizes = daily_frequencies.filter(
        F.col("token") == _ANY_DOCUMENT_TOKEN
    ).selectExpr("day", "df AS n_docs")
    return lookup_join(daily_frequencies, corpus_sizes, "day").select(
        "token", "day", idf(F.col("n_docs"), F.col("df")).alias("boost")
    )
