"""Merge a change data capture (CDC) feed of file changes into a stored corpus or index.

A change has a ``change_id``, a ``doc_id``, an ``op`` (``put`` or ``delete``) and a ``changed_at``; a
put contains the full new version. For each document, the latest change by ``changed_at``, then
``change_id``, is applied. Deletes leave a tombstone, so changes may arrive out of order or more
than once.

A store has a large ``base`` table and a small ``overrides`` table. Each batch only appends to the
overrides, which are compacted into the base once they exceed a set fraction of its row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.columns import require_columns
from termloom.functions.text import STANDARD_RULES, TextRules
from termloom.operators.index import FILE_COLUMNS, TermIndex, count_terms, term_columns
from termloom.operators.preparation import with_words
from termloom.plans.joins import filter_by_keys, prefilter_by_keys
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.sources.snapshots import Draft, Snapshot, SnapshotStore

CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")
CONTENT_COLUMNS = (*FILE_COLUMNS, "raw_text")

_COMPACTION_RATIO = 0.25


def is_valid_change() -> Column:
    """Return a non-null boolean column that is true when ``op`` is ``put`` or ``delete``."""
    return F.coalesce(F.col("op").isin("put", "delete"), F.lit(False))


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the latest valid change for each key (by default, each document)."""
    require_columns(changes, ["doc_id", "op", *CHANGE_ORDER_COLUMNS])
    return top_k_per_group(
        changes.filter(is_valid_change()),
        keys,
        [F.desc(name) for name in CHANGE_ORDER_COLUMNS],
        1,
    ).drop("position")


def preview_index_changes(
    index: TermIndex, changes: DataFrame, rules: TextRules = STANDARD_RULES
) -> TermIndex:
    """Preview ``changes`` on an index with no passthrough columns. Only changed documents are tokenized."""
    latest = materialize(get_latest_changes(changes))
    added, added_metrics = store_with_metrics(
        count_terms(latest.filter("op = 'put'"), rules=rules), n_docs="count(*)"
    )
    removed, removed_metrics = store_with_metrics(
        index.documents.join(latest, "doc_id", "left_semi"), n_docs="count(*)"
    )
    frequencies_with_deltas = index.frequencies.unionByName(
        _document_frequency_deltas(added, removed)
    )
    return TermIndex(
        index.documents.join(latest, "doc_id", "left_anti").unionByName(added),
        frequencies_with_deltas.groupBy("token")
        .agg(F.sum("df").alias("df"))
        .filter("df > 0"),
        index.n_docs + added_metrics["n_docs"] - removed_metrics["n_docs"],
    )


class CorpusStore:
    """A stored corpus of ``doc_id, doc_name, doc_path, raw_text`` that supports incremental updates."""

    def __init__(self, spark: SparkSession, path: str):
        self.snapshots = SnapshotStore(spark, path)

    def create(self, corpus: DataFrame) -> None:
        """Create the store from ``corpus`` if it does not exist, so an interrupted job is safe to rerun."""
        if self.snapshots.exists():
            return
        draft = self.snapshots.replace()
        self.create_in(draft, corpus)
        draft.commit()

    def create_in(
        self,
        draft: Draft,
        corpus: DataFrame,
        metadata_cols: Mapping[str, Column] | None = None,
    ) -> None:
        """Write ``corpus`` as a new draft's base table, applying any ``metadata_cols``. The caller commits."""
        require_columns(corpus, ["doc_id", *CONTENT_COLUMNS])
        initial_rows = corpus.selectExpr(
            "doc_id",
            *CONTENT_COLUMNS,
            "true AS live",
            "timestamp(NULL) AS changed_at",
            "bigint(NULL) AS change_id",
        )
        base = _write_base_table(
            draft, self._as_stored(initial_rows.withColumns(dict(metadata_cols or {})))
        )
        self._account(draft, added=base.filter("live"), removed=base.limit(0))

    def merge(self, changes: DataFrame) -> None:
        """Apply a batch of changes atomically and idempotently."""
        draft = self.snapshots.update()
        self.merge_into(draft, changes)
        draft.commit()

    def merge_into(self, draft: Draft, changes: DataFrame) -> None:
        """Apply a batch of changes to a draft. The caller commits."""
        require_columns(changes, CONTENT_COLUMNS)
        latest = materialize(get_latest_changes(changes))
        affected_rows = (
            filter_by_keys(draft.table(name), latest, "doc_id")
            for name in ("base", "overrides")
        )
        current = materialize(_upsert_rows(*affected_rows))
        current_versions = current.filter("change_id IS NOT NULL").select(
            "doc_id", F.struct(*CHANGE_ORDER_COLUMNS).alias("decided")
        )
        is_newer = F.isnull("decided") | (
            F.struct(*CHANGE_ORDER_COLUMNS) > F.col("decided")
        )
        newer = latest.join(current_versions, "doc_id", "left").filter(is_newer)
        incoming = self._as_stored(
            newer.selectExpr(
                "doc_id", *CONTENT_COLUMNS, "op = 'put' AS live", *CHANGE_ORDER_COLUMNS
            )
        )
        applied, applied_metrics = store_with_metrics(
            incoming,
            partial(draft.append, "overrides"),
            n_docs="count_if(live)",
            n_rows="count(*)",
        )
        replaced, replaced_metrics = store_with_metrics(
            current.filter("live").join(applied, "doc_id", "left_semi"),
            n_docs="count(*)",
        )
        draft.facts["n_docs"] += applied_metrics["n_docs"] - replaced_metrics["n_docs"]
        draft.facts["n_overrides"] += applied_metrics["n_rows"]
        self._account(draft, added=applied.filter("live"), removed=replaced)
        if draft.facts["n_overrides"] > _COMPACTION_RATIO * draft.facts["n_base_rows"]:
            _write_base_table(draft, _read_merged_rows(draft))

        invalid = changes.filter(~is_valid_change()).dropDuplicates(["change_id"])
        if draft.parts("quarantine"):
            invalid = invalid.join(draft.table("quarantine"), "change_id", "left_anti")
        draft.append("quarantine", invalid)

    def documents(self) -> DataFrame:
        """Return the current documents. ``last_change_id`` is the latest put, or null if never changed."""
        return _read_live_rows(self.snapshots.latest())

    def quarantine(self) -> DataFrame:
        """Return the changes with an invalid ``op`` from all batches, deduplicated by ``change_id``."""
        return self.snapshots.latest().table("quarantine")

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        """Convert rows of file content to the storage schema."""
        return rows

    def _account(self, draft: Draft, added: DataFrame, removed: DataFrame) -> None:
        """Hook for subclasses to update corpus-level aggregates."""


class IndexStore(CorpusStore):
    """A stored index that supports incremental updates. Unchanged documents are never retokenized or recounted."""

    def __init__(
        self, spark: SparkSession, path: str, rules: TextRules = STANDARD_RULES
    ):
        super().__init__(spark, path)
        self.rules = rules

    def index(self) -> TermIndex:
        """Return the current index. Its documents include ``doc_name``, ``doc_path`` and ``last_change_id``."""
        snapshot = self.snapshots.latest()
        frequencies = snapshot.totals("frequencies", ["token"]).filter("df > 0")
        return TermIndex(
            _read_live_rows(snapshot), frequencies, snapshot.facts["n_docs"]
        )

    def _as_stored(self, rows: DataFrame) -> DataFrame:
        is_document = F.expr("live AND n_raw_words > 0 AS live")
        return with_words(rows, self.rules).select(
            "doc_id",
            *FILE_COLUMNS,
            *term_columns(F.col("words")),
            is_document,
            *CHANGE_ORDER_COLUMNS,
        )

    def _account(self, draft: Draft, added: DataFrame, removed: DataFrame) -> None:
        draft.add_to_totals(
            "frequencies", _document_frequency_deltas(added, removed), ["token"]
        )


def sync_with_files(store: CorpusStore, files: DataFrame) -> DataFrame:
    """Sync a store to match ``files`` without a change feed; return each ``doc_name`` with its ``status``.

    Files are matched by name, which is also their id. A file counts as edited if the ``digest`` of
    its bytes differs from the stored one. Only the text of new and edited files is shuffled or tokenized.
    """
    is_initial_load = not store.snapshots.exists()
    draft = store.snapshots.replace() if is_initial_load else store.snapshots.update()
    version = F.lit(draft.number).cast("long")
    metadata_cols = {
        "doc_id": F.col("doc_name"),
        "change_id": version,
        "changed_at": F.timestamp_seconds(version),
    }
    # Read once so that a concurrently modified file cannot be recorded with another version's digest.
    files = materialize(files.select(*CONTENT_COLUMNS, "digest"))
    manifest = files.drop("raw_text")
    if is_initial_load:
        # There is nothing to compare or override, so the text is processed without a shuffle.
        puts = files.selectExpr(*CONTENT_COLUMNS, "'put' AS op").withColumns(
            metadata_cols
        )
        store.create_in(draft, puts, metadata_cols)
        draft.declare("quarantine", puts.schema)
        added = draft.put("files", manifest).selectExpr("doc_name", "'added' AS status")
        draft.commit()
        return added
    previous_manifest = (
        draft.table("files") if draft.parts("files") else manifest.limit(0)
    ).toDF("doc_name", "old_path", "old_digest")
    status = F.expr(
        "CASE WHEN old_digest IS NULL THEN 'added' WHEN digest IS NULL THEN 'removed'"
        " WHEN digest <> old_digest THEN 'edited' ELSE 'unchanged' END"
    )
    diff = materialize(
        manifest.join(previous_manifest, "doc_name", "full").withColumn(
            "status", status
        )
    )
    affected = diff.filter("status <> 'unchanged' OR doc_path <> old_path").select(
        "doc_name", "status"
    )
    changed = filter_by_keys(
        prefilter_by_keys(files, affected, "doc_name"), affected, "doc_name"
    )
    puts = changed.selectExpr(*CONTENT_COLUMNS, "'put' AS op")
    deletes = affected.filter("status = 'removed'").selectExpr(
        "doc_name", "'delete' AS op"
    )
    store.merge_into(
        draft,
        puts.unionByName(deletes, allowMissingColumns=True).withColumns(metadata_cols),
    )
    draft.put("files", manifest)
    draft.commit()
    return diff.select("doc_name", "status")


def _write_base_table(draft: Draft, rows: DataFrame) -> DataFrame:
    """Write the base table and reset the overrides. Files are sorted by id so small batches can skip pages."""
    sorted_rows = rows.sortWithinPartitions("doc_id")
    base, metrics = store_with_metrics(
        sorted_rows,
        partial(draft.put, "base"),
        n_base_rows="count(*)",
        n_docs="count_if(live)",
    )
    draft.declare("overrides", base.schema)
    draft.facts.update(metrics, n_overrides=0)
    return base


def _upsert_rows(base: DataFrame, updates: DataFrame) -> DataFrame:
    latest_updates = top_k_per_group(
        updates, ["doc_id"], [F.desc(name) for name in CHANGE_ORDER_COLUMNS], 1
    ).drop("position")
    return base.join(updates, "doc_id", "left_anti").unionByName(latest_updates)


def _read_merged_rows(snapshot: Snapshot) -> DataFrame:
    return _upsert_rows(snapshot.table("base"), snapshot.table("overrides"))


def _read_live_rows(snapshot: Snapshot) -> DataFrame:
    return (
        _read_merged_rows(snapshot)
        .filter("live")
        .drop("live", "changed_at")
        .withColumnRenamed("change_id", "last_change_id")
    )


def _document_frequency_deltas(added: DataFrame, removed: DataFrame) -> DataFrame:
    """Return ``token, df`` with the net document frequency change from the added and removed documents."""

    def to_token_deltas(documents: DataFrame, sign: int) -> DataFrame:
        return documents.select(
            F.explode("terms.token").alias("token"), F.lit(sign).alias("df")
        )

    return (
        to_token_deltas(added, 1)
        .unionByName(to_token_deltas(removed, -1))
        .groupBy("token")
        .agg(F.sum("df").alias("df"))
    )
