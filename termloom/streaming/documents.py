"""Streaming jobs over documents and document changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import round_score
from termloom.functions.text import STANDARD_RULES, TextRules, typed_keywords
from termloom.operators.changes import IndexStore
from termloom.operators.index import TermIndex, Vocabulary, count_terms
from termloom.operators.weighting import with_idf
from termloom.plans.joins import join_many_to_many
from termloom.plans.scratch import materialize
from termloom.sources.snapshots import Draft, SnapshotStore
from termloom.streaming.journal import follow, deduplicate_stream


def maintain_vocabulary(
    documents: DataFrame,
    path: str,
    rules: TextRules = STANDARD_RULES,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the token counts in ``path``; return ``token, df, occurrences, n_docs, idf``."""

    def update_counts(draft: Draft, batch: DataFrame) -> None:
        terms = batch.select(F.inline("terms"))
        increments = terms.groupBy("token").agg(
            F.count("*").alias("df"), F.sum("tf").alias("occurrences")
        )
        draft.add_to_totals("counts", increments, ["token"])
        draft.facts["n_docs"] = draft.facts.get("n_docs", 0) + batch.count()

    snapshot = follow(
        count_terms(documents, rules=rules),
        SnapshotStore(documents.sparkSession, path),
        update_counts,
        every,
    )
    counts = snapshot.totals("counts", ["token"]).withColumn(
        "n_docs", F.lit(snapshot.facts["n_docs"]).cast("long")
    )
    return with_idf(counts, F.col("n_docs"))


def maintain_index(
    store: IndexStore, changes: DataFrame, *, every: str | None = None
) -> TermIndex:
    """Incrementally merge a change stream into a stored index and return the updated index."""
    follow(changes, store.snapshots, store.merge_into, every)
    return store.index()


def raise_alerts(
    vocabulary: Vocabulary,
    saved_searches: DataFrame,
    changes: DataFrame,
    path: str,
    rules: TextRules = STANDARD_RULES,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append ``search_id, change_id, doc_id, doc_rank`` to ``alerts`` for each put that meets a search's ``min_rank``.

    :param vocabulary: the fixed vocabulary whose IDF weights are used to score incoming documents.
    :param saved_searches: ``search_id, query_text, min_rank``. A null ``min_rank`` accepts every match.
    """
    keywords = saved_searches.select(
        "search_id",
        "min_rank",
        F.explode(typed_keywords(F.col("query_text"))).alias("token"),
    )
    search_terms = materialize(
        vocabulary.weigh(keywords.withColumn("tf", F.lit(1))).select(
            "search_id", "min_rank", "token", "idf"
        )
    )

    def append_alerts(draft: Draft, batch: DataFrame) -> None:
        scores = (
            join_many_to_many(
                batch.select("change_id", "doc_id", F.inline("terms")),
                search_terms,
                "token",
            )
            .groupBy("search_id", "change_id", "doc_id", "min_rank")
            .agg(F.expr("sum(tf * idf) AS doc_rank"))
        )
        meets_threshold = F.isnull("min_rank") | (
            round_score(F.col("doc_rank")) >= F.col("min_rank")
        )
        draft.append("alerts", scores.filter(meets_threshold).drop("min_rank"))

    upserts = count_terms(
        deduplicate_stream(changes.filter("op = 'put'"), "change_id"),
        ["change_id"],
        rules,
    )
    return follow(
        upserts, SnapshotStore(changes.sparkSession, path), append_alerts, every
    ).table("alerts")
