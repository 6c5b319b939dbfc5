"""Data quality checks and reports for corpora, indexes and user-supplied weight tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from termloom.columns import DEFAULT_COLUMNS, Columns
from termloom.functions.text import STANDARD_RULES, TextRules
from termloom.operators.index import FILE_COLUMNS, WEIGHT_TABLE_COLUMNS, Vocabulary
from termloom.operators.preparation import with_words
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize
from termloom.sources.snapshots import SnapshotStore


def find_unindexed_documents(
    corpus: DataFrame, rules: TextRules = STANDARD_RULES
) -> DataFrame:
    """Return ``doc_id, doc_path, reason, in_corpus_size`` for files with no indexable words."""
    has_tokens = F.col("n_raw_words") > 0
    reason = (
        F.when(has_tokens, "only_stop_words")
        .when(F.col("raw_text") != "", "no_words")
        .otherwise("no_text")
    )
    unindexed = with_words(
        corpus.select("doc_id", "doc_path", "raw_text"), rules
    ).filter(F.size("words") == 0)
    return unindexed.select(
        "doc_id", "doc_path", reason.alias("reason"), has_tokens.alias("in_corpus_size")
    )


def corpus_statistics(
    corpus: DataFrame, group_col: str, rules: TextRules = STANDARD_RULES
) -> DataFrame:
    """Compute exact corpus and index sizes per ``group_col`` value, plus overall totals with scope ``all``."""
    files = materialize(
        with_words(corpus.select(group_col, "raw_text"), rules).selectExpr(
            group_col,
            "n_raw_words > 0 AS is_document",
            "size(words) AS n_words",
            "array_distinct(words) AS tokens",
        )
    )
    entries = files.select(group_col, F.explode("tokens").alias("token"))
    frequencies = materialize(
        entries.groupBy(group_col, "token").agg(F.count("*").alias("df"))
    )
    overall_frequencies = frequencies.groupBy("token").agg(F.sum("df").alias("df"))

    per_group = _aggregate_group_counts(
        files.groupBy(group_col), frequencies.groupBy(group_col)
    ).withColumn("scope", F.lit(group_col))
    overall = _aggregate_group_counts(
        files.groupBy(), overall_frequencies.groupBy()
    ).withColumn("scope", F.lit("all"))
    counts = per_group.unionByName(overall, allowMissingColumns=True)
    totals = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in counts.columns
        if name not in ("scope", group_col)
    ]
    return (
        counts.groupBy("scope", group_col)
        .agg(*totals)
        .withColumn("mean_length", F.try_divide("n_words", "n_docs"))
    )


def vocabulary_drift(before: Vocabulary, after: Vocabulary) -> DataFrame:
    """Return ``token, df_before, df_after, idf_before, idf_after`` for tokens whose document frequency changed."""
    return (
        _join_before_after(
            before.table(), after.table(), ["token"], {"df": "df", "idf": "idf"}
        )
        .fillna(0, ["df_before", "df_after"])
        .filter("df_before <> df_after")
    )


def ranking_shift(hits_before: DataFrame, hits_after: DataFrame) -> DataFrame:
    """Compare each hit's position and rank across two runs, with nulls where a run did not return it."""
    return _join_before_after(
        hits_before,
        hits_after,
        ["query_id", "doc_id"],
        {"position": "position", "doc_rank": "rank"},
    )


def validate_weights(
    weights: DataFrame, known_ids: DataFrame, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return every row of a weight table with a ``status``: its first validation error, or ``ok``.

    ``unknown_song``, ``no_keyword`` and ``bad_weight`` are row-level errors. Among the remaining rows,
    ``repeated`` marks a duplicate keyword within a document, and ``split_song`` marks a document with
    multiple names or paths, which a search would rank as separate documents.

    :param known_ids: the distinct ``doc_id`` values of all existing documents.
    """
    # Give each row a unique id so that even heavily duplicated rows can be distributed across tasks.
    rows = materialize(
        columns.take(weights, *WEIGHT_TABLE_COLUMNS).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    row_error = (
        F.when(F.isnull("known"), "unknown_song")
        .when(F.expr("token IS NULL OR token = ''"), "no_keyword")
        .when(
            F.expr("tf_idf IS NULL OR NOT (tf_idf >= 0 AND tf_idf < double('inf'))"),
            "bad_weight",
        )
    )
    checked = materialize(
        lookup_join(
            rows,
            known_ids.select("doc_id", F.lit(True).alias("known")),
            "doc_id",
            "left",
        ).withColumn("flaw", row_error)
    )

    valid_rows = checked.filter("flaw IS NULL")
    duplicates = (
        valid_rows.groupBy("doc_id", "token")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    doc_metadata = valid_rows.select("doc_id", *FILE_COLUMNS).distinct()
    inconsistent_docs = (
        doc_metadata.groupBy("doc_id")
        .agg(F.count("*").alias("n_identities"))
        .filter("n_identities > 1")
    )
    conflict_status = (
        F.when(F.col("n_rows") > 1, "repeated")
        .when(F.col("n_identities") > 1, "split_song")
        .otherwise("ok")
    )
    joined = lookup_join(
        lookup_join(checked, duplicates, ["doc_id", "token"], "left"),
        inconsistent_docs,
        "doc_id",
        "left",
    )
    return columns.give(
        joined.select(
            *WEIGHT_TABLE_COLUMNS, F.coalesce("flaw", conflict_status).alias("status")
        )
    )


def publish_validated_weights(
    weights: DataFrame,
    known_ids: DataFrame,
    path: str,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Publish valid rows to ``weights`` and invalid rows to ``quarantine``; return all rows with their status."""
    validated = materialize(validate_weights(weights, known_ids, columns))
    is_valid = F.col("status") == "ok"
    SnapshotStore(weights.sparkSession, path).publish(
        weights=validated.filter(is_valid).drop("status"),
        quarantine=validated.filter(~is_valid),
    )
    return validated


def _aggregate_group_counts(files: GroupedData, frequencies: GroupedData) -> DataFrame:
    """Return up to two rows per group: one with file counts and one with token counts."""
    file_counts = files.agg(
        F.expr("count(*) AS n_files"),
        F.expr("count_if(is_document) AS n_docs"),
        F.expr("sum(n_words) AS n_words"),
    )
    token_counts = frequencies.agg(
        F.expr("sum(df) AS n_entries"),
        F.expr("count(*) AS n_tokens"),
        F.expr("count_if(df = 1) AS n_rare_tokens"),
    )
    return file_counts.unionByName(token_counts, allowMissingColumns=True)


def _join_before_after(
    before: DataFrame, after: DataFrame, join_keys: list[str], prefixes: dict[str, str]
) -> DataFrame:
    """Full outer join, aliasing each column in ``prefixes`` as ``<prefix>_before`` and ``<prefix>_after``."""
    sides = {"before": before, "after": after}
    left, right = (
        rows.select(
            *join_keys,
            *(
                F.col(name).alias(f"{prefix}_{side}")
                for name, prefix in prefixes.items()
            ),
        )
        for side, rows in sides.items()
    )
    return left.join(right, join_keys, "full").select(
        *join_keys,
        *(f"{prefix}_{side}" for prefix in prefixes.values() for side in sides),
    )
