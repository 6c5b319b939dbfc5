"""Jobs whose corpus is a directory of text files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.columns import DEFAULT_COLUMNS, Columns
from termloom.functions.text import STANDARD_RULES, TextRules
from termloom.operators.changes import IndexStore, sync_with_files
from termloom.operators.index import (
    FILE_COLUMNS,
    WEIGHT_TABLE_COLUMNS,
    index_corpus,
    load_index,
    publish_weight_table,
    store_index,
)
from termloom.plans.scratch import materialize
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.sources.snapshots import SnapshotStore
from termloom.sources.tables import output_folder, save_result
from termloom.sources.text_directory import read_text_directory
from termloom.streaming.queries import answer_queries


def load_directory(
    spark: SparkSession,
    directory: str,
    output: str | None = None,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Load a directory of text files into a corpus table, one row per file."""
    return save_result(read_text_directory(spark, directory, columns), output).drop(
        columns.doc_id
    )


def index_directory(
    spark: SparkSession,
    directory: str,
    output: str | None = None,
    columns: Columns = DEFAULT_COLUMNS,
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Publish the index of a directory, and return its ordered weight table."""
    corpus = read_text_directory(spark, directory, columns)
    weights = publish_weight_table(corpus, output_folder(spark, output), rules, columns)
    return columns.give(columns.take(weights, *WEIGHT_TABLE_COLUMNS))


def search_directory(
    spark: SparkSession,
    directory: str,
    queries: DataFrame,
    output: str | None = None,
    k: int = DEFAULT_HITS,
    columns: Columns = DEFAULT_COLUMNS,
    rules: TextRules = STANDARD_RULES,
) -> DataFrame:
    """Index a directory once and write the top ``k`` ranked files per query, breaking ties by file name."""
    searcher = Searcher(
        index_corpus(read_text_directory(spark, directory), FILE_COLUMNS, rules)
    )
    return save_result(
        searcher.search(queries, k, columns, show=FILE_COLUMNS).drop(columns.doc_id),
        output,
    )


def serve_directory(
    spark: SparkSession,
    directory: str,
    queries: DataFrame,
    output: str | None = None,
    k: int = DEFAULT_HITS,
    columns: Columns = DEFAULT_COLUMNS,
    rules: TextRules = STANDARD_RULES,
    trigger_interval: str | None = "2 seconds",
) -> DataFrame:
    """Index a directory, then process each streamed query once, writing to the ``hits`` table in ``<output>/answers``.

    Restarting with the same ``output`` reuses the first run's index and resumes where the job stopped.

    :param trigger_interval: how often to poll for queries until stopped; ``None`` processes the backlog and exits.
    """
    path = output_folder(spark, output)
    query_stream = columns.take(queries, "query_id", "query_text")
    if not SnapshotStore(spark, f"{path}/index").exists():
        store_index(
            read_text_directory(spark, directory),
            f"{path}/index",
            FILE_COLUMNS,
            rules,
            invert=True,
        )
    return answer_queries(
        load_index(spark, f"{path}/index"),
        query_stream,
        f"{path}/answers",
        k,
        show=FILE_COLUMNS,
        every=trigger_interval,
        present=lambda hits: columns.give(hits.drop("doc_id")),
    )


def sync_directory_index(
    spark: SparkSession, directory: str, output: str, rules: TextRules = STANDARD_RULES
) -> DataFrame:
    """Sync the index in ``output`` with a directory, creating the index on the first run.

    Returns ``doc_name, status, n_tokens, total_weight`` for each current or deleted file.
    """
    files = read_text_directory(spark, directory, with_digest=True)
    store = IndexStore(spark, output, rules)
    statuses = sync_with_files(store, files)
    index = store.index()
    # Weighting scans the documents twice. Materialize them unexploded, which is far smaller than one row per term.
    materialized_index = replace(
        index,
        documents=materialize(index.documents.select("doc_id", "doc_name", "terms")),
    )
    doc_stats = materialized_index.weights("doc_name").groupBy("doc_name")
    doc_stats = doc_stats.agg(
        F.count("*").alias("n_tokens"), F.sum("tf_idf").alias("total_weight")
    )
    return statuses.join(doc_stats, "doc_name", "left").fillna(0)
