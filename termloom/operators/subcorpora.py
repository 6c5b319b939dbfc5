"""Multiple corpora in one table, each weighted and searchable independently."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.operators.index import FILE_COLUMNS, TermIndex
from termloom.operators.weighting import with_tf_idf
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.plans.sizing import ROWS_PER_TASK, get_size_setting
from termloom.sources.snapshots import SnapshotStore


def subcorpus_frequencies(index: TermIndex, group: str) -> DataFrame:
    """Return ``group, token, df, n_docs``, counted per value of ``group``. Null is treated as its own group."""
    key = _null_safe_key(group)
    sizes = index.documents.groupBy(key).agg(F.count("*").alias("n_docs"))
    frequencies = (
        index.counts(group).groupBy(key, "token").agg(F.count("*").alias("df"))
    )
    return lookup_join(frequencies, sizes, "subcorpus").select(
        "subcorpus.*", "token", "df", "n_docs"
    )


def subcorpus_weights(index: TermIndex, group: str, *keep: str) -> DataFrame:
    """Compute TF-IDF weights, treating each value of ``group`` as a separate corpus.

    The group is only part of a join key, never a partition key on its own, so a large group does not cause skew.
    """
    key = _null_safe_key(group)
    frequencies = materialize(
        subcorpus_frequencies(index, group).select(key, "token", "df", "n_docs")
    )
    counts = index.counts(group, *keep)
    joined = lookup_join(counts.select("*", key), frequencies, ["subcorpus", "token"])
    return with_tf_idf(joined.select(*counts.columns, "df", "n_docs"), F.col("n_docs"))


def publish_subcorpora(index: TermIndex, group: str, path: str) -> DataFrame:
    """Publish all weights as one table, sorted so that reading one corpus skips the files of the others.

    Corpora that fit in one task are repartitioned as whole documents, so only larger ones shuffle per-token rows.
    """
    spark = index.documents.sparkSession
    key = _null_safe_key(group)
    rows_per_task = get_size_setting(spark, ROWS_PER_TASK)
    fits_in_task = f"n_entries <= {rows_per_task}"
    sizes, metrics = store_with_metrics(
        index.documents.groupBy(key).agg(
            F.count("*").alias("n_docs"), F.sum(F.size("terms.tf")).alias("n_entries")
        ),
        n_entries=f"sum(if({fits_in_task}, n_entries, 0))",
    )
    documents = index.documents.select("doc_id", group, *FILE_COLUMNS, "terms", key)
    large_corpora = lookup_join(
        documents,
        materialize(sizes.filter(f"NOT {fits_in_task}")),
        "subcorpus",
        "left_semi",
    )
    large_corpus_weights = subcorpus_weights(
        replace(index, documents=materialize(large_corpora)), group, *FILE_COLUMNS
    )

    n_partitions = max(
        spark.sparkContext.defaultParallelism, 2 * metrics["n_entries"] // rows_per_task
    )
    small_corpora = lookup_join(
        documents, sizes.filter(fits_in_task), "subcorpus"
    ).repartitionByRange(n_partitions, group)
    counts = small_corpora.select(
        "doc_id", group, *FILE_COLUMNS, "n_docs", F.inline("terms")
    )
    small_corpus_weights = with_tf_idf(
        counts.withColumn("df", F.count("*").over(Window.partitionBy(group, "token"))),
        counts.n_docs,
    )
    sort_keys = group, "token", "doc_id"
    weights = large_corpus_weights.orderBy(*sort_keys).unionByName(
        small_corpus_weights.sortWithinPartitions(*sort_keys)
    )
    draft = SnapshotStore(weights.sparkSession, path).replace()
    draft.put("weights", weights)
    return draft.commit(group=group).table("weights")


def load_subcorpus(spark: SparkSession, path: str, value: object) -> DataFrame:
    """Load the weight table of one published corpus, for use with ``search_documents``."""
    snapshot = SnapshotStore(spark, path).latest()
    return snapshot.table("weights").filter(
        F.col(snapshot.facts["group"]).eqNullSafe(value)
    )


def _null_safe_key(group: str) -> Column:
    """Wrap ``group`` in a struct to make a null-safe join key, since nulls inside structs compare equal."""
    return F.struct(group).alias("subcorpus")
