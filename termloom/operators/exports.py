"""Export an index for downstream systems as feature vectors, posting lists or a pruned weight table."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from termloom.functions.scores import idf
from termloom.operators.index import TermIndex, Vocabulary
from termloom.plans.joins import lookup_tokens
from termloom.plans.ranking import number_rows, top_k_per_group
from termloom.sources.snapshots import Snapshot, SnapshotStore

POSTINGS_PER_BLOCK = 128


def assign_term_ids(vocabulary: Vocabulary, min_df: int = 2) -> DataFrame:
    """Return ``term_id, token, df, idf`` with consecutive zero-based ids, by descending document frequency."""
    numbered = number_rows(
        vocabulary.table().filter(F.col("df") >= min_df), [], [F.desc("df"), "token"]
    )
    return numbered.select(
        (F.col("position") - 1).alias("term_id"), "token", "df", "idf"
    )


def build_vector_entries(index: TermIndex, terms: DataFrame) -> DataFrame:
    """Return ``doc_id, term_id, token, tf_idf`` for the tokens that have an id in ``terms``."""
    return lookup_tokens(index.counts(), terms).selectExpr(
        "doc_id", "term_id", "token", "tf * idf AS tf_idf"
    )


def build_sparse_vectors(
    doc_ids: DataFrame, entries: DataFrame, size: int
) -> DataFrame:
    """Build a ``struct<size, indices, values>`` ``vector`` per ``doc_id``, empty for documents with no entries."""
    entries_by_doc = entries.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("term_id", "tf_idf"))).alias("cells")
    )
    vector_entries = F.coalesce("cells", F.array())
    vector = F.struct(
        F.lit(size).cast("long").alias("size"),
        vector_entries["term_id"].alias("indices"),
        vector_entries["tf_idf"].alias("values"),
    )
    return doc_ids.join(entries_by_doc, "doc_id", "left").select(
        "doc_id", vector.alias("vector")
    )


def as_ml_vector(vector: Column) -> Column:
    """Convert a vector from ``build_sparse_vectors`` to a Spark ML vector. Its size must fit in 32 bits."""
    sparse_type = F.lit(0).alias("type")
    fields = F.struct(
        sparse_type,
        *(vector[name].alias(name) for name in ("size", "indices", "values")),
    )
    # A JSON round trip is the only built-in way to construct a user-defined type without leaving the JVM.
    return F.from_json(
        F.to_json(F.struct(fields.alias("vector"))),
        StructType([StructField("vector", VectorUDT())]),
    )["vector"]


def publish_vectors(index: TermIndex, path: str, min_df: int = 2) -> Snapshot:
    """Publish the ``vocabulary`` with term ids and all document ``vectors`` in one snapshot."""
    draft = SnapshotStore(index.documents.sparkSession, path).replace()
    terms = draft.put("vocabulary", assign_term_ids(index.vocabulary, min_df))
    draft.put(
        "vectors",
        build_sparse_vectors(
            index.documents.select("doc_id"),
            build_vector_entries(index, terms),
            terms.count(),
        ),
    )
    return draft.commit(n_docs=index.n_docs)


def build_posting_blocks(
    index: TermIndex, block_size: int = POSTINGS_PER_BLOCK
) -> DataFrame:
    """Split each token's posting list, sorted by id, into blocks that readers can skip by id range or max weight.

    Returns sorted rows of ``token, block_no, n_docs, first_doc_id, last_doc_id, max_tf_idf, postings``, with
    ``postings`` formatted as ``<doc_id>:<tf>,...``. Each task holds only its own partition of a posting list.
    """
    blocks = (
        number_rows(index.counts(), ["token"], ["doc_id"])
        .groupBy("token", F.expr(f"(position - 1) div {block_size} AS block_no"))
        .agg(F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("entries"))
    )
    return (
        lookup_tokens(blocks, index.frequencies)
        .select(
            "token",
            "block_no",
            F.size("entries").cast("long").alias("n_docs"),
            F.array_min("entries.doc_id").alias("first_doc_id"),
            F.array_max("entries.doc_id").alias("last_doc_id"),
            (F.array_max("entries.tf") * idf(index.n_docs, F.col("df"))).alias(
                "max_tf_idf"
            ),
            F.expr(
                "array_join(transform(entries, e -> concat(e.doc_id, ':', e.tf)), ',') AS postings"
            ),
        )
        .orderBy("token", "block_no")
    )


def prune_weights(
    index: TermIndex, *keep: str, k: int = 5, min_ratio: float = 0.5
) -> DataFrame:
    """Prune the weight table for serving, dropping entries below ``min_ratio`` of their token's ``k``-th highest weight.

    The top ``k`` documents for any single keyword are preserved, and the remaining weights are unchanged
    (Carmel et al. 2001).
    """
    top_entries = top_k_per_group(
        index.counts().drop("doc_id"), ["token"], [F.desc("tf")], k
    )
    cutoffs = (
        top_entries.groupBy("token")
        .agg((min_ratio * F.min("tf")).alias("min_tf"))
        .join(index.frequencies, "token")
    )
    weight = F.col("tf") * idf(index.n_docs, F.col("df"))
    entries = lookup_tokens(index.counts(*keep), cutoffs).withColumn("tf_idf", weight)
    return entries.filter("tf >= min_tf OR tf_idf = 0").select(
        "doc_id", *keep, "token", "tf_idf"
    )
