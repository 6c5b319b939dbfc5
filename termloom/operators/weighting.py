"""TF-IDF weights of token arrays.

``tf`` is computed within each row, and ``df`` is partially aggregated before the shuffle. The
only step that shuffles one row per document and token is the join of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from termloom.columns import (
    DEFAULT_COLUMNS,
    Columns,
    forbid_columns,
    named,
    require_columns,
)
from termloom.functions.arrays import term_counts
from termloom.functions.scores import idf, safe_divide
from termloom.plans.joins import lookup_tokens
from termloom.plans.scratch import materialize
from termloom.plans.sizing import ensure_parallelism

_COMPUTED_COLUMNS = ("token", "tf", "df", "idf", "tf_idf")


def assign_doc_ids(
    documents: DataFrame, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Assign a unique id to every row. The result is materialized, so task retries cannot change the ids."""
    forbid_columns(documents, [columns.doc_id])
    return materialize(
        ensure_parallelism(documents).select(
            F.monotonically_increasing_id().alias(columns.doc_id), "*"
        )
    )


def explode_tokens(
    documents: DataFrame, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Return one row per token occurrence, with all input columns and its 1-based ``position`` in the array."""
    require_columns(documents, [columns.document])
    forbid_columns(documents, [columns.position, columns.token])
    occurrences = documents.select(
        "*",
        F.posexplode(named(columns.document)).alias(columns.position, columns.token),
    )
    return occurrences.withColumn(
        columns.position, named(columns.position).cast("long") + 1
    )


def term_frequency(documents: DataFrame, tokens: Column, *keep: str) -> DataFrame:
    """Return one row per document and distinct element of ``tokens``: the ``keep`` columns, ``token`` and ``tf``."""
    return documents.select(*keep, F.inline(term_counts(tokens)))


def document_frequency(counts: DataFrame) -> DataFrame:
    """Compute ``token, df`` from rows that are unique per document and token. Null tokens are excluded."""
    return (
        counts.filter(F.col("token").isNotNull())
        .groupBy("token")
        .agg(F.count("*").alias("df"))
    )


def with_idf(frequencies: DataFrame, n_docs: Column | int) -> DataFrame:
    """Add ``idf`` to rows with a ``df``, for a corpus of ``n_docs`` documents."""
    return frequencies.withColumn("idf", idf(n_docs, F.col("df")))


def with_tf_idf(counts: DataFrame, n_docs: Column | int) -> DataFrame:
    """Add ``idf`` and ``tf_idf`` to rows with a ``tf`` and a ``df``."""
    return with_idf(counts, n_docs).withColumn("tf_idf", F.col("tf") * F.col("idf"))


def join_tf_idf(counts: DataFrame, frequencies: DataFrame, n_docs: int) -> DataFrame:
    """Add ``df``, ``idf`` and ``tf_idf`` to term counts. Tokens without a frequency get nulls."""
    joined = lookup_tokens(
        counts, frequencies.select("token", "df"), "left", counted=True
    )
    return with_tf_idf(joined.select(*counts.columns, "df"), n_docs)


def tf_idf(
    documents: DataFrame, columns: Columns = DEFAULT_COLUMNS, *, keyed: bool = False
) -> DataFrame:
    """Compute TF-IDF for a table whose ``document`` column is an array of tokens of any sortable type.

    Returns one row per input row and distinct token: ``doc_id, token, tf, df, idf, tf_idf``, then
    every input column. Tokens are not cleaned. Rows with a null or empty array produce no output, but
    count towards the corpus size. Null elements produce a row with a ``tf`` only.

    :param keyed: whether the table already has a unique, non-null ``doc_id``; otherwise ids are generated.
    :raises ValueError: if a column is missing, or its name collides with a computed column.
    """
    require_columns(documents, [columns.document])
    forbid_columns(documents, columns.names(*_COMPUTED_COLUMNS))
    if not isinstance(
        columns.take(documents, "document").schema[0].dataType, ArrayType
    ):
        raise ValueError(f"Column {columns.document!r} must be an array of tokens")
    documents = documents if keyed else assign_doc_ids(documents, columns)

    token_arrays = columns.take(documents, "doc_id", "document")
    counts = materialize(
        term_frequency(ensure_parallelism(token_arrays), F.col("document"), "doc_id")
    )
    weights = join_tf_idf(
        counts, materialize(document_frequency(counts)), documents.count()
    )
    return attach_document_columns(columns.give(weights), documents, columns)


def attach_document_columns(
    weights: DataFrame, documents: DataFrame, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Join all document columns onto the weights. Doing this last shuffles wide columns only once per document."""
    return weights.join(documents, columns.doc_id, "left")


def with_weight_variants(weights: DataFrame) -> DataFrame:
    """Add three variants of ``tf_idf`` that make long and short documents comparable.

    ``relative_weight`` is divided by the document length, ``damped_weight`` uses sublinear
    (logarithmic) ``tf`` scaling, and ``unit_weight`` is L2-normalized per document.
    """
    doc_window = Window.partitionBy("doc_id")
    weight = F.col("tf_idf")
    return weights.withColumns(
        {
            "relative_weight": weight / F.sum("tf").over(doc_window),
            "damped_weight": (1.0 + F.log("tf")) * F.col("idf"),
            "unit_weight": safe_divide(
                weight, F.sqrt(F.sum(weight * weight).over(doc_window))
            ),
        }
    )
