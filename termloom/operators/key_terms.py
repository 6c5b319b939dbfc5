"""Key term extraction for documents, groups of documents and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import score_sort_keys
from termloom.operators.index import TermIndex
from termloom.operators.weighting import document_frequency, join_tf_idf
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize


def top_terms(weights: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` tokens by TF-IDF per ``key``, with their ``position``. Ties are broken by code point."""
    return top_k_per_group(weights, [key], score_sort_keys("tf_idf", "token"), k)


def key_term_sets(weights: DataFrame, key: str, k: int) -> DataFrame:
    """Return one row per ``key`` with its top ``k`` tokens by TF-IDF as a sorted ``keywords`` array."""
    top_tokens = top_terms(weights.select(key, "token", "tf_idf"), key, k)
    return materialize(
        top_tokens.groupBy(key).agg(
            F.sort_array(F.collect_list("token")).alias("keywords")
        )
    )


def compute_group_weights(index: TermIndex, group: str) -> DataFrame:
    """Return ``group, token, tf, df, idf, tf_idf``, treating each group as one document. Null groups are excluded."""
    has_group = F.col(group).isNotNull()
    counts = materialize(
        index.counts(group)
        .filter(has_group)
        .groupBy(group, "token")
        .agg(F.sum("tf").alias("tf"))
    )
    n_groups = index.documents.filter(has_group).select(group).distinct().count()
    return join_tf_idf(counts, document_frequency(counts), n_groups)


def related_terms(
    index: TermIndex, k: int = 5, n_key_terms: int = 10, min_both: int = 2
) -> DataFrame:
    """Return the top ``k`` related tokens for each token, based on co-occurrence among documents' key terms.

    Returns ``token, position, related_token, n_both, overlap``, where ``overlap`` is the Jaccard
    similarity. Each document contributes a bounded number of pairs, so the cost is linear in corpus size.
    """
    occurrences = key_term_sets(index.weights(), "doc_id", n_key_terms).select(
        "keywords", F.posexplode("keywords").alias("i", "token")
    )
    totals = materialize(occurrences.groupBy("token").agg(F.count("*").alias("n")))
    pairs = (
        occurrences.select(
            "token",
            F.explode(F.slice("keywords", F.col("i") + 2, n_key_terms)).alias(
                "related_token"
            ),
        )
        .groupBy("token", "related_token")
        .agg(F.count("*").alias("n_both"))
        .filter(F.col("n_both") >= min_both)
    )
    with_totals = lookup_join(
        lookup_join(pairs, totals, "token"),
        totals.toDF("related_token", "n_related"),
        "related_token",
    )
    symmetric_pairs = with_totals.selectExpr(
        "stack(2, token, related_token, related_token, token) AS (token, related_token)",
        "n_both",
        "n_both / (n + n_related - n_both) AS overlap",
    )
    top_related = top_k_per_group(
        symmetric_pairs, ["token"], [F.desc("overlap"), "related_token"], k
    )
    return top_related.select("token", "position", "related_token", "n_both", "overlap")


def distinctive_terms(index: TermIndex, label: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most over-represented tokens for each value of ``label``, by the chi-square statistic.

    Returns ``label, position, token, n_docs, chi_square``. Unlabelled documents are ignored.
    """
    has_label = F.col(label).isNotNull()
    label_sizes = (
        index.documents.filter(has_label)
        .groupBy(label)
        .agg(F.count("*").alias("n_label"))
    )
    n = index.documents.filter(has_label).count()
    label_token_counts = (
        index.counts(label)
        .filter(has_label)
        .groupBy(label, "token")
        .agg(F.count("*").alias("n_docs"))
        .withColumn("df", F.sum("n_docs").over(Window.partitionBy("token")))
    )
    # Determinant of the 2x2 contingency table. Use decimals because products of counts can overflow a bigint.
    determinant = F.col("n_docs").cast("decimal(18)") * n - F.col("df").cast(
        "decimal(18)"
    ) * F.col("n_label")
    df = F.col("df").cast("double")
    n_label = F.col("n_label").cast("double")
    chi_square = F.try_divide(
        n * determinant.cast("double") ** 2, df * (n - df) * n_label * (n - n_label)
    )
    scored = (
        lookup_join(label_token_counts, label_sizes, label)
        .filter(determinant > 0)
        .withColumn("chi_square", chi_square)
    )
    top_tokens = top_k_per_group(
        scored, [label], score_sort_keys("chi_square", "token", decimals=4), k
    )
    return top_tokens.select(label, "position", "token", "n_docs", "chi_square")
