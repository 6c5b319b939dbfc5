"""Approximate statistics using sketches: bounded-size summaries that merge across tasks, days and corpora."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.scores import idf
from termloom.operators.index import TermIndex
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.search.requests import Requests

# HyperLogLog with 2^13 registers: 4 KB at most and a standard error near 1%. Small sets are counted exactly.
HLL_BITS = 13

# Merge large sketches in two stages so that no task has to read a sketch from every other task.
_TASKS_PER_LANE = 256


def estimate_document_frequency(documents: DataFrame) -> DataFrame:
    """Compute ``token, approx_df, approx_idf`` from ``words`` in one pass, materializing only the vocabulary.

    A distinct count would shuffle every (token, document) pair. Counting rows instead shuffles one
    number per token per task, which is smaller than any sketch. The result is exact when each
    document has one row; duplicate documents are overcounted.
    """
    # Words are never empty, so the empty string is a safe sentinel token for counting documents.
    tokens = documents.select(
        F.explode(F.array_append(F.array_distinct("words"), "")).alias("token")
    )
    counts = tokens.groupBy("token").agg(F.count("*").alias("approx_df"))
    frequencies, metrics = store_with_metrics(counts, n_docs="max(approx_df)")
    return frequencies.filter("token <> ''").withColumn(
        "approx_idf", idf(metrics["n_docs"], F.col("approx_df"))
    )


def build_vocabulary_sketches(files: DataFrame, group_col: str) -> DataFrame:
    """Return ``n_files`` and an HLL ``sketch`` of distinct ``words`` for each ``group_col`` value, including null."""
    words = files.select(
        group_col, F.posexplode_outer(F.array_distinct("words")).alias("place", "token")
    )
    n_files = F.count_if(F.coalesce("place", F.lit(0)) == 0)
    return words.groupBy(group_col).agg(
        n_files.alias("n_files"), F.hll_sketch_agg("token", HLL_BITS).alias("sketch")
    )


def estimate_vocabulary_sizes(
    sketches: DataFrame, group_col: str, scope: str
) -> DataFrame:
    """Return ``scope, <group_col>, n_files, approx_tokens`` for each sketch, plus their union with scope ``all``."""
    per_group = sketches.select(
        F.lit(scope).alias("scope"),
        group_col,
        "n_files",
        F.hll_sketch_estimate("sketch").alias("approx_tokens"),
    )
    overall = sketches.agg(
        F.lit("all").alias("scope"),
        F.sum("n_files").alias("n_files"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_tokens"),
    )
    return per_group.unionByName(overall.fillna(0), allowMissingColumns=True)


def estimate_frequent_terms(
    documents: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Return ``token, approx_count, n_words`` for tokens that make up at least ``min_support`` of all ``words``.

    Runs in one pass with a fixed number of counters per task. There are no false negatives, no token below
    ``min_support / 2`` is returned, and the count error is less than ``min_support / 4`` of the total.
    """
    # A frequent-items sketch with c counters has a maximum error of 3.5 / c of the total.
    n_counters = math.ceil(3.5 / (min_support / 4))
    merge_bucket = F.floor(F.spark_partition_id() / _TASKS_PER_LANE).alias("lane")
    return (
        documents.select(F.explode("words").alias("token"), merge_bucket)
        .groupBy("lane")
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {n_counters}) AS sketch"),
            F.count("*").alias("n_words"),
        )
        # Group by a constant so that a corpus with no words yields no rows; Spark cannot combine zero sketches.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_counters}) AS sketch"),
            F.sum("n_words").alias("n_words"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)}))",
            "n_words",
        )
        .toDF("token", "approx_count", "n_words")
        .filter(F.col("approx_count") >= 0.75 * min_support * F.col("n_words"))
    )


def estimate_weight_quantiles(
    weights: DataFrame, group_col: str, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Return ``<group_col>, percent, n_entries, approx_weight``: observed weights with at most 0.01% rank error."""
    quantiles = F.percentile_approx(
        "tf_idf", [percentile / 100 for percentile in percentiles], 10_000
    )
    summary = weights.groupBy(group_col).agg(
        F.count("*").alias("n_entries"), quantiles.alias("approx_weight")
    )
    exploded_quantiles = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percent"), "approx_weight")
    )
    return summary.select(group_col, "n_entries", exploded_quantiles).select(
        group_col, "percent", "n_entries", "approx_weight"
    )


def estimate_hit_counts(index: TermIndex, queries: DataFrame) -> DataFrame:
    """Estimate how many documents contain any of each query's keywords, as ``query_id, approx_matches``.

    One sketch of document ids is built per keyword. Each query merges its keywords' sketches, so
    its cost is independent of the number of matching documents.
    """
    requests = Requests.of_queries(queries)
    postings = lookup_join(
        index.counts().drop("tf"), requests.tokens(), "token", "left_semi"
    )
    sketch = F.hll_sketch_agg("doc_id", HLL_BITS)
    sketches = postings.groupBy("token").agg(
        sketch.alias("sketch"), F.count("*").alias("df")
    )
    estimate = _clamped_estimate(
        F.hll_union_agg("sketch"),
        F.max("df"),
        F.least(F.sum("df"), F.lit(index.n_docs)),
    )
    counts = (
        lookup_join(requests.terms(), sketches, "token")
        .groupBy("request")
        .agg(estimate.alias("approx_matches"))
    )
    return requests.deliver(materialize(counts), "left").fillna(0, ["approx_matches"])


def _clamped_estimate(
    sketch: Column, lower_bound: Column, upper_bound: Column
) -> Column:
    """Return a sketch's cardinality estimate, clamped to known exact bounds."""
    return F.least(F.greatest(F.hll_sketch_estimate(sketch), lower_bound), upper_bound)
