"""Fuzzy matching of manually entered names to catalogue entries, using TF-IDF over character trigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import term_counts
from termloom.functions.text import character_trigrams, normalise_name
from termloom.operators.close_pairs import with_unit_weights_and_bounds
from termloom.operators.closest import VectorBlocks
from termloom.operators.index import Vocabulary
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

_THRESHOLD_STEP = 0.15
_MIN_PARTIAL_SCORE = 0.1
_TIE_DECIMALS = 15


def link_names(
    names: DataFrame, catalogue: DataFrame, min_cosine: float = 0.6
) -> DataFrame:
    """Return each distinct ``name``'s best match of at least ``min_cosine``: ``name, doc_id, doc_name, cosine``.

    Trigrams are weighted by their IDF over the catalogue's ``doc_name``. The search starts with a
    high threshold, which yields few candidate pairs, and lowers it only for names that are still
    unmatched. The search is exact. Entries with the same normalized name are deduplicated to the lowest id.
    """
    if not 2 * _MIN_PARTIAL_SCORE <= min_cosine <= 1:
        raise ValueError(
            f"min_cosine must lie between {2 * _MIN_PARTIAL_SCORE} and 1, but is {min_cosine}"
        )
    query_names = (
        names.select("name")
        .dropna()
        .distinct()
        .withColumn("spelling", normalise_name(F.col("name")))
    )
    catalogue_names = catalogue.groupBy(
        normalise_name(F.col("doc_name")).alias("spelling")
    )
    catalogue_names = catalogue_names.agg(
        F.count("*").alias("n_files"),
        F.min(F.struct("doc_id", "doc_name")).alias("file"),
    )
    spellings = catalogue_names.unionByName(
        query_names.select("spelling").distinct(), allowMissingColumns=True
    )
    spellings, metrics = store_with_metrics(
        spellings.withColumn("shape", -F.monotonically_increasing_id()),
        n="sum(n_files)",
    )
    vectors = materialize(_build_trigram_vectors(spellings, metrics["n"]))

    unmatched = materialize(vectors.filter("NOT is_file"))
    catalogue_blocks = VectorBlocks.of(vectors.filter("is_file"))
    release_materialized(vectors)
    links, threshold = None, 1.0
    while links is None or threshold > min_cosine:
        threshold = max(threshold - _THRESHOLD_STEP, min_cosine)
        query_blocks = VectorBlocks.of(unmatched)
        matches = query_blocks.closest(
            1, threshold, _MIN_PARTIAL_SCORE, catalogue_blocks, _TIE_DECIMALS
        ).withColumnRenamed("other_shape", "partner")
        release_materialized(query_blocks.stored)
        links = matches if links is None else links.union(matches)
        unmatched = unmatched.join(matches, "shape", "left_anti")
    release_materialized(catalogue_blocks.stored)

    links = lookup_join(
        links, spellings.selectExpr("shape AS partner", "file"), "partner"
    )
    links = links.join(spellings.select("shape", "spelling"), "shape")
    return lookup_join(query_names, links, "spelling").selectExpr(
        "name", "file.*", "least(cosine, 1D) AS cosine"
    )


def _build_trigram_vectors(spellings: DataFrame, n_files: int) -> DataFrame:
    counts = spellings.select(
        "shape", "n_files", F.inline(term_counts(character_trigrams(F.col("spelling"))))
    )
    frequencies = materialize(
        counts.filter("n_files > 0").groupBy("token").agg(F.sum("n_files").alias("df"))
    )
    weights = with_unit_weights_and_bounds(
        Vocabulary(frequencies, n_files).weigh(counts).filter("tf_idf > 0"), "shape"
    )
    vectors = weights.filter("df > 0").groupBy(
        "shape", F.col("n_files").isNotNull().alias("is_file")
    )
    return vectors.agg(
        F.collect_list(F.struct("token", "weight", "reach")).alias("shared")
    )
