"""Candidate generation and verification for cosine similarity joins on sparse unit vectors.

Candidates are found by joining on shared tokens, using the L2-norm bound of prefix filtering (Bayardo,
Ma and Srikant 2007; Anastasiu and Karypis 2015). With a unit vector's tokens ordered from most to least
frequent, a token's ``reach`` is the norm of the prefix ending at that token. The tokens that two
vectors share up to a given token contribute at most the product of their prefix norms to the cosine.
Frequent tokens have small prefix norms, so their long posting lists never need to be joined.

A vector table stores the vector id in ``shape`` and its entries in the ``shared`` array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import TIE_MARGIN
from termloom.plans.joins import join_many_to_many, lookup_join, prefilter_by_keys
from termloom.plans.scratch import materialize

_BANDS = 16

# Vectors up to this size are replicated to each of their pairs, so the dot product is computed within the row.
_MAX_COPIED_ENTRIES = 400


def with_unit_weights_and_bounds(weights: DataFrame, key: str) -> DataFrame:
    """Add the L2-normalized ``weight`` and prefix norm ``reach`` to ``key, token, df`` rows with ``tf_idf > 0``."""
    frequency_window = Window.partitionBy(key).orderBy(F.desc("df"), "token")
    prefix_norm, norm = (
        F.sqrt(
            F.expr("sum(tf_idf * tf_idf)").over(
                frequency_window.rowsBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (Window.currentRow, Window.unboundedFollowing)
    )
    return weights.withColumns(
        {"weight": F.col("tf_idf") / norm, "reach": prefix_norm / norm}
    )


def entries(vectors: DataFrame, *keep: str) -> DataFrame:
    """Explode vectors into ``shape``, the ``keep`` columns, the vector's ``size``, and ``token, weight, reach``."""
    return vectors.select(
        "shape", *keep, F.size("shared").alias("size"), F.inline("shared")
    ).drop("tf")


def alias_as_other(rows: DataFrame) -> DataFrame:
    """Prefix all columns with ``other_``, except the join keys ``token`` and ``band``."""
    return rows.toDF(
        *(
            name if name in ("token", "band") else f"other_{name}"
            for name in rows.columns
        )
    )


def find_candidate_pairs(
    vectors: DataFrame, evidence: float, target_vectors: DataFrame | None = None
) -> DataFrame:
    """Return a superset of the pairs whose cosine meets the ``floor`` threshold of a member from ``vectors``.

    Tokens whose prefix norm product is below ``floor - evidence`` contribute less than that in total, so
    they are excluded from the join. A pair is kept if its partial dot product, plus an upper bound for the
    more frequent tokens, meets the threshold. Higher ``evidence`` means more products but fewer pairs to verify.

    :param target_vectors: the vectors to match. Defaults to a self-join, probing from the side with the lower ``floor``.
    """
    entries_with_cutoff = entries(
        vectors.withColumn("bar", F.col("floor") - evidence - TIE_MARGIN), "bar"
    )
    bands = F.expr(f"sequence(floor(bar / reach * {_BANDS}), {_BANDS - 1})")
    probes = entries_with_cutoff.filter("reach > bar").withColumn(
        "band", F.explode(bands)
    )
    targets = entries_with_cutoff if target_vectors is None else entries(target_vectors)
    targets = targets.withColumn(
        "band", F.expr(f"least(floor(reach * {_BANDS}), {_BANDS - 1})")
    )
    products = join_many_to_many(
        probes, alias_as_other(targets), ["token", "band"]
    ).filter("reach * other_reach >= bar")
    if target_vectors is None:
        products = products.filter(
            "bar < other_bar OR (bar = other_bar AND shape < other_shape)"
        )
    squared_prefix_bound = "(reach * reach - weight * weight) * (other_reach * other_reach - other_weight * other_weight)"
    residual_bound = f"least(sqrt(abs(min({squared_prefix_bound}))), min(bar))"
    pairs = products.groupBy("shape", "size", "other_shape", "other_size")
    return pairs.agg(
        F.expr(f"sum(weight * other_weight) + {residual_bound} - min(bar) AS seen")
    ).filter(f"seen >= {evidence}D")


def compute_pair_cosines(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Deduplicate pairs and compute their ``cosine``. Long vectors are joined by token to avoid replicating them.

    :param pairs: all pairs for one ``shape`` must fit in a task; ``other_shape`` may be arbitrarily skewed.
    """
    is_short = F.greatest("size", "other_size") <= _MAX_COPIED_ENTRIES
    sorted_pair = F.expr(
        "sort_array(array(struct(size, shape), struct(other_size AS size, other_shape AS shape)))"
    )
    grouped_pairs = pairs.groupBy(
        sorted_pair[0].shape.alias("shorter"),
        sorted_pair[1].shape.alias("longer"),
        is_short.alias("is_short"),
    )
    unique_pairs = materialize(
        grouped_pairs.agg(
            F.min("shape").alias("shape"), F.max("other_shape").alias("other_shape")
        )
    )
    compact_vectors = vectors.selectExpr(
        "shape", "shared.token AS tokens", "shared.weight AS weights"
    )
    short_vectors = compact_vectors.filter(F.size("tokens") <= _MAX_COPIED_ENTRIES)

    # Handle hot keys while pairs contain only ids, so replicated vectors are shuffled once and never materialized.
    short_pairs = unique_pairs.filter("is_short").select("shape", "other_shape")
    pairs_with_vectors = lookup_join(
        short_pairs,
        prefilter_by_keys(alias_as_other(short_vectors), short_pairs, "other_shape"),
        "other_shape",
    )
    weight_maps = (
        "map_from_arrays(tokens, weights), map_from_arrays(other_tokens, other_weights)"
    )
    products = f"map_zip_with({weight_maps}, (token, x, y) -> coalesce(x * y, 0))"
    short_cosines = pairs_with_vectors.join(
        prefilter_by_keys(short_vectors, short_pairs, "shape"), "shape"
    ).selectExpr(
        "shape",
        "other_shape",
        f"aggregate(map_values({products}), 0D, (sum, x) -> sum + x) AS cosine",
    )
    long_pairs = unique_pairs.filter("NOT is_short").selectExpr(
        "shorter AS shape", "longer AS other_shape"
    )
    probes = lookup_join(
        long_pairs, prefilter_by_keys(compact_vectors, long_pairs, "shape"), "shape"
    ).selectExpr(
        "shape", "other_shape", "inline(arrays_zip(tokens, weights)) AS (token, weight)"
    )
    long_entries = entries(
        vectors.filter(F.size("shared") > _MAX_COPIED_ENTRIES)
    ).select("shape", "token", "weight")
    joined = lookup_join(
        probes, alias_as_other(long_entries), ["other_shape", "token"]
    ).groupBy("shape", "other_shape")
    return short_cosines.unionByName(
        joined.agg(F.expr("sum(weight * other_weight) AS cosine"))
    )
