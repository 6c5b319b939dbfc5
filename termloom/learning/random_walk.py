"""Relevance scoring by random walk with restart on the token-document graph, seeded with keywords."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.learning.matrix import TermMatrix
from termloom.operators.index import TermIndex
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized


def random_walk_scores(
    index: TermIndex,
    keywords: Iterable[str],
    steps: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Return ``doc_id, score`` for every document that the walk reaches. The scores sum to 1.

    Each step propagates probability mass from tokens to documents and back, in proportion to
    ``tf_idf``. The walk then restarts at the keywords with probability ``restart_prob``.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, but is {steps}")
    transition_prob = F.col("tf_idf") / F.sum("tf_idf").over(
        Window.partitionBy("doc_id")
    )
    edges = (
        index.weights()
        .filter("tf_idf > 0")
        .select("doc_id", "token", "df", "tf", transition_prob.alias("weight"))
    )
    matrix = TermMatrix.of(edges, index.n_docs)

    # IDF is constant for a given token, so its mass is split evenly across its occurrences.
    occurrences = matrix.entries.groupBy("token", "df").agg(F.sum("tf").alias("uses"))
    tokens, metrics = store_with_metrics(
        occurrences.withColumn("is_keyword", F.col("token").isin(list(keywords))),
        n="count_if(is_keyword)",
    )
    seed_mass = F.when(F.col("is_keyword"), 1 / max(metrics["n"], 1)).otherwise(0.0)

    def propagate_to_documents(token_mass: DataFrame) -> DataFrame:
        mass_per_occurrence = token_mass.filter("mass > 0").selectExpr(
            "token", "df", "mass / uses AS mass_per_use"
        )
        contribs = matrix.join_tokens(mass_per_occurrence, 1).entries
        return contribs.groupBy("doc_id").agg(F.expr("sum(tf * mass_per_use) AS score"))

    def propagate_to_tokens(doc_scores: DataFrame) -> DataFrame:
        edge_mass = (1 - restart_prob) * F.col("score") * F.col("weight")
        propagated = matrix.join_documents(doc_scores, 1).entries.select(
            "token", edge_mass.alias("mass")
        )
        contribs = propagated.unionByName(
            tokens.withColumn("mass", restart_prob * seed_mass),
            allowMissingColumns=True,
        )
        return contribs.groupBy("token").agg(
            *map(F.expr, ("max(df) AS df", "max(uses) AS uses", "sum(mass) AS mass"))
        )

    token_mass = tokens.withColumn("mass", seed_mass)
    for _ in range(steps - 1):
        previous_mass, token_mass = token_mass, materialize(
            propagate_to_tokens(propagate_to_documents(token_mass))
        )
        release_materialized(previous_mass)
    return propagate_to_documents(token_mass).filter("score > 0")
