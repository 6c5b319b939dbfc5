"""Connected components, using joins for a distributed graph and NumPy for a bounded subgraph within one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with the minimum id in its ``component``, ignoring self-loops.

    Every node takes its smallest neighbour as parent. Each iteration redirects that edge to the
    grandparent and all other edges to their endpoints' parents, until only stars remain. This takes
    roughly O(log n) iterations (Liu and Tarjan, 2019) and never collects a node's adjacency list.
    """
    links = materialize(_orient_edges(edges, *map(F.col, edges.columns)))
    while True:
        endpoints = links.selectExpr(
            "stack(2, node, lower, lower, NULL) AS (node, lower)"
        ).groupBy("node")
        # In a star, a node has either one parent and no children, or no parent.
        not_converged = F.expr(
            "min(lower) <> max(lower) OR count(lower) < count(*) AND count(lower) > 0 AS unsettled"
        )
        nodes, metrics = store_with_metrics(
            endpoints.agg(F.min("lower").alias("parent"), not_converged),
            n="count_if(unsettled)",
        )
        if not metrics["n"]:
            release_materialized(links)
            return nodes.select("node", F.coalesce("parent", "node").alias("component"))
        parents = nodes.filter(F.col("parent").isNotNull()).select("node", "parent")
        joined = lookup_join(
            links, parents.toDF("lower", "next"), "lower", "left"
        ).join(parents, "node")
        new_src = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        previous_links = links
        links = materialize(
            _orient_edges(joined, new_src, F.coalesce("next", "lower")).distinct()
        )
        release_materialized(previous_links, nodes)


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, given zero-based edge endpoints ``src`` and ``dst``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots := roots[roots]):
            pass
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def _orient_edges(edges: DataFrame, src: Column, dst: Column) -> DataFrame:
    return edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("lower")
    )
