"""Build evenly sized shards that co-locate linked documents, using balanced label propagation.

Linked nodes are initially distributed evenly. Each iteration uses joins to count every node's neighbours
per shard and proposes moves to shards with more neighbours. Each shard accepts moves in descending order
of gain, up to its capacity. Isolated nodes do not affect the edge cut, so they are assigned last to
balance the shards. Uses only built-in functions and collects only the shard loads to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.running_totals import with_exclusive_running_total
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

ROW_OVERHEAD_BYTES = 16

# Isolated nodes larger than this fraction of a shard are assigned first, so smaller ones can correct the imbalance.
_LARGE_NODE_SHARE = 1 / 24

# Duplicate groups too large for one shard are split into star graphs of at most roughly this fraction of a shard.
_STAR_SHARE = 0.75


@dataclass(frozen=True)
class LabelPropagationConfig:
    """Configuration for balanced label propagation.

    :param slack: the fraction by which a shard may exceed its even share of linked nodes, to leave capacity for moves.
        If isolated nodes leave more headroom than that, a shard's capacity is exactly the mean shard size.
    :param tolerance: stop when the total gain of all proposed moves is at most this fraction of the link count.
    :param max_steps: the maximum number of iterations. Shard sizes are balanced after any iteration.
    """

    slack: float = 0.05
    tolerance: float = 0.0005
    max_steps: int = 40


def shard_documents(
    documents: DataFrame,
    n_shards: int,
    links: DataFrame | None = None,
    config: LabelPropagationConfig = LabelPropagationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in bytes, ``text_crc32``, ``shard`` and ``slot``.

    Slots are consecutive zero-based positions within a shard. Null text is treated as empty, but is not
    linked as a duplicate. Rows with the same id share a shard and get separate slots. Rows with a null id
    are keyed by their text. Texts are never split, so one larger than a shard exceeds its capacity. Ties
    are broken by a hash of the id. Other columns are ignored, and empty input returns no rows.

    :param links: pairs of ids that should share a shard. Defaults to linking documents with identical text.
    """
    content = F.coalesce("text", F.lit("")).cast("binary")
    df, metrics = store_with_metrics(
        documents.select(
            "doc_id",
            F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(content)).alias("node"),
            (F.octet_length(content).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
        ),
        size="sum(size)",
    )
    if links is None:
        links = _link_duplicate_texts(
            df, _STAR_SHARE * max(metrics["size"], 1) / max(n_shards, 1)
        )
    nodes = df.groupBy("node").agg(F.sum("size").alias("size"))
    assignments = assign_balanced_shards(nodes, links, n_shards, config)
    sharded = materialize(lookup_join(df.drop("text_hash"), assignments, "node"))
    release_materialized(df)
    with_slots = with_exclusive_running_total(
        sharded,
        F.lit(1),
        ["shard"],
        [F.lit("slot"), F.col("node"), F.col("text_crc32")],
    )
    return with_slots.select(
        "doc_id", "size", "text_crc32", "shard", F.col("before").alias("slot")
    )


def assign_balanced_shards(
    nodes: DataFrame,
    links: DataFrame,
    n_shards: int,
    config: LabelPropagationConfig = LabelPropagationConfig(),
) -> DataFrame:
    """Assign a ``shard`` to each ``node``. Nodes must be distinct and have a positive ``size``.

    Links are undirected pairs of ids. Duplicate links, self-loops and links to null or unknown nodes add no gain.
    """
    if n_shards < 1:
        raise ValueError(f"n_shards must be positive, but is {n_shards}")
    links = links.toDF("node", "neighbour").filter(F.col("node") != F.col("neighbour"))
    edges = links.select(
        F.stack(F.lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
    )
    edges, edge_metrics = store_with_metrics(edges.distinct(), n_links="count(1) / 2")
    nodes, sizes = store_with_metrics(
        nodes.join(
            edges.groupBy("node").agg(F.count("*").alias("degree")), "node", "left"
        ),
        all="sum(size)",
        linked="sum(if(degree > 0, size, 0))",
        largest="max(size)",
    )
    capacity = max(sizes["all"], (1 + config.slack) * sizes["linked"]) / n_shards
    labels = materialize(
        _fill_underloaded_shards(
            nodes.filter(F.col("degree") > 0), sizes["linked"], [0] * n_shards
        )
    )
    loads = _compute_shard_loads(labels, n_shards)
    for step in range(config.max_steps):
        free_capacity = F.get(
            F.lit([capacity - load for load in loads]), F.col("target")
        )
        proposals, totals = store_with_metrics(
            _propose_moves(edges, labels, free_capacity),
            gain="sum(gain)",
            following="sum(if(follows, gain, 0))",
        )
        if totals["gain"] <= config.tolerance * edge_metrics["n_links"]:
            break
        # Neighbours that move simultaneously may just swap shards, so each step allows moves
        # towards either higher-ranked or lower-ranked neighbours, never both.
        eligible = proposals.filter(
            F.col("follows") == (2 * totals["following"] >= totals["gain"])
        )
        # Break ties in favour of moves towards low-degree hubs, whose groups can be fully co-located.
        priority = [-F.col("gain"), F.col("hub_degree")]
        ranked = with_exclusive_running_total(
            eligible, F.col("size"), ["target"], [F.lit(step), F.col("node")], priority
        )
        accepted = ranked.filter(
            F.col("before") + F.col("size") <= free_capacity
        ).select("node", "target")
        new_labels = labels.join(accepted, "node", "left").withColumn(
            "shard", F.coalesce("target", "shard")
        )
        new_labels = materialize(new_labels.drop("target"))
        release_materialized(labels, proposals)
        labels, loads = new_labels, _compute_shard_loads(new_labels, n_shards)
    release_materialized(edges)
    isolated = nodes.filter(F.col("degree").isNull())
    size_threshold = _LARGE_NODE_SHARE * sizes["all"] / n_shards
    if sizes["largest"] > size_threshold:
        large_nodes, large_metrics = store_with_metrics(
            isolated.filter(F.col("size") > size_threshold), size="sum(size)"
        )
        labels = labels.unionByName(
            materialize(
                _fill_underloaded_shards(large_nodes, large_metrics["size"], loads)
            )
        )
        isolated, loads = isolated.filter(
            F.col("size") <= size_threshold
        ), _compute_shard_loads(labels, n_shards)
    return labels.unionByName(
        _fill_underloaded_shards(isolated, sizes["all"] - sum(loads), loads)
    ).select("node", "shard")


def _link_duplicate_texts(df: DataFrame, max_star_bytes: float) -> DataFrame:
    """Link each group of duplicate texts as a star graph, one link per member. Very large groups get several stars."""
    key_cols = ["text_hash", "text_crc32", "size"]
    df = df.filter(F.col("text_hash").isNotNull()).select("node", *key_cols)
    duplicate_groups = df.groupBy(*key_cols).count().filter(F.col("count") > 1)
    star_id = F.pmod(
        F.xxhash64(F.lit("star"), "node"),
        F.ceil(F.col("count") * F.col("size") / max_star_bytes),
    )
    duplicates = materialize(
        lookup_join(df, duplicate_groups, key_cols).select(
            "node", *key_cols, star_id.alias("star")
        )
    )
    hubs = duplicates.groupBy(*key_cols, "star").agg(F.min("node").alias("hub"))
    return lookup_join(duplicates, hubs, [*key_cols, "star"]).select("node", "hub")


def _propose_moves(
    edges: DataFrame, labels: DataFrame, free_capacity: Column
) -> DataFrame:
    """Return the best ``target`` shard with enough free capacity for each node that would gain neighbours by moving.

    ``follows`` is true if the target holds a higher-ranked neighbour, ranking by highest degree and then lowest id.
    """
    node_rank = F.struct("degree", F.bitwise_not("node").alias("rank"))
    neighbour_labels = labels.select(
        F.col("node").alias("neighbour"),
        F.col("shard").alias("target"),
        node_rank.alias("hub"),
    )
    neighbour_counts = lookup_join(edges, neighbour_labels, "neighbour").groupBy(
        "node", "target"
    )
    neighbour_counts = neighbour_counts.agg(
        F.count("*").alias("pull"), F.max("hub").alias("hub")
    ).join(labels, "node")
    is_current_shard = F.col("target") == F.col("shard")
    candidates = neighbour_counts.groupBy("node", "size", "degree").agg(
        F.max(F.when(is_current_shard, F.col("pull")).otherwise(0)).alias("home_pull"),
        F.max(
            F.when(
                ~is_current_shard & (F.col("size") <= free_capacity),
                F.struct("pull", "hub", "target"),
            )
        ).alias("best"),
    )
    return candidates.filter(F.col("best.pull") > F.col("home_pull")).select(
        "node",
        "size",
        "best.target",
        (F.col("best.pull") - F.col("home_pull")).alias("gain"),
        F.col("best.hub.degree").alias("hub_degree"),
        (F.col("best.hub") > node_rank).alias("follows"),
    )


def _compute_shard_loads(labels: DataFrame, n_shards: int) -> list[int]:
    loads = dict(labels.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _fill_underloaded_shards(
    nodes: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Assign nodes by water-filling, so underloaded shards reach the same load to within one node's size."""
    target_load = min(
        (total_size + cumulative_load) / n
        for n, cumulative_load in enumerate(accumulate(sorted(loads)), start=1)
    )
    ends = F.lit(
        [*accumulate(max(target_load - load, 0.0) for load in loads)][:-1]
    ).cast("array<double>")
    midpoint = F.col("before") + F.col("size") / 2
    strides = F.lit([1 << bit for bit in reversed(range(len(loads).bit_length()))])
    shard = F.aggregate(
        strides,
        F.lit(0),
        lambda i, stride: F.when(
            F.get(ends, i + stride - 1) <= midpoint, i + stride
        ).otherwise(i),
    )
    return with_exclusive_running_total(
        nodes, F.col("size"), [], [F.col("node")]
    ).select(*nodes.columns, shard.alias("shard"))
