"""Compute exact link counts and clusters from candidate buckets without materializing a row per pair.

1. Exact duplicates are collapsed into one item.
2. Within each bucket, short binary codes are compared by Hamming distance. Each task emits only a
   spanning forest of the close pairs, whose connected components are the candidate groups.
3. Each group is split into blocks of bounded size. A pair of blocks forms a tile, in which the full
   contents of the candidates are compared. A pair belongs to exactly one tile however many buckets
   it shares, so tiles only emit a link count and a representative for each item.
4. A multi-block group is first partitioned into zones by distance from a centre. Any two core members
   are guaranteed to be linked, so their links are counted without comparison. Outside members are
   too far away to link to the core, so the core is only compared with the rim between the two zones.

This distributes buckets and groups of any size across tasks without capping them, and processes a
dense cluster of near-duplicates in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import find_run_starts, iter_runs, to_utf8_bytes
from termloom.llm.components import connected_components, local_connected_components
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

CODE_BITS = 512
BLOCK_ITEMS = 1024
BLOCK_BYTES = 6 << 20

CORE, RIM, OUTSIDE = range(3)
_ZONES_TO_COMPARE = [[RIM], [CORE, RIM, OUTSIDE], [RIM, OUTSIDE]]

_TILE_KEYS = ("group", "low", "high")
_N_PIVOTS = 3

# Takes a tile's contents and its left and right slices, and returns a boolean matrix of linked pairs.
CompareFn = Callable[[pa.Array, slice, slice], np.ndarray]

# Takes pivot contents and member contents, and returns each member's zone relative to the pivots' centre.
ZoneFn = Callable[[pa.Array, pa.Array], np.ndarray]


def deduplicate_items(df: DataFrame) -> DataFrame:
    """Deduplicate by non-null ``digest``, with the minimum ``id`` as ``item`` and the row count as ``copies``."""
    other_columns = [
        F.first(name).alias(name) for name in df.drop("id", "digest").columns
    ]
    groups = df.filter(F.col("digest").isNotNull()).groupBy("digest")
    return groups.agg(
        F.min("id").alias("item"), F.count("*").alias("copies"), *other_columns
    )


def find_shared_buckets(members: DataFrame, *aggregations: Column) -> DataFrame:
    """Return ``bucket`` and ``item`` rows of multi-item buckets, with each bucket's ``size`` and ``aggregations``."""
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), *aggregations)
        .filter(F.col("size") > 1)
    )
    return lookup_join(members.select("bucket", "item"), buckets, "bucket")


def assign_hubs(
    buckets: DataFrame,
    items: DataFrame,
    max_distance: int,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Add ``hub`` and ``n_loose`` to the materialized output of ``find_shared_buckets``.

    In each oversized bucket, one member is chosen as the hub for all codes within ``max_distance`` of its own.
    """
    oversized = buckets.filter(F.col("size") > block_items)
    small = buckets.filter(F.col("size") <= block_items)
    small = small.withColumns(
        {"hub": F.lit(None).cast("long"), "n_loose": F.col("size")}
    )
    if oversized.isEmpty():
        return small
    with_codes = materialize(oversized.join(items.select("item", "code"), "item"))
    hubs = with_codes.groupBy("bucket").agg(
        F.min_by(F.struct("item", "code"), F.xxhash64("item")).alias("hub")
    )
    hub = F.when(
        _hamming_distance("code", "hub.code") <= max_distance, F.col("hub.item")
    ).alias("hub")
    with_hubs = materialize(
        lookup_join(with_codes, hubs, "bucket").select("bucket", "item", "size", hub)
    )
    counts = with_hubs.groupBy("bucket").agg(
        F.count_if(F.col("hub").isNull()).alias("n_loose")
    )
    oversized = materialize(lookup_join(with_hubs, counts, "bucket"))
    release_materialized(with_codes, with_hubs)
    return small.unionByName(oversized)


def link_items(
    buckets: DataFrame,
    items: DataFrame,
    contents: DataFrame,
    max_distance: int,
    compare_fn: CompareFn,
    zone_fn: ZoneFn,
    block_items: int = BLOCK_ITEMS,
) -> DataFrame:
    """Return each linked ``item`` with ``n_links``, the total copies of its neighbours, and its ``component``.

    :param buckets: output of ``find_shared_buckets`` plus ``hub`` and ``n_loose``. A member with a hub goes directly
        into that item's group. Only the ``n_loose`` members without one are compared by code with the whole bucket.
    :param items: ``item``, ``copies``, a ``code`` of ``CODE_BITS`` bits, and ``n_bytes``, the size of its content.
    :param contents: ``item`` and ``content``. Unmatched ids and duplicate rows are ignored.
    :param max_distance: the maximum expected Hamming distance between the codes of linked items.
    """

    def join_contents(df: DataFrame) -> DataFrame:
        return contents.join(df.hint("shuffle_hash"), "item")

    def verify(df: DataFrame) -> DataFrame:
        tiled = df.select(
            "group",
            "own",
            F.explode("others").alias("other"),
            "item",
            "copies",
            "content",
        )
        return _map_tiles(
            tiled,
            lambda batch: _verify_candidates(batch, compare_fn),
            "item long, root long, n_links long",
        )

    groups = connected_components(
        _find_candidate_edges(buckets, items, max_distance, block_items)
    ).toDF("item", "group")
    members = materialize(
        groups.join(items.select("item", "copies", "n_bytes"), "item")
    )
    pivots = F.array(
        *(
            F.min_by("item", F.xxhash64(F.lit(seed), "item"))
            for seed in range(_N_PIVOTS)
        )
    )
    group_stats = members.groupBy("group").agg(
        _required_block_count(block_items), pivots.alias("witnesses")
    )
    large_groups, metrics = store_with_metrics(
        group_stats.filter(F.col("n_blocks") > 1), n_large="count(1)"
    )
    single_block = {
        "own": F.lit(0).cast("long"),
        "others": F.array(F.lit(0).cast("long")),
    }
    if metrics["n_large"]:
        with_contents = materialize(
            join_contents(lookup_join(members, large_groups, "group", "left"))
        )
        small = with_contents.filter(F.col("n_blocks").isNull())
        large = with_contents.filter(F.col("n_blocks").isNotNull())
        assignments = _assign_blocks(large, zone_fn, block_items)
        bucket_members = materialize(
            assignments.join(buckets, "item").select(
                "bucket", "group", "zone", "item", "own"
            )
        )
        verified_links = verify(
            small.withColumns(single_block).unionByName(
                large.join(_find_candidate_blocks(bucket_members), "item")
            )
        )
        core_links = assignments.filter(F.col("zone") == CORE).select(
            "item", "root", F.col("all_copies") - F.col("copies")
        )
        links = materialize(verified_links.union(core_links))
        release_materialized(with_contents, assignments, bucket_members)
    else:
        links = materialize(verify(join_contents(members).withColumns(single_block)))
    release_materialized(members, large_groups)
    components = connected_components(links.select("item", "root")).withColumnRenamed(
        "node", "item"
    )
    return (
        links.groupBy("item")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "item")
    )


def assign_row_components(
    rows: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Return each row's ``id``, ``n_links`` to other rows (including its exact duplicates) and ``component``."""
    n_links = F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1
    clusters = items.join(links, "item", "left").filter(n_links > 0)
    clusters = clusters.select(
        "digest",
        n_links.alias("n_links"),
        F.coalesce("component", "item").alias("component"),
    )
    return lookup_join(
        rows.select("id", "digest"), materialize(clusters), "digest", "left"
    ).select(
        "id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )


def _find_candidate_edges(
    buckets: DataFrame, items: DataFrame, max_distance: int, block_items: int
) -> DataFrame:
    """Return edges that connect all items that share a bucket and have codes within ``max_distance``."""
    has_hub = F.col("hub").isNotNull()
    n_loose_blocks, n_hub_blocks = (
        F.ceil(n / block_items)
        for n in (F.col("n_loose"), F.col("size") - F.col("n_loose"))
    )
    tiled = buckets.filter(F.col("n_loose") > 0).join(
        items.select("item", "code"), "item"
    )
    tiled = tiled.select(
        F.col("bucket").alias("group"),
        # Members with a hub get negative block ids, which are never paired with each other.
        F.when(has_hub, -1 - _hash_to_block(n_hub_blocks))
        .otherwise(_hash_to_block(n_loose_blocks))
        .alias("own"),
        F.explode(
            F.sequence(F.when(has_hub, 0).otherwise(-n_hub_blocks), n_loose_blocks - 1)
        ).alias("other"),
        "item",
        "code",
    )

    def link_similar_codes(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        codes = (
            to_utf8_bytes(batch["code"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
            .T.copy()
        )
        ids, row_to_node = np.unique(batch["item"].to_numpy(), return_inverse=True)
        edges = [np.zeros((2, 0), np.int64)]
        for left, right in _iter_tile_slices(batch):
            distances = np.bitwise_count(
                codes[:, left, None] ^ codes[:, None, right]
            ).sum(0, np.uint16)
            edges.append(_find_spanning_edges(distances <= max_distance, left, right))
        roots = ids[
            local_connected_components(len(ids), *row_to_node[np.hstack(edges)])
        ]
        return {"item": ids[roots != ids], "root": roots[roots != ids]}

    return _map_tiles(tiled, link_similar_codes, "item long, root long").union(
        buckets.select("item", "hub").dropna()
    )


def _hamming_distance(column: str, other: str) -> Column:
    def read_seven_bytes(code_column: str, start: int) -> Column:
        return F.conv(F.hex(F.substring(code_column, start + 1, 7)), 16, 10).cast(
            "long"
        )

    starts = range(0, CODE_BITS // 8, 7)
    return sum(
        F.bit_count(
            read_seven_bytes(column, start).bitwiseXOR(read_seven_bytes(other, start))
        )
        for start in starts
    )


def _required_block_count(block_items: int) -> Column:
    return F.ceil(
        F.greatest(F.count("*") / block_items, F.sum("n_bytes") / BLOCK_BYTES)
    ).alias("n_blocks")


def _hash_to_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("item"), n_blocks)


def _assign_blocks(members: DataFrame, zone_fn: ZoneFn, block_items: int) -> DataFrame:
    """Assign each member a ``zone`` and a block within it (``own``).

    Each row also gets the zone's minimum item as ``root`` and its total copies as ``all_copies``.
    """

    def assign_zones(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        is_member = batch["own"].to_numpy() >= 0
        zones = np.zeros(len(batch), np.int32)
        for pivot_rows, block_rows in _iter_tile_slices(batch):
            zones[block_rows] = zone_fn(
                batch["content"][pivot_rows], batch["content"][block_rows]
            )
        passthrough = {
            name: batch[name].to_numpy()[is_member]
            for name in ("group", "item", "copies", "n_bytes")
        }
        return {**passthrough, "zone": zones[is_member]}

    pivot_block = F.lit(-1).cast("long")
    all_blocks = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    pivots = members.filter(F.array_contains("witnesses", F.col("item")))
    tiled = members.select(
        "*", _hash_to_block("n_blocks").alias("own"), pivot_block.alias("other")
    )
    tiled = tiled.union(pivots.select("*", pivot_block, F.explode(all_blocks))).drop(
        "n_blocks", "witnesses"
    )
    with_zones = materialize(
        _map_tiles(
            tiled,
            assign_zones,
            "group long, item long, copies long, n_bytes long, zone int",
        )
    )
    aggregations = (
        _required_block_count(block_items),
        F.min("item").alias("root"),
        F.sum("copies").alias("all_copies"),
    )
    zone_stats = materialize(with_zones.groupBy("group", "zone").agg(*aggregations))
    block_id = len(_ZONES_TO_COMPARE) * _hash_to_block("n_blocks") + F.col("zone")
    assignments = materialize(
        lookup_join(with_zones, zone_stats, ["group", "zone"]).withColumn(
            "own", block_id
        )
    )
    release_materialized(with_zones, zone_stats)
    return assignments


def _find_candidate_blocks(bucket_members: DataFrame) -> DataFrame:
    """Return ``item``, ``own`` and ``others``, the blocks in comparable zones that share a bucket with the item."""
    target_zones = F.get(F.array(*map(F.lit, _ZONES_TO_COMPARE)), F.col("zone"))
    exploded = bucket_members.select(
        "bucket", "group", "own", F.explode(target_zones).alias("zone")
    )
    blocks = exploded.groupBy("bucket", "group", "zone").agg(
        F.collect_set("own").alias("blocks")
    )
    other_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("others")
    return (
        lookup_join(bucket_members, blocks, ["bucket", "group", "zone"])
        .groupBy("item", "own")
        .agg(other_blocks)
    )


def _verify_candidates(
    batch: pa.RecordBatch, compare_fn: CompareFn
) -> dict[str, np.ndarray]:
    """Return the number of linked copies and the local component root for each row with a link in its tile."""
    ids = batch["item"].to_numpy()
    copies = batch["copies"].to_numpy()
    n_links = np.zeros(len(batch), np.int64)
    edges = [np.zeros((2, 0), np.int64)]
    for left, right in _iter_tile_slices(batch):
        contents = batch["content"][left.start : right.stop]
        linked = compare_fn(
            contents,
            slice(left.stop - left.start),
            slice(right.start - left.start, None),
        )
        if left == right:
            linked = np.triu(linked, 1)
        n_links[left] += linked @ copies[right]
        n_links[right] += copies[left] @ linked
        edges.append(_find_spanning_edges(linked, left, right))
    distinct_ids, row_to_node = np.unique(ids, return_inverse=True)
    roots = distinct_ids[
        local_connected_components(len(distinct_ids), *row_to_node[np.hstack(edges)])
    ][row_to_node]
    return {
        "item": ids[n_links > 0],
        "root": roots[n_links > 0],
        "n_links": n_links[n_links > 0],
    }


def _find_spanning_edges(linked: np.ndarray, left: slice, right: slice) -> np.ndarray:
    """Convert an adjacency matrix to row index pairs, sparsifying a dense matrix while preserving connectivity."""
    if np.count_nonzero(linked) > 4 * sum(linked.shape):
        rows = np.flatnonzero(linked.any(1))
        columns = np.flatnonzero(linked.any(0))
        src = np.append(rows, linked.argmax(0)[columns])
        dst = np.append(linked.argmax(1)[rows], columns)
        roots = local_connected_components(sum(linked.shape), src, len(linked) + dst)
        linked = linked & (roots[: len(linked), None] != roots[None, len(linked) :])
        linked[src, dst] = True
    src, dst = linked.nonzero()
    return np.array([src + left.start, dst + right.start])


def _map_tiles(
    tiled: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Repartition by ``group`` and block pair, then apply ``function`` to deduplicated batches of complete tiles."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            unique_rows = find_run_starts(
                *(batch[name].to_numpy() for name in (*_TILE_KEYS, "own", "item"))
            )
            yield pa.record_batch(
                function(
                    batch if len(unique_rows) == len(batch) else batch.take(unique_rows)
                )
            )

    tiled = tiled.withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    ).drop("other")
    return (
        tiled.repartition(*_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "own", "item")
        .mapInArrow(process_partition, schema)
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows on tile boundaries, buffering the last tile of each batch until it is complete."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = find_run_starts(
            *(batch[name].to_numpy() for name in _TILE_KEYS)
        )[-1]
        pending = [batch.slice(last_tile_start)]
        if last_tile_start:
            yield batch.slice(0, last_tile_start)
    yield from pending


def _iter_tile_slices(batch: pa.RecordBatch) -> Iterator[tuple[slice, slice]]:
    """Yield the left and right row slices of each tile. They are equal when a block is paired with itself."""
    group, low, high, own = (batch[name].to_numpy() for name in (*_TILE_KEYS, "own"))
    for start, end in iter_runs(group, low, high):
        if low[start] == high[start]:
            yield slice(start, end), slice(start, end)
        elif own[start] != own[end - 1]:
            middle = start + int(np.searchsorted(own[start:end], high[start]))
            yield slice(start, middle), slice(middle, end)
