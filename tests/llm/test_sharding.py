"""Tests that shards are balanced, slots are contiguous and linked nodes are co-located."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

from pyspark.sql import functions as F

from termloom.llm.running_totals import with_exclusive_running_total
from termloom.llm.sharding import (
    LabelPropagationConfig,
    assign_balanced_shards,
    shard_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, collect_rows, settings, table


def test_running_totals_are_contiguous_per_group_regardless_of_partitioning(spark):
    rows = [(i, [None, "a", "a"][i % 3], i % 2, 1 + i % 7) for i in range(300)]
    df = table(spark, rows, "i int, g string, lead int, w int")

    def collect_totals():
        return sorted(
            collect_rows(
                with_exclusive_running_total(
                    df, F.col("w"), ["g"], [F.col("i")], [F.col("lead")]
                )
            )
        )

    totals = collect_totals()
    for group in (None, "a"):
        group_rows = sorted(
            (offset, lead, weight)
            for _, g, lead, weight, offset in totals
            if g == group
        )
        assert [offset for offset, *_ in group_rows] == [
            0,
            *(offset + weight for offset, _, weight in group_rows[:-1]),
        ]
        assert [lead for _, lead, _ in group_rows] == sorted(
            lead for _, lead, _ in group_rows
        )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_totals() == totals


def test_duplicate_texts_share_a_shard_unless_over_capacity(spark, built_ins_only):
    rng = Random(0)
    duplicate_texts = [generate_prose(rng, 2) for _ in range(40)]
    hot_text = generate_prose(rng, 2)
    texts = [
        *(generate_prose(rng, 2) for _ in range(900)),
        *duplicate_texts * 4,
        *[hot_text] * 500,
        *EDGE_CASE_TEXTS[:-1],
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, None),
        (-1, "twice"),
        (-1, "twice"),
    ]
    assignments = collect_rows(
        shard_documents(
            with_clashing_columns(table(spark, rows, "doc_id long, text string")), 8
        )
    )

    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        [row[:3] for row in assignments],
        [(doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in contents],
    )
    loads = Counter()
    slots = defaultdict(list)
    shards_by_checksum = defaultdict(Counter)
    for _, size, checksum, shard, slot in assignments:
        loads[shard] += size
        slots[shard].append(slot)
        shards_by_checksum[checksum][shard] += size
    assert set(loads) == set(range(8))
    assert all(
        abs(load - loads.total() / 8) <= max(row[1] for row in assignments)
        for load in loads.values()
    )
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    assert all(
        len(shards_by_checksum[zlib.crc32(text.encode())]) == 1
        for text in [*duplicate_texts, "twice"]
    )
    hot_shards = shards_by_checksum[zlib.crc32(hot_text.encode())]
    assert max(hot_shards.values()) > 0.7 * loads.total() / 8
    assert sum(size for _, size in hot_shards.most_common(4)) > 0.8 * hot_shards.total()


def test_label_propagation_has_low_edge_cut_on_community_graph(spark):
    rng = Random(1)
    links = [
        (node, node // 10 * 10 + rng.randrange(10))
        for node in range(400)
        for _ in range(4)
    ]
    nodes_df = table(spark, [(node, 1) for node in range(400)], "node long, size long")
    links_df = table(spark, [*links, (1, None), (2, 999)], "a long, b long")
    shard_by_node = dict(
        collect_rows(
            assign_balanced_shards(
                nodes_df, links_df, 4, LabelPropagationConfig(slack=0.2, max_steps=6)
            )
        )
    )
    assert (
        len(shard_by_node) == 400
        and max(Counter(shard_by_node.values()).values()) <= 120
    )
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in links
    ) < 0.15 * len(links)


def test_fewer_documents_than_shards(spark):
    assert shard_documents(make_documents(spark, []), 3).isEmpty()
    assignments = collect_rows(
        shard_documents(make_documents(spark, ["a", "b"]), 5).select("shard", "slot")
    )
    assert len(set(assignments)) == 2 and all(
        0 <= shard < 5 and slot == 0 for shard, slot in assignments
    )
