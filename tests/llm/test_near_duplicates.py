"""Tests for near-duplicate clustering of texts and vectors against brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termloom.llm import bucket_links, chosen_path, embedding_dedup
from termloom.llm.bucket_links import CORE, OUTSIDE, RIM
from termloom.llm.chosen_path import (
    ChosenPathJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from termloom.llm.components import connected_components
from termloom.llm.embedding_dedup import (
    CosineSearch,
    measure_recall,
    find_near_duplicate_vectors,
)
from termloom.llm.quantisation import fit_index, learn_rotation
from termloom.llm.words import split_words, hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    reference_connected_components,
    with_clashing_columns,
    without_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows, settings, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def clusters_from_links(ids, links):
    """Return ``(id, n_links, class_id)`` for each row, given links as pairs of row indices."""
    degrees = Counter(row for pair in links for row in pair)
    component_by_id = reference_connected_components(
        ids, [(ids[i], ids[j]) for i, j in links]
    )
    return [
        (node_id, degrees[row], component_by_id[node_id])
        for row, node_id in enumerate(ids)
    ]


def brute_force_clusters(rows):
    rows = [
        (doc_id, split_on_whitespace(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for _, words in rows
    ]

    def is_linked(left, right):
        n_common = len(left & right)
        return n_common > 0 and 5 * n_common >= 4 * (len(left) + len(right) - n_common)

    links = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if is_linked(shingles[i], shingles[j])
    ]
    return clusters_from_links([doc_id for doc_id, _ in rows], links)


def replace_random_words(rng, words, n_changes):
    replacements = dict(
        zip(rng.sample(range(len(words)), n_changes), generate_words(rng, n_changes))
    )
    return " ".join(replacements.get(i, word) for i, word in enumerate(words))


def make_near_duplicate_rows():
    """Build near-threshold variants, a similarity chain, templated pages, duplicates, threshold ties and edge cases."""
    rng = Random(0)
    original, story, template, book = (
        generate_words(rng, n) for n in (120, 400, 60, 30_000)
    )
    texts = [
        *(replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(120)),
        *(" ".join(story[start : start + 100]) for start in range(0, 300, 8)),
        *(" ".join(template + generate_words(rng, 45)) for _ in range(150)),
        *[
            " ".join(template),
            "\n".join(template),
            "too short",
            "too  short",
            "short too",
        ]
        * 2,
        *(" ".join(f"w{i}" for i in range(n_words)) for n_words in (83, 84, 104)),
        *(replace_random_words(rng, book, 100) for _ in range(2)),
        " ".join(book[:20_000] + generate_words(rng, 10_000)),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts += [f"{text} more" for text in texts[160:170]]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=-5),
        (None, texts[0]),
        *[(900, " ".join(original))] * 2,
    ]


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(1, keepdims=True) * vectors
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(orthogonal)


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_components(vectors):
    links = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    ).tolist()
    return [
        (*row, row[0] == row[2])
        for row in clusters_from_links(range(len(vectors)), links)
    ]


@pytest.fixture
def tiles_per_member(monkeypatch):
    """Record the mean number of tiles per bucket or neighbourhood member for each ``_map_tiles`` call."""
    means, map_tiles = [], bucket_links._map_tiles

    def map_tiles_spy(tiled_df, function, schema):
        means.append(
            tiled_df.groupBy("group", "item").count().agg(F.avg("count")).first()[0]
            or 0
        )
        return map_tiles(tiled_df, function, schema)

    monkeypatch.setattr(bucket_links, "_map_tiles", map_tiles_spy)
    return means


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    links = [
        *((i, i + 1) for i in range(40)),
        *((999, i) for i in range(100, 200)),
        *((rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)),
    ]
    links = [link for link in links if link[0] != link[1]]
    components_df = connected_components(
        table(spark, [*links, *links[:5], (500, 500), (501, None)], "a long, b long")
    )
    assert_rows_equal(
        components_df,
        reference_connected_components(
            {node for link in links for node in link}, links
        ).items(),
    )


def test_word_hashes_match_only_for_equal_words():
    words = [
        "a",
        "a\0",
        "ab",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 99,
        "x" * 100,
        "x" * 50 + "y" + "x" * 49,
    ]
    hashes = hash_words(split_words(pa.array([*words, "\t".join(words)]))).tolist()
    assert hashes[: len(words)] == hashes[len(words) :] and len(set(hashes)) == len(
        words
    )


@pytest.mark.parametrize(
    "leaf_size", [1024, 24], ids=["whole buckets", "deep splits and tiles"]
)
def test_links_and_clusters_match_brute_force(spark, monkeypatch, leaf_size):
    depths, split = [], chosen_path._split_recursively

    def split_spy(sets, run_numbers, join):
        levels = split(sets, run_numbers, join)
        depths.extend([len(levels)] * len(run_numbers))
        return levels

    monkeypatch.setattr(chosen_path, "_split_recursively", split_spy)
    rows = make_near_duplicate_rows()
    join = ChosenPathJoin(leaf_size=leaf_size)
    documents_df = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert_rows_equal(
            cluster_near_duplicates(documents_df, join), brute_force_clusters(rows)
        )
    assert (max(depths) > 1) == (leaf_size == 24)
    assert math.prod(map(join.miss_probability, depths)) <= 1 - join.recall


def assert_zone_invariants(zones, adjacency):
    assert set(zones) == {CORE, RIM, OUTSIDE}
    assert adjacency[np.ix_(zones == CORE, zones == CORE)].all()
    assert not adjacency[np.ix_(zones == CORE, zones == OUTSIDE)].any()


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_core_texts_link_to_each_other_but_not_to_outside_zone(threshold):
    def make_text(n_dropped_first, n_dropped_last, n_added):
        return " ".join(
            map(
                str,
                [
                    *range(n_dropped_first, 100 - n_dropped_last),
                    *range(100, 100 + n_added),
                ],
            )
        )

    steps = [*range(14), *range(14, 100, 4)]
    texts = pa.array(
        [
            make_text(*trim, 3 * e // 2)
            for m in steps
            for trim in ((m, 0), (0, m))
            for e in steps
        ]
    )
    sample_texts = pa.array(
        [make_text(3, 0, 0), make_text(0, 3, 0), make_text(0, 0, 3)]
    )
    zones = chosen_path._assign_zones_by_consensus(sample_texts, texts, 1, threshold)
    assert_zone_invariants(
        zones,
        chosen_path._meets_jaccard_threshold(
            texts, slice(None), slice(None), 1, threshold
        ),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.9, 0.99])
def test_core_vectors_link_to_each_other_but_not_to_outside_zone(threshold):
    angles = np.linspace(0, 2 * np.pi, 2000)
    circle = np.column_stack([np.cos(angles), np.sin(angles)])
    zones = embedding_dedup._assign_zones_by_angle(
        pa.array(circle[:3].tolist()), pa.array(circle.tolist()), threshold
    )
    assert_zone_invariants(zones, circle @ circle.T >= threshold)


def test_dense_text_cluster_avoids_pairwise_comparison(spark, tiles_per_member):
    rng = Random(3)
    original = generate_words(rng, 300)
    texts = [
        replace_random_words(rng, original, n_changes)
        for n_changes in [*[1, 2, 3] * 130, 4, 4, 4, 4, 5, 5, 6, 7]
    ]
    rows = [*enumerate([*texts, *texts[:30], texts[-3]]), (0, texts[0])]
    clusters_df = cluster_near_duplicates(
        table(spark, rows, "doc_id long, text string"), ChosenPathJoin(leaf_size=24)
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows))
    assert max(tiles_per_member) < 2


def test_dense_vector_cluster_avoids_pairwise_comparison(
    spark, as_if_large, tiles_per_member
):
    rng = np.random.default_rng(3)
    cosines = np.append(rng.uniform(0.985, 0.999, 400), np.linspace(0.92, 0.97, 12))[
        :, None
    ]
    vectors = np.vstack(
        [
            rng.normal(size=(60, 32)),
            make_vectors_at_cosine(rng, l2_normalize(np.ones((412, 32))), cosines),
        ]
    )
    vectors = np.vstack([vectors, vectors[-30:]])
    search = CosineSearch(recall=0.999, block_items=40)
    clusters_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), search
    )
    assert_rows_equal(clusters_df, brute_force_components(vectors))
    assert max(tiles_per_member) < 2


def test_finds_pairs_exactly_at_threshold(spark):
    texts = [
        " ".join(f"{pair}w{i}" for i in range(n_words))
        for pair in range(1000)
        for n_words in (44, 54)
    ]
    clusters_df = cluster_near_duplicates(make_documents(spark, texts))
    assert clusters_df.filter(
        "n_links = 1 AND class_id = doc_id - doc_id % 2"
    ).count() >= 0.998 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = " ".join(generate_words(Random(1), 80))
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (5, "other"),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    )
    assert_rows_equal(
        without_clashing_columns(deduplicated_df),
        [(1, text), (3, None), (4, None), (5, "other")],
    )


def test_quantisation_reduces_error_and_balances_bits():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(2000, 16)) * np.geomspace(4, 0.25, 16)
    initial, learned = (
        points @ learn_rotation(points, np.random.default_rng(1), n) for n in (0, 25)
    )
    assert np.linalg.norm(np.sign(learned) - learned) < np.linalg.norm(
        np.sign(initial) - initial
    )
    off_centre = l2_normalize(points + 1)
    assert np.allclose(
        fit_index(off_centre, 6, 0.9, 0.99).bits(off_centre).mean(0), 0.5, atol=0.1
    )


def test_recall_near_threshold_is_high_and_measured_correctly(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.normal(size=(1500, 64)) * np.geomspace(3, 1, 64) + 0.5)
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base[:1000], 0.9001),
            make_vectors_at_cosine(rng, base[1000:], 0.8999),
        ]
    )
    embeddings_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    clusters_df = find_near_duplicate_vectors(embeddings_df)
    n_links, n_true = (
        np.array(sorted(rows))[:, 1]
        for rows in (collect_rows(clusters_df), brute_force_components(vectors))
    )
    assert (n_links <= n_true).all() and n_links.sum() >= 0.97 * n_true.sum()
    assert (
        measure_recall(embeddings_df, clusters_df, n_queries=len(vectors))
        == n_links.sum() / n_true.sum()
    )


def test_handles_large_cluster_duplicates_and_edge_case_vectors(spark):
    rng = np.random.default_rng(2)
    cluster = make_vectors_at_cosine(
        rng, l2_normalize(np.ones((150, 32))), rng.uniform(0.98, 0.999, (150, 1))
    )
    vectors = np.vstack(
        [rng.normal(size=(100, 32)), cluster, cluster[:20], 3 * cluster[:5]]
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [1.0] * 31 + [None],
        [1.0] * 31 + [math.nan],
        [1.0] * 31 + [math.inf],
    ] * 2
    other_dimension_rows = [
        (600, [1e200, 1e200]),
        (601, [1e-200, 1e-200]),
        (601, [1e-200, 1e-200]),
        (602, [1.0, 1.0, 0.0]),
    ]
    rows = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors, start=500),
        *other_dimension_rows,
        (None, [1.0] * 32),
    ]
    embeddings_df = with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    clusters_df = find_near_duplicate_vectors(
        embeddings_df, CosineSearch(block_items=40)
    )
    singletons = [
        (i, 0, i, True) for i in (*range(500, 500 + len(invalid_vectors)), 602)
    ]
    assert_rows_equal(
        clusters_df,
        [
            *brute_force_components(vectors),
            *singletons,
            (600, 2, 600, True),
            *[(601, 2, 600, False)] * 2,
        ],
    )
    assert measure_recall(embeddings_df, clusters_df) == 1


def test_empty_tables(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).isEmpty()
    embeddings_df = table(spark, [], VECTOR_SCHEMA)
    clusters_df = find_near_duplicate_vectors(embeddings_df)
    assert clusters_df.isEmpty() and measure_recall(embeddings_df, clusters_df) == 1


def test_all_null_or_blank_input_yields_singleton_clusters(spark):
    assert_rows_equal(
        cluster_near_duplicates(make_documents(spark, [None, " "])),
        [(0, 0, 0), (1, 0, 1)],
    )
    embeddings_df = spark.range(2).select(
        F.col("id").alias("vec_id"), F.lit(None).cast("array<float>").alias("embedding")
    )
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings_df), [(0, 0, 0, True), (1, 0, 1, True)]
    )
