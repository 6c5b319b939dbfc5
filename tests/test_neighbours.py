"""Test nearest neighbours and name linking against a brute-force all-pairs comparison."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from termloom import index_corpus
from termloom.jobs import similarity, similarity_sql
from termloom.operators import close_pairs, neighbours
from tests import plain
from tests.support import (
    assert_rows_equal,
    make_corpus,
    data_dir,
    collect_rows,
    run_sql,
)


def make_near_duplicate_texts():
    """Generate loose topic clusters, near-duplicates, exact duplicates, duplicates with a unique token, and edge cases."""
    rng = Random(4)
    topic_texts = plain.generate_topic_texts(90, 3)
    base_tokens = (
        "copper kettle copper moon over harbor water chalk ribbon thistle".split()
    )
    near_duplicates = [
        " ".join(
            w if rng.random() < 0.8 else rng.choice(topic_texts).split()[0]
            for w in base_tokens
        )
        for _ in range(40)
    ]
    suffixed_duplicates = [f"{topic_texts[1]} mark{i}" for i in range(8)]
    return [
        *topic_texts,
        *near_duplicates,
        *[topic_texts[0]] * 8,
        *suffixed_duplicates,
        " ".join(topic_texts),
        "alone",
        "the",
        "",
        None,
    ]


def closest(texts, k, min_cosine):
    doc_ids, _, matrix = plain.build_normalized_matrix(dict(enumerate(texts, start=1)))
    for doc_id, cosines in zip(doc_ids, (matrix @ matrix.T).tolist()):
        candidates = sorted(
            (-round(cosine, 6), neighbour_id, cosine)
            for neighbour_id, cosine in zip(doc_ids, cosines)
            if neighbour_id != doc_id
        )
        for position, (_, neighbour_id, cosine) in enumerate(candidates[:k], start=1):
            if round(cosine, 6) >= min_cosine:
                yield doc_id, position, neighbour_id, cosine


@pytest.fixture(scope="module")
def index(spark):
    return index_corpus(make_corpus(spark, make_near_duplicate_texts()))


@pytest.mark.parametrize(
    ("crowded", "k", "min_cosine"), [(False, 5, 0.4), (True, 5, 0.4), (True, 2, 0.15)]
)
def test_cosine_neighbours_match_brute_force(
    index, monkeypatch, crowded, k, min_cosine
):
    monkeypatch.setattr(neighbours, "is_affordable", lambda *_: not crowded)
    monkeypatch.setattr(close_pairs, "_MAX_COPIED_ENTRIES", 10)
    assert_rows_equal(
        neighbours.cosine_neighbours(index, k, min_cosine),
        closest(make_near_duplicate_texts(), k, min_cosine),
    )


def test_approx_neighbours_maintain_recall_on_large_near_duplicate_clusters(spark):
    rng = Random(5)
    vocabulary = [f"word{i}" for i in range(1500)]
    base_docs = [rng.sample(vocabulary, 20) for _ in range(300)]
    duplicated_docs = (
        [base_docs[0]] * 700
        + [base_docs[1]] * 300
        + base_docs[2:12] * 40
        + base_docs[12:] * 2
    )
    texts = [
        " ".join(w if rng.random() < 0.85 else rng.choice(vocabulary) for w in words)
        for words in duplicated_docs
    ]
    neighbour_rows = collect_rows(
        neighbours.approx_cosine_neighbours(index_corpus(make_corpus(spark, texts)))
    )

    matrix = plain.build_normalized_matrix(dict(enumerate(texts)))[2]
    cosines = matrix @ matrix.T - np.eye(len(texts))
    top_cosines = np.sort(cosines)[:, -5:]
    assert [row[3] for row in neighbour_rows] == pytest.approx(
        [cosines[row[0] - 1, row[2] - 1] for row in neighbour_rows]
    )
    assert (
        sum(row[3] for row in neighbour_rows)
        >= 0.9 * top_cosines[top_cosines >= 0.4].sum()
    )


def test_approx_neighbours_meet_high_recall_target(index):
    cosine_sum = (
        neighbours.approx_cosine_neighbours(index, k=1, recall=0.9999)
        .agg({"cosine": "sum"})
        .first()[0]
    )
    assert cosine_sum >= 0.9999 * sum(
        row[3] for row in closest(make_near_duplicate_texts(), 1, 0.4)
    )


@pytest.mark.parametrize("tables", ["sample", "awkward_dir", "empty_dir"])
def test_links_each_title_to_most_similar_file(spark, request, tables):
    folder = (
        data_dir("sf0.01") if tables == "sample" else request.getfixturevalue(tables)
    )
    candidate_scores = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(similarity_sql.FITTING_FILES, folder))
    }
    links = collect_rows(similarity.link_titles_to_files(spark, folder))
    assert_rows_equal(
        links, [(*link[:3], candidate_scores[link[:3]]) for link in links]
    )
    best_score_by_title = {
        title: candidate_scores[title, *file]
        for title, *file in sorted(candidate_scores, key=candidate_scores.get)
    }
    assert_rows_equal(
        [(link[0], link[3]) for link in links], best_score_by_title.items()
    )
