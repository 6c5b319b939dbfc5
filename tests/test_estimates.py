"""Tests that approximate results stay within their documented error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.jobs import estimates, search_sql, similarity_sql
from termloom.operators.estimates import estimate_frequent_terms
from tests import plain
from tests.support import data_dir, collect_rows, run_sql


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, awkward_dir, empty_dir):
    return (
        data_dir("sf0.01")
        if request.param == "sample"
        else awkward_dir if request.param == "awkward" else empty_dir
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run all ``approx_*`` jobs concurrently and map each job to a future holding its rows."""
    jobs = [job for name, job in vars(estimates).items() if name.startswith("approx_")]
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: collect_rows(job(spark, folder)), job)
            for job in reversed(jobs)
        }


@pytest.fixture(scope="module")
def song_counts(folder):
    return plain.counts(plain.song_texts(folder))


def is_within_tolerance(estimate, exact, rel_tol):
    return abs(estimate - exact) <= max(1, rel_tol * exact) and (estimate == 0) == (
        exact == 0
    )


def test_document_frequencies(results, folder):
    term_counts = plain.counts(
        {row["doc_id"]: row["text"] for row in plain.read(folder, "documents")}
    )
    doc_freqs = plain.frequencies(term_counts)
    rows = results[estimates.approx_document_frequency].result()
    assert sorted(token for token, _, _ in rows) == sorted(doc_freqs)
    for token, estimate, idf in rows:
        assert is_within_tolerance(
            estimate, doc_freqs[token], 0.05
        ) and estimate <= len(term_counts)
        assert math.isclose(idf, math.log((len(term_counts) + 1) / (estimate + 1)))


def test_vocabulary_sizes(results, folder, song_counts):
    file_counts = Counter({("all", None): 0})
    vocabularies = defaultdict(set)
    for song in plain.read(folder, "song_files"):
        for group in (("all", None), ("artist", song["artist_id"])):
            file_counts[group] += 1
            vocabularies[group].update(song_counts.get(song["doc_id"], ()))
    rows = results[estimates.approx_vocabulary_size].result()
    assert len(rows) == len(file_counts)
    for scope, artist_id, n_files, estimate in rows:
        assert n_files == file_counts[scope, artist_id] and is_within_tolerance(
            estimate, len(vocabularies[scope, artist_id]), 0.05
        )


def test_frequent_terms(results, folder, song_counts):
    term_counts = Counter(
        word for counts in song_counts.values() for word in counts.elements()
    )
    total = term_counts.total()
    rows = results[estimates.approx_frequent_terms].result()
    assert {token for token, _, _ in rows} >= {
        token for token, n in term_counts.items() if n >= 0.001 * total
    }
    for token, estimate, n_words in rows:
        assert n_words == total and term_counts[token] >= 0.0005 * total >= abs(
            estimate - term_counts[token]
        )


def test_frequent_terms_with_far_fewer_counters_than_words(spark, monkeypatch):
    monkeypatch.setattr("termloom.operators.estimates._TASKS_PER_LANE", 2)
    words_expr = "array(concat('rare', id), if(id % 20 = 0, 'often', concat('odd', id % 7001))) AS words"
    ((token, estimate, total),) = collect_rows(
        estimate_frequent_terms(
            spark.range(30_000, numPartitions=6).selectExpr(words_expr), 0.02
        )
    )
    assert (token, total) == ("often", 60_000) and abs(estimate - 1500) <= 0.005 * total


def test_weight_quantiles(results, folder, song_counts):
    weights = plain.weights(song_counts)
    weights_by_lang = defaultdict(list)
    for song in plain.read(folder, "song_files"):
        weights_by_lang[song["lang"]] += weights.get(song["doc_id"], {}).values()
    rows = results[estimates.approx_weight_quantiles].result()
    assert {row[:2] for row in rows} == {
        (lang, p)
        for lang in weights_by_lang
        if weights_by_lang[lang]
        for p in (10, 50, 90, 99)
    }
    for lang, percentile, n_entries, weight in rows:
        n_below, n_at_or_below = (
            sum(value < weight + epsilon for value in weights_by_lang[lang])
            for epsilon in (-1e-9, 1e-9)
        )
        assert n_entries == len(weights_by_lang[lang]) and n_below < n_at_or_below
        assert (
            n_below / n_entries - 0.001
            <= percentile / 100
            <= n_at_or_below / n_entries + 0.001
        )


def test_hit_counts(results, folder, song_counts):
    matches = {
        query["query_id"]: set() for query in plain.read(folder, "search_queries")
    }
    for query_id, keyword in collect_rows(run_sql(search_sql.QUERY_KEYWORDS, folder)):
        matches[query_id].update(
            doc_id for doc_id, counts in song_counts.items() if keyword in counts
        )
    rows = results[estimates.approx_hit_counts].result()
    assert sorted(query_id for query_id, _ in rows) == sorted(matches)
    assert all(
        is_within_tolerance(estimate, len(matches[query_id]), 0.05)
        for query_id, estimate in rows
    )


def test_approximate_top_k_hits(results, folder, song_counts):
    weights = plain.weights(song_counts)
    keywords = defaultdict(list)
    for query_id, keyword in collect_rows(run_sql(search_sql.QUERY_KEYWORDS, folder)):
        keywords[query_id].append(keyword)
    exact_scores = {
        (hit[0], hit[1]): hit[-1]
        for hit in collect_rows(run_sql(search_sql.STANDARD_HITS, folder))
    }
    hits = results[estimates.approx_search_batch].result()
    assert sorted(hit[:2] for hit in hits) == sorted(exact_scores)
    for query_id, position, doc_id, score in hits:
        assert math.isclose(
            score,
            sum(weights[doc_id].get(keyword, 0) for keyword in keywords[query_id]),
        )
        assert score >= 0.9 * exact_scores[query_id, position]


def test_approximate_neighbours_are_near_optimal_with_exact_cosine_scores(
    results, folder
):
    cosines = {
        (a, b): cosine
        for a, b, cosine in collect_rows(run_sql(similarity_sql.CLOSE_PAIRS, folder))
    }
    exact_rows = collect_rows(run_sql(similarity_sql.CLOSEST_SONGS, folder))
    approx_rows = results[estimates.approx_cosine_neighbours].result()
    assert all(math.isclose(cosine, cosines[a, b]) for a, b, cosine in approx_rows)
    assert len({row[:2] for row in approx_rows}) == len(approx_rows)
    assert max(Counter(row[0] for row in approx_rows).values(), default=0) <= 5
    assert sum(row[-1] for row in approx_rows) >= 0.95 * sum(
        row[-1] for row in exact_rows
    )
