"""Test single-query search, and compare pruned retrieval with brute-force scoring."""

from __future__ import annotations

import math
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from termloom import (
    Columns,
    Searcher,
    build_index,
    index_corpus,
    rank_documents,
    search_documents,
    search_weights,
    store_index,
)
from termloom.jobs import search as search_jobs
from termloom.jobs import streams
from termloom.operators.index import FILE_COLUMNS
from termloom.plans.scratch import materialize
from termloom.plans.sizing import SMALL_INPUT_BYTES
from termloom.search import matching, pruning, retrieval
from termloom.search.pruning import LEAD_SIZE, score_with_pruning
from termloom.search.retrieval import Postings, best_hits, top_hits_by_depth
from termloom.search.scoring import search_cosine
from tests.support import (
    assert_rows_equal,
    make_corpus,
    physical_plan,
    make_queries,
    collect_rows,
    settings,
    table,
)

TEXTS = [
    "Rain, rain! We'll wait till dawn.",
    "Dawn's light; dawn rain.",
    "The and since",
    "?!",
    "wind-mill rain",
    "wind-mill rain",
]

POSTINGS_SCHEMA = "token int, doc_id int, weight double, sure boolean"
TERMS_SCHEMA = "request int, token int, depth int, boost double"

WEIGHT_SAMPLERS = {
    "counts": lambda rng: float(int(rng.paretovariate(1.5))),
    "ties": lambda rng: 1.0,
    "near ties": lambda rng: rng.choice([1.0, 2.0]) + rng.randrange(-3, 4) * 1.3e-7,
    "fractions": lambda rng: rng.random(),
    "unruly": lambda rng: (
        rng.choice([None, math.nan, math.inf, -math.inf, -9.0, 0.0])
        if rng.random() < 0.02
        else rng.expovariate(1)
    ),
}


@pytest.fixture(scope="module")
def weights(spark):
    return materialize(build_index(make_corpus(spark, TEXTS)))


@pytest.fixture
def always_pruned(monkeypatch):
    for module in (retrieval, pruning, matching):
        monkeypatch.setattr(module, "is_affordable", lambda *_: False)


def make_random_case(spark, distribution):
    """Generate posting lists with skewed lengths and queries of one to six terms."""
    rng = Random(5)
    postings = [
        (token, doc_id, WEIGHT_SAMPLERS[distribution](rng), True)
        for token in range(40)
        for doc_id in rng.sample(range(400), 300 // (token + 1) + token % 3)
    ]
    terms = [
        (request, token, 5, rng.choice([1.0, 1.0, 0.5, 3.0]))
        for request in range(300)
        for token in rng.sample(range(42), rng.randint(1, 6))
    ]
    return table(spark, postings, POSTINGS_SCHEMA), table(spark, terms, TERMS_SCHEMA)


def compute_brute_force_ranks(postings_df, terms_df):
    return (
        terms_df.join(postings_df, "token")
        .groupBy("request", "doc_id")
        .agg(F.expr("sum(boost * weight) AS doc_rank"))
    )


def test_hits_are_ordered_by_score_then_doc_id(weights):
    rain_idf, dawn_idf = math.log(6 / 5), math.log(2)
    expected = [
        (1, 1, 2 * rain_idf + dawn_idf),
        (2, 2, rain_idf + dawn_idf),
        (3, 5, rain_idf),
        (4, 6, rain_idf),
    ]
    assert [
        hit.doc_id
        for hit in search_documents(weights, ["dawn", "rain", "dawn"], k=3).collect()
    ] == [1, 2, 5]
    assert_rows_equal(
        rank_documents(weights, {"rain", "dawn"}).select(
            "position", "doc_id", "doc_rank"
        ),
        expected,
    )


@pytest.mark.parametrize("keywords", [[], ["Rain", "wind-mill", "the"]])
def test_keywords_are_not_preprocessed(weights, keywords):
    assert search_documents(weights, keywords).isEmpty()


def test_keywords_passed_as_string_raise_type_error(weights):
    with pytest.raises(TypeError):
        search_documents(weights, "rain dawn")


def test_single_search_pushes_down_keyword_filter_and_avoids_full_sort(weights):
    plan = physical_plan(search_documents(weights, ["rain", "dawn"]))
    assert "PushedFilters: [In(token" in plan and "TakeOrderedAndProject" in plan


def test_search_apis_return_same_hits(spark, weights):
    expected = [
        (1, *hit) for hit in collect_rows(search_documents(weights, ["rain", "dawn"]))
    ]
    queries_df = make_queries(spark, ["dawn  rain dawn", None])
    assert_rows_equal(search_weights(weights, queries_df), expected)
    assert_rows_equal(
        Searcher(index_corpus(make_corpus(spark, TEXTS), FILE_COLUMNS)).search(
            queries_df, show=FILE_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("n_unknown", [0, 3000], ids=["few keywords", "many keywords"])
def test_inverted_index_returns_same_hits_with_custom_column_names(
    spark, weights, tmp_path, n_unknown
):
    columns = Columns(
        doc_id="id",
        raw_text="body",
        query_id="ticket",
        query_text="line",
        doc_rank="score",
    )
    corpus_df = make_corpus(spark, TEXTS).toDF("id", "title", "url", "body")
    searcher = Searcher(
        store_index(corpus_df, tmp_path, ["title", "url"], columns=columns, invert=True)
    )
    queries_df = make_queries(
        spark, ["rain dawn", " ".join(map(str, range(n_unknown)))]
    ).toDF("ticket", "line")
    hits_df = searcher.search(queries_df, columns=columns, show=["title", "url"])
    assert hits_df.columns == ["ticket", "position", "id", "title", "url", "score"]
    assert_rows_equal(
        hits_df.drop("ticket"),
        collect_rows(search_documents(weights, ["rain", "dawn"])),
    )


def test_streaming_search_prunes_buckets_and_does_not_recompute_counts(
    spark, awkward_dir, stored_plans
):
    with settings(spark, {SMALL_INPUT_BYTES: "0"}):
        streams.search_stream(spark, awkward_dir)
    index_scans = [
        line
        for plan in stored_plans
        for line in plan.splitlines()
        if "tf:bigint" in line
    ]
    assert len(index_scans) == 1 and "PushedFilters: [In(bucket" in index_scans[0]


def test_repeated_searches_use_cached_weights_then_unpersist(
    spark, awkward_dir, stored_plans
):
    search_jobs.cache_index(spark, awkward_dir)
    assert stored_plans[-1].count("InMemoryTableScan") == 3
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_term_with_zero_idf_still_matches(spark, always_pruned):
    index = index_corpus(make_corpus(spark, ["la"] * 40 + ["la la di"]))
    queries_df = make_queries(spark, ["la"])
    expected = [(1, i, i, 0.0) for i in range(1, 6)]
    assert_rows_equal(Searcher(index).search(queries_df), expected)
    assert_rows_equal(search_cosine(index, queries_df), expected)


@pytest.mark.parametrize("kind", WEIGHT_SAMPLERS)
def test_pruning_matches_brute_force(spark, kind):
    postings_df, terms_df = make_random_case(spark, kind)
    assert_rows_equal(
        best_hits(score_with_pruning(terms_df, postings_df, 1.0), 5),
        collect_rows(best_hits(compute_brute_force_ranks(postings_df, terms_df), 5)),
    )


@pytest.mark.parametrize("kind", ["counts", "ties"])
def test_pruning_matches_brute_force_after_post_filtering(spark, kind):
    postings_df, terms_df = make_random_case(spark, kind)
    postings_df = postings_df.withColumn("sure", F.expr("doc_id % 3 > 0"))
    scores_df = materialize(score_with_pruning(terms_df, postings_df, 1.0))
    for predicate in ("true", "doc_id % 6 > 0", "doc_id % 3 > 0"):
        assert_rows_equal(
            best_hits(scores_df.filter(predicate), 5),
            collect_rows(
                best_hits(
                    compute_brute_force_ranks(postings_df, terms_df).filter(predicate),
                    5,
                )
            ),
        )


def test_pruning_bounds_candidates_for_long_posting_list(spark):
    hot_postings = [(0, doc_id, 1.0, True) for doc_id in range(5000)]
    rare_postings = [(token, 1000 + token, 1.0, True) for token in range(1, 101)]
    terms = [
        (request, token, 5, 1.0) for request in range(1, 101) for token in (0, request)
    ]
    scores_df = score_with_pruning(
        table(spark, terms, TERMS_SCHEMA),
        table(spark, hot_postings + rare_postings, POSTINGS_SCHEMA),
        1.0,
    )
    assert scores_df.count() == 100 * (LEAD_SIZE + 1)
    assert_rows_equal(
        best_hits(scores_df, 2).filter("request = 7"),
        [(7, 1, 1007, 2.0), (7, 2, 0, 1.0)],
    )


def test_pruning_bounds_candidates_for_duplicate_documents(spark, always_pruned):
    duplicate_postings = [
        (token, doc_id, 1.0, doc_id != 700)
        for doc_id in range(1000)
        for token in (0, 1, 2)
    ]
    terms = [(0, token, 5, 1.0) for token in (0, 1, 2, 3)]
    scores_df = score_with_pruning(
        table(spark, terms, TERMS_SCHEMA),
        table(spark, [*duplicate_postings, (3, 900, 0.5, True)], POSTINGS_SCHEMA),
        1.0,
    )
    assert_rows_equal(
        scores_df,
        [(0, 900, 3.5), *((0, doc_id, 3.0) for doc_id in (0, 1, 2, 3, 4, 700))],
    )


def test_retrieval_depth_is_independent_per_request(spark, always_pruned):
    postings = Postings(
        table(
            spark, [(0, doc_id, 1.0, True) for doc_id in range(5000)], POSTINGS_SCHEMA
        )
    )
    terms_df = table(
        spark,
        [(0, 0, 1500, 1.0), *((request, 0, 2, 1.0) for request in range(1, 51))],
        TERMS_SCHEMA,
    )
    scores_df = materialize(postings.contenders(terms_df))
    assert scores_df.count() == 1500 + 50 * 2
    hits_df = top_hits_by_depth(scores_df, terms_df.select("request", "depth")).select(
        "request", "position", "doc_id"
    )
    assert_rows_equal(
        hits_df,
        [
            (request, doc_id + 1, doc_id)
            for request, _, depth, _ in collect_rows(terms_df)
            for doc_id in range(depth)
        ],
    )


def test_boolean_search_on_frequent_terms_limits_candidates_and_increases_depth_only_as_needed(
    spark, always_pruned, monkeypatch
):
    candidate_counts = []
    original_filter = matching._admitted_ranks

    def filter_spy(index, terms, candidates):
        candidate_counts.append(candidates.count())
        return original_filter(index, terms, candidates)

    monkeypatch.setattr(matching, "_admitted_ranks", filter_spy)
    index = index_corpus(
        make_corpus(
            spark, ["sun sun rain"] * 100 + ["sun", "sun wind"] * 1000 + ["fog"] * 10
        )
    )
    queries_df = make_queries(
        spark, ["sun -wind", "+sun +wind", "sun -rain", "+fog sun", "+sun -sun"]
    )
    hits_df = matching.search_required_excluded(index, queries_df, k=1).select(
        "query_id", "doc_id"
    )
    assert_rows_equal(hits_df, [(1, 1), (2, 102), (3, 101), (4, 2101)])
    assert candidate_counts[:2] == [3 * LEAD_SIZE + 10, 16 * LEAD_SIZE] and not any(
        candidate_counts[2:]
    )


def test_approximate_search_meets_quality_bound_at_every_position(spark):
    postings_df, terms_df = make_random_case(spark, "counts")
    exact_scores = defaultdict(dict)
    for request, doc_id, score in collect_rows(
        compute_brute_force_ranks(postings_df, terms_df)
    ):
        exact_scores[request][doc_id] = score
    hits = collect_rows(Postings(postings_df).best(terms_df, 5, quality=0.6))
    assert len(hits) == sum(min(5, len(scores)) for scores in exact_scores.values())
    for request, position, doc_id, score in hits:
        assert (
            score
            == exact_scores[request][doc_id]
            >= 0.6 * sorted(exact_scores[request].values())[-position] - 1e-5
        )
