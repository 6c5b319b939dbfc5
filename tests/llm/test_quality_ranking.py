"""Tests for the quality ranker on held-out texts, and for the quantile threshold against sorted values."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm.quality_ranking import (
    fit_to_labels,
    fit_to_preferences,
    filter_quality_documents,
    rank_by_quality,
    compute_strength_threshold,
)
from termloom.llm.text_features import FEATURE_NAMES, extract_text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.support import collect_rows, table

# Synthetic corruptions used to generate low-quality test texts.
CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:3] * len(words)),
    lambda words: " ".join(str(len(word) * 7919 * i) for i, word in enumerate(words)),
]
LABEL_SCHEMA = "doc_id long, quality int"


def make_clean_and_corrupted_texts(seed, n_per_class):
    rng = Random(seed)
    texts = [generate_prose(rng, rng.randint(2, 30)) for _ in range(2 * n_per_class)]
    return texts[:n_per_class], [
        CORRUPTIONS[i % 4](text.split()) for i, text in enumerate(texts[n_per_class:])
    ]


@pytest.fixture(scope="module")
def training(spark):
    clean, corrupted = make_clean_and_corrupted_texts(0, 80)
    return with_clashing_columns(make_documents(spark, [*clean, *corrupted, None]))


@pytest.fixture(scope="module")
def ranker(spark, training):
    edge_case_labels = [(0, 1), (1, None), (None, 1), (2, 7), (999, 0), (160, 1)]
    return fit_to_labels(
        training,
        table(
            spark,
            [*((i, int(i < 80)) for i in range(160)), *edge_case_labels],
            LABEL_SCHEMA,
        ),
    )


def test_features_are_computed_independently_per_text():
    texts = ["ab AB ab ab!", "", "ab", " x"]
    features = extract_text_features(pa.array(texts))
    assert np.array_equal(
        features, np.vstack([extract_text_features(pa.array([text])) for text in texts])
    )
    first_row = dict(zip(FEATURE_NAMES, features[0]))
    assert (
        first_row["share_of_capital_bytes"] == 2 / 12
        and first_row["share_of_words_ending_in_exclamation"] == 1 / 4
    )
    assert first_row["share_of_repeated_1_grams"] == 1 / 4 and not features[1].any()


def test_classifies_held_out_texts(spark, ranker):
    clean, corrupted = make_clean_and_corrupted_texts(1, 100)
    ranked_rows = sorted(
        collect_rows(rank_by_quality(make_documents(spark, clean + corrupted), ranker))
    )
    assert [is_kept for *_, is_kept in ranked_rows] == [True] * 100 + [False] * 100
    assert all(
        0 <= score <= 1 and (score >= 0.3) == is_kept
        for *_, score, is_kept in ranked_rows
    )


def test_strength_uses_full_text(ranker):
    prose = generate_prose(Random(2), 1000)
    corrupted = f"{prose} {CORRUPTIONS[0](prose.split() * 10)}"
    clean_strength, corrupted_strength = ranker.strengths(
        extract_text_features(pa.array([prose, corrupted]))
    )
    assert corrupted_strength < clean_strength - 1


def test_learns_ranking_from_pairwise_preferences(spark, training):
    pairs = [*((i, 80 + i) for i in range(80)), (0, 80), (3, 3), (None, 1), (1, 999)]
    ranker = fit_to_preferences(
        training, table(spark, pairs, "better_id long, worse_id long")
    )
    clean_strengths, corrupted_strengths = (
        ranker.strengths(extract_text_features(pa.array(texts)))
        for texts in make_clean_and_corrupted_texts(3, 50)
    )
    assert clean_strengths.min() > corrupted_strengths.max()


@pytest.mark.parametrize(
    ("share", "threshold"),
    [(0, 1), (0.1, 2), (0.3, 2), (0.4, 3), (0.9, 9), (1, math.inf)],
)
def test_quantile_threshold_is_exact_and_keeps_ties_together(spark, share, threshold):
    scored_df = table(
        spark,
        [(float(s), 0.5) for s in (1, 2, 2, 2, 3, 4, 5, 6, 7, 9)],
        "strength double, score double",
    )
    assert compute_strength_threshold(scored_df, share) == threshold


def test_scores_edge_case_rows_and_preserves_columns(spark, ranker):
    clean_text = generate_prose(Random(4), 10)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
    ]
    documents_df = with_clashing_columns(table(spark, rows, "doc_id long, text string"))
    ranked_rows = collect_rows(rank_by_quality(documents_df, ranker))
    assert len(ranked_rows) == len(rows) and all(
        0 <= score <= 1 for _, _, score, _ in ranked_rows
    )
    kept_ids = [doc_id for doc_id, *_, is_kept in ranked_rows if is_kept]
    assert (
        None in kept_ids and kept_ids.count(20) == 2 and not {0, 1, 2} & set(kept_ids)
    )
    filtered_rows = without_clashing_columns(
        filter_quality_documents(documents_df, ranker)
    )
    assert sorted(filtered_rows, key=repr) == sorted(
        (row for row in rows if row[0] in kept_ids), key=repr
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 1)]], ids=["no labels", "one class"]
)
def test_keeps_non_empty_texts_when_a_label_class_is_missing(spark, labels):
    documents_df = make_documents(spark, ["some words", "OTHER!! WORDS!!", None])
    ranker = fit_to_labels(documents_df, table(spark, labels, LABEL_SCHEMA))
    assert sorted(
        collect_rows(rank_by_quality(documents_df, ranker).drop("strength"))
    ) == [
        (0, 0.5, True),
        (1, 0.5, True),
        (2, 0.0, False),
    ]
    assert rank_by_quality(documents_df.limit(0), ranker).isEmpty()
