"""Tests for repeated span detection against brute-force n-gram counts."""

from __future__ import annotations

from collections import Counter
from itertools import groupby
from random import Random

import pytest

from termloom.llm import repeated_spans
from termloom.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    with_clashing_columns,
    without_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, collect_rows, table

SCHEMA = "doc_id long, text string"


def brute_force(rows, window):
    tokenized = [split_on_whitespace(text) for _, text in rows]
    ngrams = [
        [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    for (doc_id, _), words, doc_ngrams in zip(rows, tokenized, ngrams):
        covered = {
            i + j
            for i, ngram in enumerate(doc_ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(words)), covered.__contains__)
            if is_covered
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield doc_id, spans, len(covered), [
            word for i, word in enumerate(words) if i not in covered
        ]


def assert_matches_brute_force(spark, rows, window):
    actual = collect_rows(
        find_repeated_spans(with_clashing_columns(table(spark, rows, SCHEMA)), window)
    )
    assert_rows_equal(
        [(*row[:3], split_on_whitespace(row[3])) for row in actual],
        brute_force(rows, window),
    )


def test_handles_shared_passages_periodic_texts_and_edge_cases(spark):
    rng = Random(0)
    passages = [generate_words(rng, n_words) for n_words in (34, 35, 36, 60, 200)]

    def make_text_with_shared_passages():
        excerpts = (
            passage[rng.choice([0, 0, 9]) :] for passage in rng.choices(passages, k=3)
        )
        return " ".join(
            word
            for excerpt in excerpts
            for word in generate_words(rng, rng.choice([0, 1, 50])) + excerpt
        )

    book = generate_words(rng, 40_000)
    periodic = [
        "a " * 35,
        "b " * 36,
        "c d " * 18,
        "e f " * 18 + "e",
        "g h i j k l m " * 6,
        "n " * 3000,
    ]
    texts = [
        *(make_text_with_shared_passages() for _ in range(60)),
        *periodic,
        *EDGE_CASE_TEXTS * 2,
        "\n".join(book + book[100:140]),
    ]
    duplicate_text = " ".join(generate_words(rng, 40))
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            (None, texts[0]),
            (None, "x y"),
            *[(500, duplicate_text)] * 2,
        ],
        35,
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrstuvwxyz0123456789"), (12, "ab")]
)
def test_highly_branching_graphs_match_brute_force(
    spark, as_if_large, monkeypatch, window, alphabet
):
    monkeypatch.setattr(repeated_spans, "_BUNDLE_BYTES", 200)
    rng = Random(window)
    assert_matches_brute_force(
        spark, [(i, " ".join(rng.choices(alphabet, k=i))) for i in range(60)], window
    )


def test_shared_passage_compacts_to_one_path(spark):
    rows = [(b"1", 1, "a b c d e f g h"), (b"2", 1, "x c d e f g y")]
    bundles_df = repeated_spans._bundle_passages(
        table(spark, rows, "digest binary, copies long, text string").coalesce(1)
    )
    paths_df = repeated_spans._find_nonbranching_paths(bundles_df, 3).selectExpr(
        "ends[0] - starts[0] AS n_edges", "copies"
    )
    assert_rows_equal(paths_df, [(3, 2), (2, 1), (1, 1), (1, 1), (1, 1)])


def test_removal_preserves_layout_and_other_columns(spark):
    rows = [
        (1, "Title\n\nkeep\tthis a b c\nend\n"),
        (2, " a  b\nc "),
        (3, " left  alone\n"),
        (4, None),
        (5, ""),
    ]
    cleaned_df = remove_repeated_spans(
        with_clashing_columns(table(spark, rows, SCHEMA)), 3
    )
    assert_rows_equal(
        without_clashing_columns(cleaned_df),
        [(1, "Title\n\nkeep\tthis end"), *rows[2:]],
    )


def test_empty_table(spark):
    assert find_repeated_spans(make_documents(spark, [])).isEmpty()
