"""Tests for text statistics against a Python reference, and for line frequency thresholds on synthetic hosts."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from termloom.llm.line_frequency import (
    LineFrequencyThresholds,
    judge_documents,
    remove_frequent_lines,
)
from termloom.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    generate_words,
    with_clashing_columns,
    without_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id long, text string, site string"
LIMITS = LineFrequencyThresholds(max_documents=2, max_share=0.1)


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_body_text(seed):
    return " ".join(generate_words(Random(seed), 20))


def make_cases():
    """Yield ``(row, cleaned_text, n_frequent_lines)``; ``cleaned_text`` is False for rows dropped as ``depleted``."""
    boilerplate = "All of these pages were last looked over on day {} of the year"
    for i in range(3):
        yield (
            i,
            f"{boilerplate.format(i).upper()} \n\n{make_body_text(i)}",
            "a",
        ), f"\n{make_body_text(i)}", 1
        yield (10 + i, f"{make_body_text(10 + i)}\nmenu", None), make_body_text(
            10 + i
        ), 1
        yield (
            20 + i,
            f"{make_body_text(20 + i)}\nrare here",
            "large",
        ), f"{make_body_text(20 + i)}\nrare here", 0
        yield (
            30,
            f"{make_body_text(30)}\nsame\nsame\nsame",
            "b",
        ), f"{make_body_text(30)}\nsame\nsame\nsame", 0
    for i in range(100, 130):
        yield (i, make_body_text(i), "large"), make_body_text(i), 0
    yield (
        3,
        f"{boilerplate.format(333)}\nshort\n{boilerplate.format(4)}",
        "a",
    ), False, 2
    yield (None, f"{make_body_text(4)}\n{boilerplate.format(5)}", "a"), make_body_text(
        4
    ), 1
    yield (31, boilerplate.format(1), "b"), boilerplate.format(1), 0
    for i, text in enumerate(EDGE_CASE_TEXTS, start=40):
        yield (i, text, "a"), text, 0


def test_text_statistics_match_python_reference(spark):
    rng = Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "a ", "b\t", "#|\n", "\n", "😀 ", "\r"], k=n))
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a " * 5,
        "a " * 6,
        "la " * 30_000,
        generate_prose(rng, 1500) * 2,
    ]
    stats = compute_text_statistics(
        with_clashing_columns(make_documents(spark, texts)), F.col("doc_id")
    )
    assert_rows_equal(
        stats, [(i, *reference_counts(text)) for i, text in enumerate(texts)]
    )


def test_line_frequency_is_evaluated_per_host(spark, as_if_large, built_ins_only):
    documents = with_clashing_columns(
        table(spark, [row for row, *_ in make_cases()], SCHEMA)
    )
    actual = judge_documents(documents, "site", LIMITS).select(
        "doc_id", "n_frequent_lines", "depleted", "kept"
    )
    assert_rows_equal(
        actual,
        [
            (
                row[0],
                n,
                cleaned_text is False,
                cleaned_text is not False and len(split_on_whitespace(row[1])) >= 10,
            )
            for row, cleaned_text, n in make_cases()
        ],
    )


def test_removes_frequent_lines_and_depleted_documents(spark, built_ins_only):
    documents = with_clashing_columns(
        table(spark, [row for row, *_ in make_cases()], SCHEMA)
    )
    actual = without_clashing_columns(remove_frequent_lines(documents, "site", LIMITS))
    assert_rows_equal(
        actual,
        [
            (doc_id, cleaned_text, site)
            for (doc_id, _, site), cleaned_text, _ in make_cases()
            if cleaned_text is not False
        ],
    )


@pytest.mark.parametrize("operator", [judge_documents, remove_frequent_lines])
def test_empty_input(spark, operator):
    assert operator(table(spark, [], SCHEMA), "site").isEmpty()
