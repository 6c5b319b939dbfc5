"""Tests for text tokenization and keyword parsing. The edge-case texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from termloom import TextRules, prepare_words
from termloom.functions.arrays import bigrams, term_counts
from termloom.functions.stop_words import STOP_WORDS
from termloom.functions.text import (
    raw_words,
    remove_stop_words,
    standard_words,
    strip_contractions,
    typed_keywords,
)
from tests import plain
from tests.support import assert_rows_equal, make_corpus, physical_plan

EXPECTED_TOKENS_BY_TEXT = {
    "We'll sail, they're late": ["sail", "late"],
    "Maria's boat can't sink": ["boat", "sink"],
    "I'M here; I'd go": ["id", "go"],
    "O'Reilly O'Sullivan o'clock": ["illy", "ullivan", "oclock"],
    "don’t stop": ["don’t", "stop"],
    "café's": ["cafés"],
    "shouldn't've": ["shouldn"],
    "well-known a.b@c.org $5_000": ["wellknown", "abcorg", "5000"],
    "«ÉTÉ» ¿qué? Straße": ["«été»", "¿qué", "straße"],
    "a\u00a0b c\u000bd": ["a\u00a0b", "c", "d"],
    "rock rock the rock": ["rock", "rock", "rock"],
    "till SINCE the": [],
    "?! ...": [],
    "": [],
    None: [],
}


def apply(spark, function, values, value_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in values], f"value {value_type}"
    )
    return [result for (result,) in input_df.select(function(F.col("value"))).collect()]


def test_standard_words(spark):
    assert apply(spark, standard_words, EXPECTED_TOKENS_BY_TEXT) == list(
        EXPECTED_TOKENS_BY_TEXT.values()
    )


def test_text_cleaning_matches_per_pattern_reference(spark):
    rng = Random(1)
    fragments = [
        "'",
        "'",
        "'",
        "ll",
        "RE",
        "ve",
        "s",
        "T",
        "i",
        "m",
        "a",
        "_",
        "9",
        "é",
        "-",
        " ",
        " ",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(5000)]
    assert apply(spark, strip_contractions, texts) == [
        plain.without_contractions(text) for text in texts
    ]
    assert apply(spark, raw_words, texts) == [plain.raw_words(text) for text in texts]


def test_standard_words_handles_million_character_tokens(spark):
    word = "a" * 1_000_000
    assert apply(spark, standard_words, [f"{word}'d {word}'s end"]) == [
        [f"{word}d", "end"]
    ]


def test_custom_contraction_patterns_can_omit_apostrophes_and_span_spaces(spark):
    rules = TextRules(contractions=["gonna", r"\w+ y'all"], stop_words=["RAIN"])
    assert apply(
        spark,
        lambda text: standard_words(text, rules),
        ["Gonna rain", "Hey y'all, it's the sun"],
    ) == [
        [],
        ["its", "the", "sun"],
    ]


def test_text_rules_rejects_bare_string_for_stop_words():
    with pytest.raises(TypeError, match="stop_words"):
        TextRules(stop_words="the")


def test_stop_words_extend_spark_ml_defaults(spark):
    assert list(STOP_WORDS) == [
        *StopWordsRemover.loadDefaultStopWords("english"),
        "till",
        "since",
    ]


def test_stop_word_removal_is_case_insensitive_and_preserves_other_tokens(spark):
    arrays = [["The", "the!", " the", None, "", "DON'T", "Rain", "Rain"], [], None]
    assert apply(spark, remove_stop_words, arrays, "array<string>") == [
        ["the!", " the", None, "", "Rain", "Rain"],
        [],
        None,
    ]


def test_typed_keywords_preserves_case_and_punctuation(spark):
    queries = [
        "love  Love\tlove, love",
        "\x01a\x1b \x02 b\x03c",
        "a\u00a0b",
        " \r\n",
        None,
    ]
    assert apply(spark, typed_keywords, queries) == [
        ["Love", "love", "love,"],
        ["a", "b\x03c"],
        ["a\u00a0b"],
        [],
        [],
    ]


def test_term_counts_matches_python_counter(spark):
    rng = Random(2)
    arrays = [
        rng.choices([None, 0, -1, 5, 2**40], k=rng.randrange(12)) for _ in range(300)
    ]
    assert [
        dict(counts) for counts in apply(spark, term_counts, arrays, "array<bigint>")
    ] == list(map(Counter, arrays))


def test_bigrams_overlap(spark):
    assert apply(
        spark, bigrams, [["la", "la", "la", "di"], ["la"], []], "array<string>"
    ) == [
        ["la la", "la la", "la di"],
        [],
        [],
    ]


def test_prepare_words_drops_only_documents_without_raw_tokens(spark):
    prepared_df = prepare_words(
        make_corpus(spark, ["The rain", "The and since", "?! ...", "can't", "", None])
    )
    assert_rows_equal(
        prepared_df.select("doc_id", "n_raw_words", "words"),
        [(1, 2, ["rain"]), (2, 3, [])],
    )


def test_filter_does_not_duplicate_text_cleaning_in_plan(spark):
    plan = physical_plan(
        prepare_words(make_corpus(spark, ["rain"])).filter(F.size("words") > 0)
    )
    assert plan.count("Punct") == 1
    assert "Python" not in plan
