"""Autocomplete, unmatched keyword analysis and spelling suggestions, based on an index's ``token, df`` rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import STANDARD_RULES, TextRules, standard_words
from termloom.plans.joins import (
    join_many_to_many,
    lookup_join,
    lookup_tokens,
    prefilter_by_keys,
)
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize
from termloom.plans.sizing import ensure_parallelism
from termloom.search.requests import query_keywords

MAX_EDITS = 2

# The number of two-character deletion variants grows quadratically with word length.
_MAX_SYMMETRIC_DELETE_LENGTH = 24


def keyword_completions(
    frequencies: DataFrame, k: int = 5, max_prefix_length: int = 6
) -> DataFrame:
    """Return the top ``k`` tokens by document frequency for each prefix: ``prefix, position, token, df``."""
    lengths = F.sequence(F.lit(1), F.least(F.length("token"), F.lit(max_prefix_length)))
    exploded = frequencies.filter("token <> ''").select(
        "token", "df", F.explode(lengths).alias("length")
    )
    prefixes = exploded.select(F.left("token", "length").alias("prefix"), "token", "df")
    return top_k_per_group(prefixes, ["prefix"], [F.desc("df"), "token"], k).select(
        "prefix", "position", "token", "df"
    )


def unmatched_keywords(
    frequencies: DataFrame, queries: DataFrame, rules: TextRules = STANDARD_RULES
) -> DataFrame:
    """Return out-of-vocabulary keywords: ``keyword, cause, n_queries, n_empty_queries``.

    The cause is ``dropped`` if preprocessing removes the keyword, ``written_differently`` if it normalizes
    to an indexed token, and ``unknown`` otherwise. Empty queries are those with no results.
    """
    frequencies = materialize(frequencies)
    query_terms = lookup_tokens(
        query_keywords(queries).withColumnRenamed("keyword", "token"),
        frequencies,
        "left",
    )
    unmatched = (
        query_terms.withColumn(
            "empty", F.count("df").over(Window.partitionBy("query_id")) == 0
        )
        .filter("df IS NULL")
        .groupBy(F.col("token").alias("keyword"))
        .agg(
            F.count("*").alias("n_queries"),
            F.count_if("empty").alias("n_empty_queries"),
        )
    )
    normalized = unmatched.withColumn(
        "token", F.get(standard_words(F.col("keyword"), rules), 0)
    )
    cause = (
        F.when(F.isnull("token"), "dropped")
        .when(F.isnull("df"), "unknown")
        .otherwise("written_differently")
    )
    return lookup_join(normalized, frequencies, "token", "left").select(
        "keyword", cause.alias("cause"), "n_queries", "n_empty_queries"
    )


def spelling_suggestions(frequencies: DataFrame, keywords: DataFrame) -> DataFrame:
    """For each out-of-vocabulary ``keyword``, suggest the closest token within two edits of its lowercase form.

    Returns ``keyword, suggestion, distance, df``. Ties are broken by highest document frequency.
    The result is exact for words of any length.
    """
    tokens = ensure_parallelism(materialize(frequencies))
    lowercased = (
        keywords.select("keyword").distinct().withColumn("word", F.lower("keyword"))
    )
    unmatched = materialize(
        lowercased.join(tokens, F.col("keyword") == F.col("token"), "left_anti")
    )
    words = unmatched.select("word").distinct()
    candidates = _short_word_candidates(words, tokens).unionByName(
        _long_word_candidates(words, tokens)
    )
    matches = candidates.withColumn(
        "distance", F.levenshtein("word", "token", MAX_EDITS)
    ).filter("distance >= 0")
    best_matches = top_k_per_group(
        matches, ["word"], ["distance", F.desc("df"), "token"], 1
    )
    return lookup_join(unmatched, best_matches, "word").select(
        "keyword", F.col("token").alias("suggestion"), "distance", "df"
    )


def _short_word_candidates(words: DataFrame, tokens: DataFrame) -> DataFrame:
    """Generate candidates for short words with the symmetric delete algorithm.

    Words within two edits share a variant formed by deleting up to two characters from each.
    Tokens with the same variant and deletion positions are reachable by the same edits, so only the
    top-ranked one is kept. This bounds the number of tokens per variant by the variant's length alone.
    """
    word_variants = materialize(
        _with_deletion_variants(words, "word", _MAX_SYMMETRIC_DELETE_LENGTH)
        .select("word", "rest")
        .distinct()
    )
    token_variants = _with_deletion_variants(
        tokens, "token", _MAX_SYMMETRIC_DELETE_LENGTH + MAX_EDITS
    )
    prefiltered = prefilter_by_keys(token_variants, word_variants, "rest")
    top_tokens = top_k_per_group(
        prefiltered,
        ["rest", "first", "second", F.length("token")],
        [F.desc("df"), "token"],
        1,
    )
    return lookup_join(word_variants, top_tokens, "rest").select("word", "token", "df")


def _with_deletion_variants(df: DataFrame, col_name: str, max_length: int) -> DataFrame:
    """Add ``rest``, the hash of each variant formed by deleting at position ``first`` and then ``second``.

    Deleting past the end of the string is a no-op.
    """

    def delete_char(text: Column, position_col: str) -> Column:
        return F.overlay(text, F.lit(""), position_col, 1)

    after_first_delete = delete_char(F.col(col_name), "first")
    return (
        df.filter(F.length(col_name) <= max_length)
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.length(col_name) + 1)))
        .withColumn(
            "second", F.explode(F.sequence("first", F.length(after_first_delete) + 1))
        )
        .withColumn("rest", F.xxhash64(delete_char(after_first_delete, "second")))
    )


def _long_word_candidates(words: DataFrame, tokens: DataFrame) -> DataFrame:
    """Generate candidates for long words by joining on token segments.

    Two edits leave at least one of a token's three segments intact, shifted by at most two positions.
    """
    n_segments = MAX_EDITS + 1
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))

    def with_segment_key(df: DataFrame, col_name: str) -> DataFrame:
        start, end = (
            F.expr(f"int(token_length * {index_expr} div {n_segments})")
            for index_expr in ("part", "(part + 1)")
        )
        segment_text = F.substring(col_name, start + F.col("shift") + 1, end - start)
        segments = df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(n_segments - 1)))
        )
        return segments.filter(start + F.col("shift") >= 0).withColumn(
            "key", F.xxhash64("token_length", "part", segment_text)
        )

    long_words = (
        words.filter(F.length("word") > _MAX_SYMMETRIC_DELETE_LENGTH)
        .withColumn(
            "token_length",
            F.explode(F.transform(shifts, lambda shift: F.length("word") + shift)),
        )
        .withColumn("shift", F.explode(shifts))
    )
    long_tokens = tokens.filter(
        F.length("token") > _MAX_SYMMETRIC_DELETE_LENGTH - MAX_EDITS
    ).selectExpr("*", "length(token) AS token_length", "0 AS shift")
    word_keys = with_segment_key(long_words, "word").select("key", "word").distinct()
    return join_many_to_many(
        word_keys,
        with_segment_key(long_tokens, "token").select("key", "token", "df"),
        "key",
    ).drop("key")
