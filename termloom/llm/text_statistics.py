"""Counts of words, symbols and repetition within each text, from built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import bind
from termloom.plans.sizing import ensure_parallelism

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

REPEAT_WINDOW = 5


def words(text: Column | str) -> Column:
    """The words of a text. Null text has none."""
    # Splitting on one plain character takes Java's fast path, which a character class does not.
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")


def compute_text_statistics(documents: DataFrame, *carried: Column) -> DataFrame:
    """One row for each input row, without a shuffle: the ``carried`` columns and these counts, all 0 for null text.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters of ``SYMBOL``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words inside runs of five that occur twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = ensure_parallelism(documents).select(
        F.struct(F.lit(0), *carried).alias("carried"),
        words(text).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (
            F.octet_length(text)
            - F.octet_length(F.regexp_replace(text, f"{SYMBOL_PATTERN}+", ""))
        ).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": _count_duplicates(F.col("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    return rows.select(
        *(
            F.col("carried")[name].alias(name)
            for name in rows.schema["carried"].dataType.names[1:]
        ),
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def fails_base_rules(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Over ``text_statistics``: whether the text is too short, or repeats itself too much."""
    return (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat no window. For the others, the windows themselves are sorted."""
    n_windows = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    windows = F.transform(
        starts,
        lambda at: F.struct(
            F.concat_ws(" ", F.slice(words, at, REPEAT_WINDOW)).alias("words"),
            at.alias("at"),
        ),
    )

    def repeated_starts(in_order: Column) -> Column:
        def has_twin(window: Column, i: Column) -> Column:
            return window["words"].isin(
                F.get(in_order, i - 1)["words"], F.get(in_order, i + 1)["words"]
            )

        return F.sort_array(F.filter(in_order, has_twin)["at"])

    def n_covered(starts: Column) -> Column:
        news = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(news, F.lit(0), lambda total, new: total + new)

    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(bind(bind(F.sort_array(windows), repeated_starts), n_covered))
    )
