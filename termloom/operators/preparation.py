"""Text preprocessing for a corpus. Every step is a row-wise transformation."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.columns import (
    DEFAULT_COLUMNS,
    Columns,
    forbid_columns,
    named,
    require_columns,
)
from termloom.functions.text import (
    STANDARD_RULES,
    TextRules,
    raw_words,
    remove_stop_words,
)
from termloom.plans.sizing import ensure_parallelism


def with_words(
    corpus: DataFrame,
    rules: TextRules = STANDARD_RULES,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Add ``n_raw_words``, the number of tokens in the text, and ``words``, the tokens after stop word removal."""
    require_columns(corpus, [columns.raw_text])
    forbid_columns(corpus, [columns.n_raw_words, columns.words])
    return ensure_parallelism(corpus).select("*", _word_columns(rules, columns))


def drop_empty_documents(
    prepared: DataFrame, columns: Columns = DEFAULT_COLUMNS
) -> DataFrame:
    """Drop documents with no tokens. Documents that contain only stop words are kept."""
    return prepared.filter(named(columns.n_raw_words) > 0)


def prepare_words(
    corpus: DataFrame,
    rules: TextRules = STANDARD_RULES,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Clean, lowercase and tokenize each text, remove stop words, and drop empty documents."""
    return drop_empty_documents(with_words(corpus, rules, columns), columns)


@lru_cache(maxsize=8)
def _word_columns(rules: TextRules, columns: Columns) -> Column:
    """Build both columns with one generator, so Spark cannot inline it into a later filter and evaluate it twice."""
    struct_array = F.transform(
        F.array(raw_words(named(columns.raw_text), rules)),
        lambda tokens: F.struct(
            F.size(tokens).cast("long").alias(columns.n_raw_words),
            remove_stop_words(tokens, rules, lowercased=True).alias(columns.words),
        ),
    )
    return F.inline(struct_array)
