"""Stop word lists supplied as a table of ``lang, word`` rows. A null ``lang`` applies to all languages."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.columns import require_columns
from termloom.functions.text import TextRules
from termloom.operators.index import TermIndex, index_corpus
from termloom.operators.subcorpora import subcorpus_frequencies
from termloom.operators.weighting import document_frequency, join_tf_idf
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize


def flag_stop_words(tokens: DataFrame, stop_lists: DataFrame) -> DataFrame:
    """Add a ``listed`` flag to ``lang, token`` rows, marking that language's stop words. Stop list case is ignored."""
    require_columns(stop_lists, ["lang", "word"])
    stop_word_langs = stop_lists.groupBy(F.lower("word").alias("token")).agg(
        F.bool_or(F.isnull("lang")).alias("everywhere"),
        F.collect_set("lang").alias("langs"),
    )
    is_stop_word = F.coalesce(
        F.col("everywhere") | F.array_contains("langs", F.col("lang")), F.lit(False)
    )
    return lookup_join(tokens, stop_word_langs, "token", "left").select(
        *tokens.columns, is_stop_word.alias("listed")
    )


def tf_idf_with_stop_lists(
    corpus: DataFrame, stop_lists: DataFrame, rules: TextRules
) -> DataFrame:
    """Return ``doc_id, token, tf, df, idf, tf_idf``, using per-``lang`` stop lists instead of the one in ``rules``."""
    unfiltered = index_corpus(corpus, ["lang"], replace(rules, stop_words=()))
    counts = materialize(
        flag_stop_words(unfiltered.counts("lang"), stop_lists)
        .filter("NOT listed")
        .select("doc_id", "token", "tf")
    )
    return join_tf_idf(counts, document_frequency(counts), unfiltered.n_docs)


def stop_word_candidates(
    index: TermIndex, stop_lists: DataFrame, one_in: int = 5
) -> DataFrame:
    """Return tokens with a per-language ``df`` of at least ``max(2, n_docs / one_in)``: ``lang, token, df, n_docs, listed``."""
    frequencies = subcorpus_frequencies(index, "lang").filter(
        "lang IS NOT NULL AND df >= 2"
    )
    return flag_stop_words(
        frequencies.filter(F.col("df") * one_in >= F.col("n_docs")), stop_lists
    )
