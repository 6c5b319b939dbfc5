"""From raw documents to token ids: filter by quality, drop near copies, cut repeated passages, mix and encode.

Each stage takes a session, the documents that the stage before it kept, and the folder of input
tables. All but the last return the columns of ``documents``, and leave any further ones as they are,
whatever their names. Every stage reads whole texts, and gives no rows for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.byte_bpe import encode_and_decode
from termloom.llm.chosen_path import drop_near_duplicates
from termloom.llm.jobs import (
    MIN_QUALITY_SCORE,
    load_encoding_vocabulary,
    fit_quality_ranker,
    token_digest_columns,
)
from termloom.llm.mixing import mix_documents
from termloom.llm.quality_ranking import filter_quality_documents
from termloom.llm.repeated_spans import remove_repeated_spans
from termloom.plans.scratch import scratch_path, scratch_scope, write_table
from termloom.sources.tables import read_table


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranker trained on the ``labels`` table.

    Null, empty and blank texts are dropped. Identical texts score the same, so duplicates are kept or dropped together.
    """
    return filter_quality_documents(
        docs, fit_quality_ranker(docs, sf_dir), min_score=MIN_QUALITY_SCORE
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Duplicate rows collapse to one. Rows with a null id are dropped, and texts with no words never match other texts.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that still occur more than once, and drop documents that become empty as a result.

    Texts with no repeated span, including null and empty ones, are unchanged. Duplicate rows count as repeats.
    """
    return remove_repeated_spans(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by temperature-scaled weights. A document sampled twice appears twice with its original id.

    Null sources form one group, null or empty text counts as one token, and duplicate rows are sampled together.
    """
    return mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and the decoded text.

    Returns one row per input row, including duplicates. Null and empty texts have no tokens.
    """
    return encode_and_decode(docs, load_encoding_vocabulary()).select(
        "doc_id", *token_digest_columns(), "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output and releasing its scratch tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), path)
    return docs
