"""Text preprocessing jobs, for individual steps and the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.columns import Columns
from termloom.functions import text
from termloom.functions.arrays import array_length
from termloom.jobs.inputs import read_songs
from termloom.operators import preparation, weighting
from termloom.plans.sizing import ensure_parallelism
from termloom.sources.tables import read_table


def strip_contractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove contractions from each song's text."""
    return ensure_parallelism(read_songs(spark, data_dir)).select(
        "doc_id", text.strip_contractions(F.col("raw_text")).alias("no_contractions")
    )


def strip_punctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove ASCII punctuation from each song's text, including the apostrophes in contractions."""
    return read_songs(spark, data_dir).select(
        "doc_id", text.strip_punctuation(F.col("raw_text")).alias("no_punctuation")
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove contractions and then punctuation from each song's text, preserving case and whitespace."""
    return strip_contractions(spark, data_dir).withColumn(
        "no_punctuation", text.strip_punctuation(F.col("no_contractions"))
    )


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each song's text and split it on whitespace, without cleaning it."""
    tokens_df = ensure_parallelism(read_songs(spark, data_dir)).select(
        "doc_id", text.tokenize(F.col("raw_text")).alias("tokens")
    )
    return tokens_df.select(
        "doc_id",
        array_length(F.col("tokens")).alias("n_tokens"),
        F.array_join("tokens", " ").alias("tokens"),
    )


def drop_empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out songs that have no tokens after cleaning."""
    return preparation.prepare_words(read_songs(spark, data_dir)).select(
        "doc_id", "doc_name", "doc_path", "n_raw_words"
    )


def prepare_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's words in order, with word counts before and after stop word removal."""
    return preparation.prepare_words(read_songs(spark, data_dir)).select(
        "doc_id",
        "n_raw_words",
        array_length(F.col("words")).alias("n_words"),
        F.array_join("words", " ").alias("words"),
    )


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each song's preprocessed words into one row per occurrence, with its position."""
    occurrences_df = weighting.explode_tokens(
        preparation.prepare_words(read_songs(spark, data_dir)),
        Columns(document="words"),
    )
    return occurrences_df.select("doc_id", "doc_name", "position", "token")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each listener review and return the remaining tokens unchanged, numbered in order."""
    reviews_df = (
        read_table(spark, data_dir, "review_tokens")
        .select("review_id", "document")
        .distinct()
    )
    filtered_df = reviews_df.withColumn(
        "document", text.remove_stop_words(F.col("document"))
    )
    return weighting.explode_tokens(filtered_df).select(
        "review_id", "position", "token"
    )
