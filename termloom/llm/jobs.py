"""Job entry points that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm.byte_bpe import BytePairVocabulary, encode_and_decode
from termloom.llm.chosen_path import cluster_near_duplicates
from termloom.llm.embedding_dedup import measure_recall, find_near_duplicate_vectors
from termloom.llm.line_frequency import judge_documents
from termloom.llm.mixing import schedule_mixture
from termloom.llm.pre_tokens import resolve_tokenizer_path
from termloom.llm.prefix_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix,
    total_tokens,
)
from termloom.llm.quality_ranking import QualityRanker, fit_to_labels, rank_by_quality
from termloom.llm.repeated_spans import find_repeated_spans
from termloom.llm.sharding import shard_documents
from termloom.llm.text_statistics import words
from termloom.sources.tables import read_table

MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 1024
N_SHARDS = 40
COUNTING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, which is excluded from training and used to measure accuracy."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_quality_ranker(documents: DataFrame, data_dir: str) -> QualityRanker:
    """Fit a quality ranker on the labelled documents outside the holdout set."""
    return fit_to_labels(
        documents,
        read_table(documents.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def load_encoding_vocabulary(tokenizer_dir: str | None = None) -> BytePairVocabulary:
    """Load the multilingual vocabulary used to encode training data."""
    return BytePairVocabulary.from_rank_file(
        resolve_tokenizer_path(ENCODING_VOCABULARY, tokenizer_dir)
    )


def token_digest_columns() -> list[Column]:
    """Return summary columns for ``encode_and_decode``: the token count and SHA-256 of the ids and decoded bytes."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its strength, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents")
    ranked_df = rank_by_quality(
        documents, fit_quality_ranker(documents, data_dir), min_score=MIN_QUALITY_SCORE
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return ranked_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "strength",
        "kept",
    )


def line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and per-source boilerplate rules."""
    return judge_documents(read_table(spark, data_dir, "documents"), host="source")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, its link count, and whether it is the cluster representative."""
    clusters_df = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters_df.select(
        "doc_id",
        "class_id",
        "n_links",
        (F.col("doc_id") == F.col("class_id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component, plus overall recall against a brute-force search."""
    embeddings = read_table(spark, data_dir, "embeddings")
    components_df = find_near_duplicate_vectors(embeddings)
    return components_df.withColumn(
        "measured_recall", F.lit(measure_recall(embeddings, components_df))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    Assignment is size-based rather than key-based, so ``grown_shard`` (the shard after adding one more) is null.
    """
    sharded_df = shard_documents(read_table(spark, data_dir, "documents"), N_SHARDS)
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    counter = PrefixCounter.from_tokenizer_json(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    counts = F.col("prefix_counts")
    return count_prefix_tokens(
        read_table(spark, data_dir, "documents"), counter
    ).select(
        "doc_id",
        "n_bytes",
        total_tokens(counts).alias("n_tokens"),
        (total_tokens(counts) > CONTEXT_TOKENS).alias("over_limit"),
        longest_prefix(counts, CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    encoded_df = encode_and_decode(
        read_table(spark, data_dir, "documents"),
        load_encoding_vocabulary(tokenizer_dir),
    )
    return encoded_df.select("doc_id", *token_digest_columns())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its words lie in repeated passages, and a digest of the others."""
    deduplicated_df = find_repeated_spans(
        read_table(spark, data_dir, "documents")
    ).withColumn("kept", words("kept_text"))
    return deduplicated_df.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training schedule that upsamples small sources and downsamples large ones."""
    return schedule_mixture(read_table(spark, data_dir, "documents"))
