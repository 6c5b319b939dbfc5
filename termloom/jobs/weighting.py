"""Term weighting jobs, from raw term counts to full TF-IDF tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.columns import Columns
from termloom.functions.arrays import array_length, bigrams, hash_buckets
from termloom.jobs.inputs import read_articles, build_song_index, read_songs
from termloom.operators import weighting
from termloom.operators.index import TermIndex, count_terms, index_corpus
from termloom.operators.key_terms import compute_group_weights, top_terms
from termloom.operators.preparation import prepare_words
from termloom.operators.summaries import summarise
from termloom.sources.tables import read_table

_WEIGHT_COLUMNS = ("token", "tf", "df", "idf", "tf_idf")


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable ID to every input review, including duplicates."""
    reviews = weighting.assign_doc_ids(read_table(spark, data_dir, "review_tokens"))
    return reviews.select(
        "doc_id",
        "review_id",
        "song_id",
        array_length(F.col("document")).alias("n_tokens"),
    )


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in each article."""
    return weighting.term_frequency(
        prepare_words(read_articles(spark, data_dir)), F.col("words"), "doc_id"
    )


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs that contain each term."""
    doc_tokens = prepare_words(read_songs(spark, data_dir)).select(
        F.explode(F.array_distinct("words")).alias("token")
    )
    return weighting.document_frequency(doc_tokens)


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in the song corpus, including those that contain only stop words."""
    return prepare_words(read_songs(spark, data_dir)).agg(F.count("*").alias("n_docs"))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song vocabulary with the IDF of each term."""
    index = build_song_index(spark, data_dir)
    return index.vocabulary.table().select(
        "token", "df", F.lit(index.n_docs).cast("long").alias("n_docs"), "idf"
    )


def join_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each term in each song, along with the underlying frequencies."""
    return build_song_index(spark, data_dir).weights()


def attach_document_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each song's artist, language and genre to its TF-IDF weights for downstream grouping."""
    song_metadata = read_songs(spark, data_dir).select(
        "doc_id", "artist_id", "lang", "genre"
    )
    return weighting.attach_document_columns(
        join_tf_idf(spark, data_dir).select("doc_id", "token", "tf_idf"), song_metadata
    )


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for pre-tokenized reviews that have no primary key, preserving their other columns."""
    weights = weighting.tf_idf(read_table(spark, data_dir, "review_tokens"))
    return weights.select(
        "doc_id",
        *_WEIGHT_COLUMNS,
        "review_id",
        "song_id",
        "user_id",
        "stars",
        "origin.device",
        array_length(F.col("document")).alias("n_tokens"),
    )


def tf_idf_integer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for verses with integer-encoded tokens, keyed by ``verse_id``."""
    columns = Columns(doc_id="verse_id", document="word_codes")
    return weighting.tf_idf(
        read_table(spark, data_dir, "coded_verses"), columns, keyed=True
    ).select("verse_id", *_WEIGHT_COLUMNS, "lang")


def tf_idf_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length-normalized, sublinear and L2-normalized TF-IDF weights for the songs."""
    variants = weighting.with_weight_variants(
        build_song_index(spark, data_dir).weights()
    )
    return variants.select(
        "doc_id", "token", "tf_idf", "relative_weight", "damped_weight", "unit_weight"
    )


def bigram_tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for the word bigrams in each song."""
    index = TermIndex.of(
        count_terms(read_songs(spark, data_dir), features=bigrams(F.col("words")))
    )
    return index.weights().selectExpr("doc_id", "token AS bigram", "tf", "df", "tf_idf")


def hashed_tf_idf(
    spark: SparkSession, data_dir: str, n_buckets: int = 1 << 18
) -> DataFrame:
    """Compute TF-IDF for the articles using feature hashing, which avoids storing a vocabulary."""
    index = TermIndex.of(
        count_terms(
            read_articles(spark, data_dir),
            features=hash_buckets(F.col("words"), n_buckets),
        )
    )
    return index.weights().selectExpr("doc_id", "token AS bucket", "tf", "df", "tf_idf")


def top_terms_per_document(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms of each article by TF-IDF."""
    weights = index_corpus(read_articles(spark, data_dir)).weights()
    return top_terms(weights, "doc_id", k).select(
        "doc_id", "position", "token", "tf_idf"
    )


def top_terms_per_artist(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms of each artist by TF-IDF, treating an artist's songs as one document."""
    weights = compute_group_weights(
        build_song_index(spark, data_dir, "artist_id"), "artist_id"
    )
    return top_terms(weights, "artist_id", k).select(
        "artist_id", "position", "token", "tf", "df", "tf_idf"
    )


def summarise_documents(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Extract the ``k`` sentences of each article with the highest TF-IDF similarity to its full text."""
    return summarise(read_articles(spark, data_dir), k)
