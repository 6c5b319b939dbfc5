"""Approximate jobs that trade a little accuracy for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.inputs import (
    read_articles,
    read_query_log,
    build_song_index,
    read_songs,
)
from termloom.operators import estimates, neighbours
from termloom.operators.preparation import prepare_words, with_words
from termloom.search.keywords import Searcher
from termloom.sources.snapshots import SnapshotStore
from termloom.sources.tables import output_folder


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's document frequency in the article corpus."""
    return estimates.estimate_document_frequency(
        prepare_words(read_articles(spark, data_dir))
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish per-artist vocabulary sketches and use them to estimate vocabulary size per artist and overall."""
    sketches = estimates.build_vocabulary_sketches(
        with_words(read_songs(spark, data_dir)), "artist_id"
    )
    snapshot = SnapshotStore(spark, output_folder(spark, output)).publish(
        sketches=sketches
    )
    return estimates.estimate_vocabulary_sizes(
        snapshot.table("sketches"), "artist_id", "artist"
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.1% of the tokens in the song corpus."""
    return estimates.estimate_frequent_terms(prepare_words(read_songs(spark, data_dir)))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weight quantiles per language, for choosing thresholds."""
    return estimates.estimate_weight_quantiles(
        build_song_index(spark, data_dir, "lang").weights("lang"), "lang"
    )


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of songs matching each query, for display above the search results."""
    return estimates.estimate_hit_counts(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def approx_search_batch(
    spark: SparkSession, data_dir: str, quality: float = 0.91
) -> DataFrame:
    """Run the logged queries, returning hits guaranteed to score at least ``quality`` times the optimal scores."""
    return Searcher(build_song_index(spark, data_dir)).search(
        read_query_log(spark, data_dir), quality=quality
    )


def approx_cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's approximate nearest neighbours by cosine similarity, in time linear in corpus size."""
    return neighbours.approx_cosine_neighbours(build_song_index(spark, data_dir)).drop(
        "position"
    )
