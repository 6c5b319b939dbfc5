"""Song similarity, related term and recommendation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.inputs import EXAMPLE_KEYWORDS, build_song_index, read_songs
from termloom.learning.random_walk import random_walk_scores
from termloom.operators import key_terms, neighbours
from termloom.operators.linking import link_names
from termloom.search import recommendations
from termloom.sources.tables import read_table


def more_like_this(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar songs by using each song's highest-weighted terms as a query."""
    return recommendations.more_like_this(build_song_index(spark, data_dir))


def cosine_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's exact nearest neighbours by cosine similarity, such as duplicates and covers."""
    return neighbours.cosine_neighbours(build_song_index(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest related search terms based on their co-occurrence as key terms of the same songs."""
    return key_terms.related_terms(build_song_index(spark, data_dir))


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend songs to each listener based on the terms in songs they rated four stars or higher."""
    ratings_df = read_table(spark, data_dir, "review_tokens").selectExpr(
        "user_id", "song_id AS doc_id", "stars >= 4 AS liked"
    )
    return recommendations.recommend(build_song_index(spark, data_dir), ratings_df)


def search_random_walk(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = EXAMPLE_KEYWORDS
) -> DataFrame:
    """Score each song's relevance to the keywords by a random walk over shared terms, even without a direct match."""
    return random_walk_scores(build_song_index(spark, data_dir), keywords)


def link_titles_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each editor-supplied title to its song file."""
    titles_df = read_table(spark, data_dir, "keyword_weights").selectExpr(
        "title AS name"
    )
    return link_names(titles_df, read_songs(spark, data_dir)).withColumnRenamed(
        "name", "title"
    )
