"""Input readers and defaults shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.columns import Columns
from termloom.operators.index import TermIndex, index_corpus
from termloom.search.evaluation import usable_grades
from termloom.sources.tables import read_table

# Default keywords for the single-query search jobs.
EXAMPLE_KEYWORDS = ("love", "forever")

# Column mapping for the table of weights assigned manually by editors.
EDITOR_COLUMNS = Columns(
    doc_id="song_id",
    doc_name="title",
    doc_path="file_path",
    token="keyword",
    tf_idf="weight",
)


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the song corpus."""
    return read_table(spark, data_dir, "song_files")


def build_song_index(
    spark: SparkSession, data_dir: str, *passthrough_columns: str
) -> TermIndex:
    """Build the song index with the standard text rules, retaining ``passthrough_columns``."""
    return index_corpus(read_songs(spark, data_dir), passthrough_columns)


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the article corpus, renaming ``text`` to ``raw_text``."""
    return read_table(spark, data_dir, "documents").withColumnRenamed(
        "text", "raw_text"
    )


def read_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw search query log, including duplicates."""
    return read_table(spark, data_dir, "search_queries")


def read_saved_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the saved searches as ``query_id, query_text``."""
    return read_table(spark, data_dir, "saved_searches").selectExpr(
        "search_id AS query_id", "query_text"
    )


def read_relevance_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest valid relevance grade per query-song pair, excluding unknown queries and songs."""
    return usable_grades(
        read_table(spark, data_dir, "relevance_grades"),
        read_query_log(spark, data_dir),
        read_songs(spark, data_dir),
    )
