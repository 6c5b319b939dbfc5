"""Song search jobs, for a single set of keywords or the full query log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.columns import Columns
from termloom.functions.text import normalised_keywords
from termloom.functions.time import utc_date
from termloom.jobs.inputs import (
    EDITOR_COLUMNS,
    EXAMPLE_KEYWORDS,
    read_query_log,
    build_song_index,
    read_songs,
    read_saved_searches,
)
from termloom.operators.index import FILE_COLUMNS, build_index, index_corpus
from termloom.plans.scratch import materialize
from termloom.search import (
    expansion,
    matching,
    presentation,
    proximity,
    requests,
    scoring,
)
from termloom.search import keywords as standard
from termloom.search.keywords import DEFAULT_HITS, Searcher
from termloom.search.phrases import search_phrases
from termloom.sources.snapshots import SnapshotStore
from termloom.sources.tables import output_folder, read_table

ARTICLE_COLUMNS = Columns(
    doc_id="article_id",
    doc_name="article_name",
    doc_path="article_path",
    raw_text="text",
    token="term",
    tf_idf="term_weight",
    query_id="item_id",
    query_text="text",
    position="hit_no",
    doc_rank="score",
)


def query_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct keywords of each query, without normalising them."""
    return requests.query_keywords(read_query_log(spark, data_dir))


def match_keywords(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = EXAMPLE_KEYWORDS
) -> DataFrame:
    """Return the index entries that match the given keywords."""
    return standard.match_keywords(build_index(read_songs(spark, data_dir)), keywords)


def rank_documents(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = EXAMPLE_KEYWORDS
) -> DataFrame:
    """Score and rank all songs that contain at least one of the keywords."""
    return standard.rank_documents(build_index(read_songs(spark, data_dir)), keywords)


def search_top_k(
    spark: SparkSession,
    data_dir: str,
    keywords: Sequence[str] = EXAMPLE_KEYWORDS,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Return the top ``k`` songs for one set of keywords."""
    return standard.search_documents(
        build_index(read_songs(spark, data_dir)), keywords, k
    )


def cache_index(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = EXAMPLE_KEYWORDS
) -> DataFrame:
    """Cache the weights table and reuse it to search for all keywords together, then for each individually."""
    weights_df = build_index(read_songs(spark, data_dir)).persist()
    try:
        unique_queries = dict.fromkeys(
            [tuple(keywords), *((keyword,) for keyword in keywords)]
        )
        hit_dfs = (
            standard.search_documents(weights_df, query_terms).select(
                F.lit(" ".join(query_terms)).alias("keywords"), "*"
            )
            for query_terms in unique_queries
        )
        return materialize(reduce(DataFrame.unionByName, hit_dfs))
    finally:
        weights_df.unpersist()


def search_batch(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = DEFAULT_HITS
) -> DataFrame:
    """Run the full query log against a single index and publish the hits."""
    hits_df = Searcher(build_song_index(spark, data_dir, *FILE_COLUMNS)).search(
        read_query_log(spark, data_dir), k, show=FILE_COLUMNS
    )
    return (
        SnapshotStore(spark, output_folder(spark, output))
        .publish(hits=hits_df)
        .table("hits")
    )


def search_supplied_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the query log against the editor-supplied keyword weights."""
    weights_df = read_table(spark, data_dir, "keyword_weights")
    return standard.search_weights(
        weights_df,
        read_query_log(spark, data_dir),
        columns=EDITOR_COLUMNS,
        round_ranks=True,
    )


def custom_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the articles that match each benchmark passage, using the article team's column mapping."""
    file_name = F.concat(F.col("doc_id").cast("string"), F.lit(".txt"))
    corpus_df = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").alias("article_id"),
        file_name.alias("article_name"),
        F.concat("source", F.lit("/"), file_name).alias("article_path"),
        "text",
    )
    weights_df = build_index(corpus_df, columns=ARTICLE_COLUMNS)
    passages_df = read_table(spark, data_dir, "benchmark")
    return standard.search_weights(
        weights_df, passages_df, columns=ARTICLE_COLUMNS, keyed=True
    )


def search_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search with queries normalised like song text, so that case and punctuation do not prevent matches."""
    return Searcher(build_song_index(spark, data_dir)).search(
        read_query_log(spark, data_dir), parse=normalised_keywords
    )


def search_all_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run conjunctive (AND) queries, matching only songs that contain every keyword."""
    return matching.search_all_keywords(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_required_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run queries with required (``+word``) and excluded (``-word``) terms."""
    return matching.search_required_excluded(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run prefix queries, where ``word*`` matches any term starting with ``word``."""
    return matching.search_prefix(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phrase queries, matching songs in which the query terms are adjacent and in order."""
    return search_phrases(read_songs(spark, data_dir), read_query_log(spark, data_dir))


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank songs with a proximity boost for keywords that occur close together."""
    return proximity.search_proximity(
        read_songs(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_filtered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paginated hits using each query's language filter, page size and page number."""
    return matching.search_pages(
        build_song_index(spark, data_dir, "lang"),
        read_query_log(spark, data_dir),
        "lang",
    )


def search_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by cosine similarity, which removes the bias towards long documents."""
    return scoring.search_cosine(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by BM25, which applies term frequency saturation and document length normalisation."""
    return scoring.search_bm25(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_title_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank with double weight for terms in a song's title."""
    return scoring.search_title_boost(
        read_songs(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run queries after applying spelling correction to their keywords."""
    return expansion.search_corrected(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each query with terms from the synonym table, at half weight."""
    synonyms_df = read_table(spark, data_dir, "word_synonyms")
    return expansion.search_synonyms(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir), synonyms_df
    )


def search_with_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pseudo-relevance feedback: expand each query with the top terms of its initial hits and rerun it."""
    return expansion.search_with_feedback(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def search_collapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five deduplicated songs per query, each with its number of copies."""
    return presentation.search_collapsed(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def explain_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hit's matched keywords and their contributions to its score."""
    return presentation.explain_hits(
        build_song_index(spark, data_dir), read_query_log(spark, data_dir)
    )


def hit_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snippet for each hit: the line of the song that best matches the query."""
    return presentation.hit_snippets(
        build_song_index(spark, data_dir),
        read_songs(spark, data_dir),
        read_query_log(spark, data_dir),
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all matches of each saved search by language, genre and year."""
    facets = ["lang", "genre", "year"]
    index = index_corpus(
        read_songs(spark, data_dir).withColumn(
            "year", F.year(utc_date(F.col("modified_at")))
        ),
        facets,
    )
    return presentation.facet_counts(
        index, read_saved_searches(spark, data_dir), facets
    ).withColumnRenamed("query_id", "search_id")
