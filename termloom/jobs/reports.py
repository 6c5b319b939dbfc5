"""Reporting jobs for monitoring corpus and search quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.inputs import (
    EDITOR_COLUMNS,
    read_relevance_grades,
    read_query_log,
    build_song_index,
    read_songs,
    read_saved_searches,
)
from termloom.operators import audits, stop_lists
from termloom.operators.changes import preview_index_changes
from termloom.operators.index import TermIndex
from termloom.operators.key_terms import distinctive_terms
from termloom.plans.scratch import materialize
from termloom.search import evaluation, scoring, suggestions
from termloom.search.keywords import Searcher
from termloom.search.requests import query_keywords
from termloom.sources.tables import output_folder, read_table


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size statistics for the song corpus and its index, per language and overall."""
    return audits.corpus_statistics(read_songs(spark, data_dir), "lang")


def unindexed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs missing from the index, with the reason for each."""
    return audits.find_unindexed_documents(read_songs(spark, data_dir))


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms with high document frequency in each language, and flag those already in a stop list."""
    return stop_lists.stop_word_candidates(
        build_song_index(spark, data_dir, "lang"),
        read_table(spark, data_dir, "stop_lists"),
    )


def genre_term_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most discriminative terms for each genre."""
    return distinctive_terms(build_song_index(spark, data_dir, "genre"), "genre")


def validate_supplied_weights(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate editor-supplied weights, publish valid rows for search, and quarantine invalid rows."""
    weights_df = read_table(spark, data_dir, "keyword_weights")
    return audits.publish_validated_weights(
        weights_df,
        read_songs(spark, data_dir),
        output_folder(spark, output),
        EDITOR_COLUMNS,
    )


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report terms that the change feed would add or remove, or whose document frequency it would change."""
    before_index, after_index = _build_before_after_indexes(spark, data_dir)
    return audits.vocabulary_drift(before_index.vocabulary, after_index.vocabulary)


def ranking_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how applying the change feed would affect the rankings of saved searches."""
    searches_df = read_saved_searches(spark, data_dir)
    before_hits_df, after_hits_df = (
        Searcher(index).search(searches_df)
        for index in _build_before_after_indexes(spark, data_dir)
    )
    return audits.ranking_shift(before_hits_df, after_hits_df).withColumnRenamed(
        "query_id", "search_id"
    )


def keyword_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the autocomplete table: the top terms by document frequency for each prefix."""
    return suggestions.keyword_completions(
        build_song_index(spark, data_dir).frequencies
    )


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest indexed term by edit distance for each unmatched keyword."""
    keywords_df = query_keywords(read_query_log(spark, data_dir))
    return suggestions.spelling_suggestions(
        build_song_index(spark, data_dir).frequencies, keywords_df
    )


def unmatched_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report query keywords with no matches, and whether the cause is preprocessing or a gap in the corpus."""
    return suggestions.unmatched_keywords(
        build_song_index(spark, data_dir).frequencies, read_query_log(spark, data_dir)
    )


def search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, reciprocal rank and NDCG of the standard search for each graded query."""
    grades_df = read_relevance_grades(spark, data_dir)
    hits_df = Searcher(build_song_index(spark, data_dir)).search(
        evaluation.graded_queries(read_query_log(spark, data_dir), grades_df), k=5
    )
    return evaluation.ranking_quality(hits_df, grades_df, k=5).withColumnsRenamed(
        {"precision": "precision_at_5", "ndcg": "ndcg_at_5"}
    )


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare standard, cosine, BM25 and title-boost rankings by mean precision and NDCG on the same graded queries."""
    grades_df = read_relevance_grades(spark, data_dir)
    index = build_song_index(spark, data_dir)
    queries_df = materialize(
        evaluation.graded_queries(read_query_log(spark, data_dir), grades_df)
    )
    rankings = {
        "standard": Searcher(index).search(queries_df, k=5),
        "cosine": scoring.search_cosine(index, queries_df, k=5),
        "bm25": scoring.search_bm25(index, queries_df, k=5),
        "title_boost": scoring.search_title_boost(
            read_songs(spark, data_dir), queries_df, k=5
        ),
    }
    mean_metrics_df = evaluation.compare_rankings(rankings, grades_df, k=5)
    return mean_metrics_df.withColumnsRenamed(
        {"mean_precision": "mean_precision_at_5", "mean_ndcg": "mean_ndcg_at_5"}
    )


def tune_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search BM25 parameters against the relevance grades, and evaluate them on held-out queries."""
    return evaluation.tune_bm25(
        build_song_index(spark, data_dir),
        read_query_log(spark, data_dir),
        read_relevance_grades(spark, data_dir),
    )


def _build_before_after_indexes(
    spark: SparkSession, data_dir: str
) -> tuple[TermIndex, TermIndex]:
    before_index = build_song_index(spark, data_dir)
    return before_index, preview_index_changes(
        before_index, read_table(spark, data_dir, "song_changes")
    )
