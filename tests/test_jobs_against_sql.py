"""Compare every job that has a reference SQL query with that query's result, row by row.

By default, all jobs run on the edge-case tables. A subset also runs on the sample tables, on empty tables,
with search pruning, and with all large-input plans forced. ``--thorough`` runs every job in every scenario.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from termloom.jobs import (
    indexing,
    indexing_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    search,
    search_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
    weighting,
    weighting_sql,
)
from tests.support import (
    FORCE_PRUNING_SETTINGS,
    FORCE_LARGE_INPUT_SETTINGS,
    assert_matches_sql,
    data_dir,
    settings,
)


def tf_idf_without_made_ids(spark, folder):
    return weighting.tf_idf(spark, folder).drop("doc_id")


EXPECTED_SQL_BY_JOB = {
    preparation.strip_contractions: preparation_sql.TEXTS_WITHOUT_CONTRACTIONS,
    preparation.strip_punctuation: preparation_sql.TEXTS_WITHOUT_PUNCTUATION,
    preparation.clean_text: preparation_sql.CLEANED_TEXTS,
    preparation.tokenize: preparation_sql.TOKEN_LISTS,
    preparation.drop_empty_documents: preparation_sql.NON_EMPTY_DOCUMENTS,
    preparation.remove_stop_words: preparation_sql.REVIEW_TOKENS_WITHOUT_STOP_WORDS,
    preparation.prepare_words: preparation_sql.WORD_LISTS,
    preparation.explode_tokens: preparation_sql.WORD_OCCURRENCES,
    weighting.term_frequency: weighting_sql.ARTICLE_TERM_COUNTS,
    weighting.document_frequency: weighting_sql.DOCUMENT_FREQUENCIES,
    weighting.corpus_size: weighting_sql.CORPUS_SIZE,
    weighting.inverse_document_frequency: weighting_sql.VOCABULARY,
    weighting.join_tf_idf: weighting_sql.SONG_WEIGHTS,
    weighting.attach_document_columns: weighting_sql.WEIGHTS_WITH_SONG_COLUMNS,
    weighting.tf_idf_integer_tokens: weighting_sql.VERSE_WEIGHTS,
    weighting.tf_idf_variants: weighting_sql.WEIGHT_VARIANTS,
    weighting.bigram_tf_idf: weighting_sql.BIGRAM_WEIGHTS,
    weighting.top_terms_per_document: weighting_sql.ARTICLE_TOP_TERMS,
    weighting.top_terms_per_artist: weighting_sql.ARTIST_TOP_TERMS,
    weighting.summarise_documents: weighting_sql.ARTICLE_SUMMARIES,
    indexing.order_index: indexing_sql.ORDERED_WEIGHT_TABLE,
    indexing.build_index: indexing_sql.ORDERED_WEIGHT_TABLE,
    indexing.build_index_custom_rules: indexing_sql.WEIGHTS_UNDER_CUSTOM_RULES,
    indexing.index_per_artist: indexing_sql.WEIGHTS_PER_ARTIST,
    indexing.document_vectors: indexing_sql.VECTOR_ENTRIES,
    indexing.posting_lists: indexing_sql.POSTING_BLOCKS,
    indexing.prune_index: indexing_sql.THINNED_WEIGHTS,
    indexing.apply_file_changes: indexing_sql.CHANGED_CORPUS,
    indexing.refresh_index: indexing_sql.CHANGED_CORPUS_WEIGHTS,
    indexing.weigh_new_documents: indexing_sql.INCOMING_TEXT_WEIGHTS,
    indexing.merge_corpus_indexes: indexing_sql.MERGED_CORPUS_WEIGHTS,
    search.query_keywords: search_sql.QUERY_KEYWORDS,
    search.match_keywords: search_sql.MATCHING_ENTRIES,
    search.rank_documents: search_sql.RANKED_DOCUMENTS,
    search.search_top_k: search_sql.BEST_DOCUMENTS,
    search.cache_index: search_sql.HITS_TOGETHER_AND_ALONE,
    search.search_batch: search_sql.STANDARD_HITS,
    search.search_supplied_weights: search_sql.SUPPLIED_WEIGHT_HITS,
    search.custom_column_names: search_sql.ARTICLE_HITS,
    search.search_normalised: search_sql.NORMALISED_HITS,
    search.search_all_keywords: search_sql.ALL_KEYWORD_HITS,
    search.search_required_excluded: search_sql.SIGNED_KEYWORD_HITS,
    search.search_prefix: search_sql.PREFIX_HITS,
    search.search_phrase: search_sql.PHRASE_HITS,
    search.search_proximity: search_sql.PROXIMITY_HITS,
    search.search_filtered_pages: search_sql.FILTERED_PAGES,
    search.search_cosine: search_sql.COSINE_HITS,
    search.search_bm25: search_sql.BM25_HITS,
    search.search_title_boost: search_sql.TITLE_BOOSTED_HITS,
    search.search_corrected: search_sql.CORRECTED_HITS,
    search.search_synonyms: search_sql.SYNONYM_HITS,
    search.search_with_feedback: search_sql.FEEDBACK_HITS,
    search.search_collapsed: search_sql.COLLAPSED_HITS,
    search.explain_hits: search_sql.HIT_EXPLANATIONS,
    search.hit_snippets: search_sql.HIT_SNIPPETS,
    search.search_facets: search_sql.FACET_COUNTS,
    reports.corpus_statistics: reports_sql.CORPUS_STATISTICS,
    reports.unindexed_documents: reports_sql.UNINDEXED_DOCUMENTS,
    reports.stop_word_candidates: reports_sql.STOP_WORD_CANDIDATES,
    reports.genre_term_selection: reports_sql.GENRE_TERMS,
    reports.validate_supplied_weights: reports_sql.WEIGHT_STATUSES,
    reports.vocabulary_drift: reports_sql.VOCABULARY_DRIFT,
    reports.ranking_shift: reports_sql.RANKING_SHIFT,
    reports.keyword_completions: reports_sql.KEYWORD_COMPLETIONS,
    reports.spelling_suggestions: reports_sql.SPELLING_SUGGESTIONS,
    reports.unmatched_keywords: reports_sql.UNMATCHED_KEYWORDS,
    reports.search_quality: reports_sql.SEARCH_QUALITY,
    reports.compare_rankings: reports_sql.RANKING_COMPARISON,
    reports.tune_bm25: reports_sql.BM25_GRID_SCORES,
    similarity.more_like_this: similarity_sql.SIMILAR_BY_KEY_TERMS,
    similarity.cosine_neighbours: similarity_sql.CLOSEST_SONGS,
    similarity.related_terms: similarity_sql.RELATED_TERMS,
    similarity.recommend_songs: similarity_sql.RECOMMENDED_SONGS,
    similarity.search_random_walk: similarity_sql.RANDOM_WALK_SCORES,
    streams.search_stream: search_sql.STANDARD_HITS,
    streams.stream_vocabulary: streams_sql.VOCABULARY_WITH_OCCURRENCES,
    streams.stream_index_changes: streams_sql.WEIGHTS_WITH_LAST_CHANGE,
    streams.stream_saved_search_alerts: streams_sql.SAVED_SEARCH_ALERTS,
    streams.stream_keyword_trends: streams_sql.HOURLY_KEYWORD_COUNTS,
    streams.stream_search_live_index: streams_sql.HITS_BY_DAILY_INDEX,
    tf_idf_without_made_ids: weighting_sql.REVIEW_WEIGHTS,
}

CORE_JOBS = (
    tf_idf_without_made_ids,
    indexing.build_index,
    search.search_top_k,
    search.search_batch,
)

# These jobs filter, paginate or reweight their hits in ways that pruning must account for.
COMPLEX_SEARCH_JOBS = (
    search.search_supplied_weights,
    search.search_all_keywords,
    search.search_required_excluded,
    search.search_proximity,
    search.search_filtered_pages,
    search.search_with_feedback,
    similarity.recommend_songs,
    streams.stream_search_live_index,
)

DEFAULT_JOBS_BY_SCENARIO = {
    "awkward": EXPECTED_SQL_BY_JOB,
    "sample": CORE_JOBS,
    "empty": CORE_JOBS,
    "pruned": COMPLEX_SEARCH_JOBS,
    "large": CORE_JOBS,
}


def pytest_generate_tests(metafunc):
    thorough = metafunc.config.getoption("--thorough", False)
    cases = [
        (job, scenario)
        for scenario, jobs in DEFAULT_JOBS_BY_SCENARIO.items()
        for job in (EXPECTED_SQL_BY_JOB if thorough else jobs)
    ]
    metafunc.parametrize(
        ("job", "way"),
        cases,
        ids=[f"{job.__name__}-{scenario}" for job, scenario in cases],
    )


@pytest.fixture(scope="module")
def runs(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently in separate sessions, since one small job underutilises Spark."""

    def run_job(job, way):
        folder = {"sample": data_dir("sf0.001"), "empty": empty_dir}.get(
            way, awkward_dir
        )
        session = spark.newSession()
        with settings(
            session,
            {"pruned": FORCE_PRUNING_SETTINGS, "large": FORCE_LARGE_INPUT_SETTINGS}.get(
                way, {}
            ),
        ):
            return job(session, folder).toArrow(), folder

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["way"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_job_matches_reference_sql(runs, job, way):
    result, folder = runs[job, way].result()
    assert_matches_sql(result, EXPECTED_SQL_BY_JOB[job], folder)
