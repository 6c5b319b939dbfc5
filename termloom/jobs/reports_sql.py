"""DuckDB reference queries for the reporting jobs."""

from termloom.jobs.search_sql import (
    BM25_HITS,
    COSINE_HITS,
    STANDARD_HITS,
    TITLE_BOOSTED_HITS,
)
from termloom.jobs.shared_sql import (
    BM25,
    CHANGED_SONGS,
    DOCUMENT_LENGTHS,
    SONG_HITS,
    SONG_INDEX,
    SONG_QUERIES,
    SONG_WORDS,
    SAVED_SEARCHES,
    SUGGESTIONS,
    best,
    build_index_ctes,
    standard_hits_sql,
    standard_words_sql,
    build_keywords_cte,
)

_BEFORE_AFTER_INDEX_CTES = (
    f"{SONG_INDEX}, {CHANGED_SONGS}, {build_index_ctes('changed', 'later_')}"
)

_GRADES_CTE = """
grades AS (
    SELECT query_id, doc_id, max(grade) AS grade
    FROM relevance_grades SEMI JOIN search_queries USING (query_id) SEMI JOIN song_files USING (doc_id)
    WHERE grade BETWEEN 0 AND 3 GROUP BY ALL
),
ideals AS (
    SELECT query_id, sum(grade / log2(place + 1)) AS ideal
    FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY grade DESC) AS place FROM grades)
    WHERE place <= 5 GROUP BY ALL
)"""
_NDCG = "coalesce(sum(grade / log2(position + 1)) / nullif(max(ideal), 0), 0)"

CORPUS_STATISTICS = f"""
WITH {SONG_INDEX},
scoped AS (
    SELECT 'lang' AS scope, lang, doc_id, raw, words FROM files
    UNION ALL SELECT 'all', NULL, doc_id, raw, words FROM files
    UNION ALL SELECT 'all', NULL, NULL, [], []
),
sizes AS (
    SELECT scope, lang, count(doc_id) AS n_files, count(*) FILTER (len(raw) > 0) AS n_docs,
           sum(len(words))::BIGINT AS n_words
    FROM scoped GROUP BY ALL
),
spreads AS (SELECT scope, lang, token, count(*) AS df FROM scoped JOIN counts USING (doc_id) GROUP BY ALL)
SELECT sizes.*, coalesce(sum(df), 0)::BIGINT AS n_entries, count(token) AS n_tokens,
       count(*) FILTER (df = 1) AS n_rare_tokens, n_words / nullif(n_docs, 0) AS mean_length
FROM sizes LEFT JOIN spreads ON sizes.scope = spreads.scope AND sizes.lang IS NOT DISTINCT FROM spreads.lang
GROUP BY ALL"""

UNINDEXED_DOCUMENTS = f"""
WITH {SONG_WORDS}
SELECT doc_id, doc_path,
       CASE WHEN coalesce(raw_text, '') = '' THEN 'no_text'
            WHEN len(raw) = 0 THEN 'no_words' ELSE 'only_stop_words' END AS reason,
       len(raw) > 0 AS in_corpus_size
FROM files WHERE len(words) = 0"""

STOP_WORD_CANDIDATES = f"""
WITH {SONG_INDEX},
spreads AS (
    SELECT lang, token, count(*) AS df, n_docs
    FROM counts JOIN (SELECT doc_id, lang, count(*) OVER (PARTITION BY lang) AS n_docs FROM docs) USING (doc_id)
    WHERE lang IS NOT NULL GROUP BY ALL
)
SELECT *, EXISTS (FROM stop_lists s WHERE lower(s.word) = token AND (s.lang IS NULL OR s.lang = spreads.lang)) AS listed
FROM spreads WHERE df >= 2 AND 5 * df >= n_docs"""

GENRE_TERMS = f"""
WITH {SONG_INDEX},
labelled AS (
    SELECT doc_id, genre, count(*) OVER () AS n, count(*) OVER (PARTITION BY genre) AS n_genre
    FROM docs WHERE genre IS NOT NULL
),
cells AS (
    SELECT *, sum(a) OVER (PARTITION BY token) - a AS b, n_genre - a AS c
    FROM (SELECT genre, token, n, n_genre, count(*) AS a FROM counts JOIN labelled USING (doc_id) GROUP BY ALL)
),
scored AS (
    SELECT genre, token, a AS n_docs, n * pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d)) AS chi_square
    FROM (SELECT *, n - a - b - c AS d FROM cells) WHERE a * d > b * c
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(chi_square, 4) DESC, token) AS position, token,
       n_docs, chi_square
FROM scored QUALIFY position <= 20"""

WEIGHT_STATUSES = """
WITH checked AS (
    SELECT *, CASE WHEN song_id IS NULL OR song_id NOT IN (SELECT doc_id FROM song_files) THEN 'unknown_song'
                   WHEN keyword IS NULL OR keyword = '' THEN 'no_keyword'
                   WHEN weight IS NULL OR NOT isfinite(weight) OR weight < 0 THEN 'bad_weight' END AS flaw
    FROM keyword_weights
)
SELECT song_id, title, file_path, keyword, weight,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN count(*) OVER (PARTITION BY flaw, song_id, keyword) > 1 THEN 'repeated'
            WHEN count(DISTINCT [title, file_path]) OVER (PARTITION BY flaw, song_id) > 1 THEN 'split_song'
            ELSE 'ok' END AS status
FROM checked"""

VOCABULARY_DRIFT = f"""
WITH {_BEFORE_AFTER_INDEX_CTES}
SELECT token, coalesce(b.df, 0) AS df_before, coalesce(a.df, 0) AS df_after, b.idf AS idf_before, a.idf AS idf_after
FROM vocabulary b FULL JOIN later_vocabulary a USING (token) WHERE df_before <> df_after"""

RANKING_SHIFT = f"""
WITH {_BEFORE_AFTER_INDEX_CTES}, {build_keywords_cte(SAVED_SEARCHES)},
hits AS {standard_hits_sql()}, later_hits AS {standard_hits_sql("later_weights")}
SELECT query_id AS search_id, doc_id, b.position AS position_before, a.position AS position_after,
       b.doc_rank AS rank_before, a.doc_rank AS rank_after
FROM hits b FULL JOIN later_hits a USING (query_id, doc_id)"""

KEYWORD_COMPLETIONS = f"""
WITH {SONG_INDEX}
SELECT prefix, row_number() OVER (PARTITION BY prefix ORDER BY df DESC, token) AS position, token, df
FROM (SELECT DISTINCT left(token, unnest(range(1, 7))) AS prefix, token, df FROM vocabulary)
QUALIFY position <= 5"""

SPELLING_SUGGESTIONS = f"WITH {SONG_QUERIES}, {SUGGESTIONS} SELECT * FROM suggestions"

UNMATCHED_KEYWORDS = f"""
WITH {SONG_QUERIES},
answered AS (SELECT query_id FROM keywords JOIN vocabulary USING (token)),
in_vain AS (
    SELECT token AS keyword, count(*) AS n_queries, count(*) FILTER (query_id NOT IN (FROM answered)) AS n_empty_queries
    FROM keywords ANTI JOIN vocabulary USING (token) GROUP BY token
)
SELECT keyword,
       CASE WHEN rest IS NULL THEN 'dropped' WHEN token IS NULL THEN 'unknown' ELSE 'written_differently' END AS cause,
       n_queries, n_empty_queries
FROM (SELECT *, {standard_words_sql("keyword")}[1] AS rest FROM in_vain) LEFT JOIN vocabulary ON rest = token"""

SEARCH_QUALITY = f"""
WITH {SONG_HITS}, {_GRADES_CTE}
SELECT query_id, count(position) AS n_hits, count(*) FILTER (grade >= 2) / 5 AS precision_at_5,
       coalesce(1 / min(position) FILTER (grade >= 2), 0) AS reciprocal_rank, {_NDCG} AS ndcg_at_5
FROM ideals LEFT JOIN hits USING (query_id) LEFT JOIN grades USING (query_id, doc_id) GROUP BY query_id"""

_RANKINGS = {
    "standard": STANDARD_HITS,
    "cosine": COSINE_HITS,
    "bm25": BM25_HITS,
    "title_boost": TITLE_BOOSTED_HITS,
}

RANKING_COMPARISON = f"WITH {_GRADES_CTE}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS ranking, count(*) AS n_queries, avg(precise) AS mean_precision_at_5, avg(ndcg) AS mean_ndcg_at_5
FROM (SELECT count(*) FILTER (grade >= 2) / 5 AS precise, {_NDCG} AS ndcg
      FROM ideals LEFT JOIN ({hits_sql}) USING (query_id) LEFT JOIN grades USING (query_id, doc_id) GROUP BY query_id)"""
    for name, hits_sql in _RANKINGS.items()
)

BM25_GRID_SCORES = f"""
WITH {SONG_QUERIES}, {_GRADES_CTE},
grid AS (SELECT k1, unnest([0.25, 0.75, 1.0]::DOUBLE[]) AS b FROM unnest([0.6, 1.2, 2.0]::DOUBLE[]) t(k1)),
trials AS (SELECT ideals.*, unnest((SELECT list(grid) FROM grid), recursive := true) FROM ideals),
ranks AS (
    SELECT k1, b, query_id, doc_id, sum({BM25}) AS doc_rank
    FROM trials JOIN keywords USING (query_id) JOIN weights USING (token) JOIN {DOCUMENT_LENGTHS} USING (doc_id)
    GROUP BY k1, b, query_id, doc_id
),
scores AS (
    SELECT k1, b, query_id, {_NDCG} AS ndcg
    FROM trials LEFT JOIN {best("ranks", "k1, b, query_id")} USING (k1, b, query_id)
    LEFT JOIN grades USING (query_id, doc_id)
    GROUP BY k1, b, query_id
),
means AS (
    SELECT k1, b, avg(ndcg) FILTER (query_id % 5 <> 0) AS train_ndcg, avg(ndcg) FILTER (query_id % 5 = 0) AS test_ndcg
    FROM grid LEFT JOIN scores USING (k1, b) GROUP BY k1, b
)
SELECT *, row_number() OVER (ORDER BY round(train_ndcg, 6) DESC, k1, b) = 1 AS chosen FROM means"""
