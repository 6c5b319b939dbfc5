"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from termloom.jobs.shared_sql import (
    CHANGED_SONGS,
    NEW_TEXT_WEIGHTS,
    SONG_INDEX,
    SONG_QUERIES,
    SAVED_SEARCHES,
    best,
    build_index_ctes,
    build_keywords_cte,
)

_RECEIVED_DAY = "make_timestamp(epoch_us(received_at))::DATE"

VOCABULARY_WITH_OCCURRENCES = f"""
WITH {SONG_INDEX}
SELECT token, df, sum(tf)::BIGINT AS occurrences, n_docs, idf FROM vocabulary JOIN counts USING (token) GROUP BY ALL"""

WEIGHTS_WITH_LAST_CHANGE = f"""
WITH {CHANGED_SONGS}, {build_index_ctes("changed")}
SELECT doc_id, token, tf, tf_idf, last_change_id FROM weights JOIN changed USING (doc_id)"""

SAVED_SEARCH_ALERTS = f"""
WITH {SONG_INDEX}, {NEW_TEXT_WEIGHTS}, {build_keywords_cte(SAVED_SEARCHES)}
SELECT search_id, change_id, doc_id, sum(tf_idf) AS doc_rank
FROM keywords JOIN new_weights USING (token) JOIN saved_searches ON search_id = query_id
GROUP BY search_id, change_id, doc_id, min_rank HAVING min_rank IS NULL OR round(doc_rank, 6) >= min_rank"""

HOURLY_KEYWORD_COUNTS = f"""
WITH {SONG_QUERIES},
on_time AS (
    SELECT DISTINCT query_id, user_id, date_trunc('hour', make_timestamp(epoch_us(submitted_at))) AS hour_start
    FROM search_queries WHERE epoch_us(received_at) - epoch_us(submitted_at) <= 86400000000
)
SELECT hour_start, token AS keyword, count(*) AS n_queries, count(DISTINCT user_id) AS n_users,
       coalesce(max(df), 0) AS df
FROM on_time JOIN keywords USING (query_id) LEFT JOIN vocabulary USING (token) GROUP BY hour_start, token"""

# Index each version as a separate document, then build each day's corpus from the versions current on that day.
HITS_BY_DAILY_INDEX = f"""
WITH versions AS MATERIALIZED (
    SELECT row_number() OVER () AS doc_id, * FROM (
        SELECT doc_id AS file_id, 'put' AS op, raw_text, NULL AS changed_at, NULL AS change_id,
               '-infinity'::DATE AS received_day
        FROM song_files
        UNION ALL
        SELECT doc_id, op, raw_text, changed_at, change_id, {_RECEIVED_DAY}
        FROM song_changes WHERE op IN ('put', 'delete'))
), {build_index_ctes("versions")}, {build_keywords_cte("search_queries")},
asked AS (SELECT DISTINCT query_id, {_RECEIVED_DAY} AS index_day FROM search_queries),
latest AS (
    SELECT index_day, doc_id, file_id, op
    FROM (SELECT DISTINCT index_day FROM asked) JOIN versions ON received_day < index_day
    QUALIFY row_number() OVER (PARTITION BY index_day, file_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
),
corpora AS (
    SELECT *, count(*) OVER (PARTITION BY index_day) AS n FROM latest SEMI JOIN docs USING (doc_id) WHERE op = 'put'
),
daily AS (
    SELECT index_day, file_id, token, tf * ln((n + 1) / (count(*) OVER (PARTITION BY index_day, token) + 1)) AS tf_idf
    FROM corpora JOIN counts USING (doc_id)
),
ranks AS (
    SELECT query_id, index_day, file_id AS doc_id, sum(tf_idf) AS doc_rank
    FROM asked JOIN keywords USING (query_id) JOIN daily USING (index_day, token) GROUP BY ALL
)
SELECT query_id, index_day, position, doc_id, doc_rank FROM {best("ranks")}"""
