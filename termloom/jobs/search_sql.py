"""DuckDB reference queries for the search jobs. These score every match, without pruning."""

from termloom.jobs.shared_sql import (
    ARTICLE_INDEX,
    BM25,
    DOCUMENT_LENGTHS,
    SONG_HITS,
    SONG_INDEX,
    SONG_QUERIES,
    SONG_WORDS,
    SAVED_SEARCHES,
    SUGGESTIONS,
    best,
    top_terms_sql,
    standard_hits_sql,
    standard_words_sql,
    build_keywords_cte,
)

_HIT_COLUMNS = "query_id, position, doc_id, doc_rank"
_SELECT_TOP_HITS = f"SELECT {_HIT_COLUMNS} FROM {best('ranks')}"

_EXPANDED_QUERY_RANKS_CTE = """
ranks AS (
    SELECT query_id, doc_id, sum(tf_idf * boost) AS doc_rank
    FROM (SELECT *, 1.0::DOUBLE AS boost FROM keywords UNION ALL SELECT query_id, token, 0.5 FROM extras)
    JOIN weights USING (token) GROUP BY ALL
)"""

QUERY_KEYWORDS = f"WITH {build_keywords_cte('search_queries')} SELECT query_id, token AS keyword FROM keywords"

MATCHING_ENTRIES = f"""
WITH {SONG_INDEX}
SELECT doc_id, doc_name, doc_path, token, tf_idf FROM weights JOIN song_files USING (doc_id)
WHERE token IN ('love', 'forever')"""

RANKED_DOCUMENTS = f"""
SELECT *, row_number() OVER (ORDER BY round(doc_rank, 6) DESC, doc_id) AS position
FROM (SELECT doc_id, doc_name, doc_path, count(*) AS n_matched, sum(tf_idf) AS doc_rank
FROM ({MATCHING_ENTRIES}) GROUP BY ALL)"""

BEST_DOCUMENTS = f"SELECT position, doc_id, doc_name, doc_path, doc_rank FROM ({RANKED_DOCUMENTS}) WHERE position <= 5"

HITS_TOGETHER_AND_ALONE = f"""
WITH asked AS (SELECT text AS query_id, text AS query_text FROM unnest(['love forever', 'love', 'forever']) t(text)),
{SONG_INDEX}, {build_keywords_cte("asked")}
SELECT query_id AS keywords, position, doc_id, doc_name, doc_path, doc_rank
FROM {standard_hits_sql()} JOIN song_files USING (doc_id)"""

STANDARD_HITS = f"""
WITH {SONG_HITS} SELECT query_id, position, doc_id, doc_name, doc_path, doc_rank
FROM hits JOIN song_files USING (doc_id)"""

SUPPLIED_WEIGHT_HITS = f"""
WITH {build_keywords_cte("search_queries")},
ranks AS (
    SELECT query_id, song_id, title, file_path, round(sum(weight), 6) AS doc_rank
    FROM keywords JOIN keyword_weights ON token = keyword GROUP BY ALL
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY doc_rank DESC NULLS LAST,
                          song_id NULLS FIRST, title NULLS FIRST, file_path NULLS FIRST) AS position,
       song_id, title, file_path, doc_rank
FROM ranks QUALIFY position <= 5"""

ARTICLE_HITS = f"""
WITH {ARTICLE_INDEX}, {build_keywords_cte("(SELECT item_id AS query_id, text AS query_text FROM benchmark)")}
SELECT query_id AS item_id, position AS hit_no, doc_id AS article_id, doc_id || '.txt' AS article_name,
       source || '/' || doc_id || '.txt' AS article_path, doc_rank AS score
FROM {standard_hits_sql()} JOIN documents USING (doc_id)"""

NORMALISED_HITS = f"""
WITH {SONG_INDEX}, keywords AS (SELECT DISTINCT query_id, unnest({standard_words_sql("query_text")}) AS token
FROM search_queries)
SELECT {_HIT_COLUMNS} FROM {standard_hits_sql()}"""

ALL_KEYWORD_HITS = f"""
WITH {SONG_QUERIES},
ranks AS (
    SELECT query_id, doc_id, sum(tf_idf) AS doc_rank
    FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS n FROM keywords) JOIN weights USING (token)
    GROUP BY query_id, doc_id HAVING count(*) = max(n)
) {_SELECT_TOP_HITS}"""

SIGNED_KEYWORD_HITS = f"""
WITH {SONG_QUERIES},
terms AS (
    SELECT query_id, CASE WHEN sign IN ('+', '-') THEN piece[2:] ELSE piece END AS token,
           bool_or(sign = '+') AS required, bool_or(sign = '-') AS excluded
    FROM (SELECT query_id, token AS piece, CASE WHEN length(token) > 1 THEN token[1] ELSE '' END AS sign FROM keywords)
    GROUP BY ALL
),
ranks AS (
    SELECT query_id, doc_id, sum(tf_idf) AS doc_rank
    FROM (SELECT *, sum(required::INT) OVER (PARTITION BY query_id) AS n FROM terms) JOIN weights USING (token)
    GROUP BY query_id, doc_id HAVING sum(required::INT) = max(n) AND NOT bool_or(excluded)
) {_SELECT_TOP_HITS}"""

PREFIX_HITS = f"""
WITH {SONG_QUERIES},
selected AS (
    SELECT * FROM keywords
    UNION
    SELECT query_id, token FROM vocabulary
    JOIN (SELECT query_id, token[:-2] AS stem FROM keywords WHERE token LIKE '_%*') ON starts_with(token, stem)
)
SELECT {_HIT_COLUMNS} FROM {standard_hits_sql(keywords="selected")}"""

PHRASE_HITS = f"""
WITH {SONG_WORDS},
phrases AS (SELECT DISTINCT query_id, {standard_words_sql("query_text")} AS phrase FROM search_queries),
starts AS (
    SELECT query_id, doc_id, place - i AS start
    FROM (SELECT query_id, len(phrase) AS n, generate_subscripts(phrase, 1) AS i, unnest(phrase) AS token FROM phrases)
    JOIN (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS token FROM docs) USING (token)
    GROUP BY ALL HAVING count(*) = max(n)
),
ranks AS (
    SELECT *, occurrences * ln(((SELECT count(*)
    FROM docs) + 1) / (count(*) OVER (PARTITION BY query_id) + 1)) AS doc_rank
    FROM (SELECT query_id, doc_id, count(*) AS occurrences FROM starts GROUP BY ALL)
)
SELECT query_id, position, doc_id, occurrences, doc_rank FROM {best("ranks")}"""

FILTERED_PAGES = f"""
WITH {SONG_QUERIES},
asked AS (
    SELECT DISTINCT query_id, lang, coalesce(max_docs, 5)::BIGINT AS k, coalesce(page_no, 1)::BIGINT AS p
    FROM search_queries
),
ranks AS (
    SELECT query_id, k, p, doc_id, sum(tf_idf) AS doc_rank
    FROM asked JOIN keywords USING (query_id) JOIN weights USING (token) JOIN song_files USING (doc_id)
    WHERE k >= 1 AND p >= 1 AND (asked.lang IS NULL OR asked.lang = song_files.lang) GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(doc_rank, 6) DESC, doc_id) AS position,
       doc_id, doc_rank
FROM ranks QUALIFY position > (p - 1) * k AND position <= p * k"""

COSINE_HITS = f"""
WITH {SONG_QUERIES},
query_norms AS (
    SELECT query_id, sqrt(sum(idf * idf)) AS query_norm FROM keywords JOIN vocabulary USING (token) GROUP BY ALL
),
doc_norms AS (SELECT doc_id, sqrt(sum(tf_idf * tf_idf)) AS doc_norm FROM weights GROUP BY ALL),
ranks AS (
    SELECT query_id, doc_id, coalesce(dot / nullif(query_norm * doc_norm, 0), 0) AS doc_rank
    FROM (SELECT query_id, doc_id, sum(idf * tf_idf) AS dot FROM keywords JOIN weights USING (token) GROUP BY ALL)
    JOIN query_norms USING (query_id) JOIN doc_norms USING (doc_id)
) {_SELECT_TOP_HITS}"""

BM25_HITS = f"""
WITH {SONG_QUERIES},
ranks AS (
    SELECT query_id, doc_id, sum({BM25}) AS doc_rank
    FROM (SELECT *, 1.2::DOUBLE AS k1, 0.75::DOUBLE AS b FROM keywords)
    JOIN weights USING (token) JOIN {DOCUMENT_LENGTHS} USING (doc_id) GROUP BY query_id, doc_id
) {_SELECT_TOP_HITS}"""

TITLE_BOOSTED_HITS = f"""
WITH {SONG_QUERIES},
titles AS (SELECT doc_id, {standard_words_sql("split_part(raw_text, chr(10), 1)")} AS title FROM song_files),
boosted AS (
    SELECT doc_id, token, tf_idf * CASE WHEN list_contains(title, token) THEN 2 ELSE 1 END AS tf_idf
    FROM weights JOIN titles USING (doc_id)
)
SELECT {_HIT_COLUMNS} FROM {standard_hits_sql("boosted")}"""

CORRECTED_HITS = f"""
WITH {SONG_INDEX},
keywords AS (SELECT DISTINCT query_id, unnest({standard_words_sql("query_text")}) AS token FROM search_queries),
{SUGGESTIONS},
corrected AS (
    SELECT DISTINCT query_id, coalesce(suggestion, keywords.token) AS token
    FROM keywords LEFT JOIN suggestions ON keywords.token = keyword
)
SELECT {_HIT_COLUMNS} FROM {standard_hits_sql(keywords="corrected")}"""

COLLAPSED_HITS = f"""
WITH {SONG_QUERIES},
firsts AS (SELECT min(doc_id) AS doc_id, count(*) AS n_copies FROM docs GROUP BY list_sort(words)),
first_weights AS (SELECT * FROM weights SEMI JOIN firsts USING (doc_id))
SELECT query_id, position, doc_id, n_copies, doc_rank
FROM {standard_hits_sql("first_weights")} JOIN firsts USING (doc_id)"""

SYNONYM_HITS = f"""
WITH {SONG_QUERIES},
extras AS (
    SELECT query_id, other_word AS token FROM keywords JOIN word_synonyms ON token = word EXCEPT SELECT * FROM keywords
),
{_EXPANDED_QUERY_RANKS_CTE} {_SELECT_TOP_HITS}"""

FEEDBACK_HITS = f"""
WITH {SONG_HITS},
sums AS (
    SELECT query_id, token, sum(tf_idf) AS tf_idf
    FROM hits JOIN weights USING (doc_id) ANTI JOIN keywords USING (query_id, token) GROUP BY ALL
),
extras AS {top_terms_sql("sums", "query_id", 5)},
{_EXPANDED_QUERY_RANKS_CTE} {_SELECT_TOP_HITS}"""

HIT_EXPLANATIONS = f"""
WITH {SONG_HITS}
SELECT query_id, position, doc_id, token AS keyword, tf, df, idf, tf_idf
FROM hits JOIN keywords USING (query_id) JOIN weights USING (doc_id, token)"""

HIT_SNIPPETS = rf"""
WITH {SONG_HITS},
lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(raw_text, chr(10)) AS parts FROM song_files)
),
line_words AS (SELECT DISTINCT doc_id, line_no, unnest({standard_words_sql("line")}) AS token FROM lines),
chosen AS (
    SELECT * FROM (
        SELECT query_id, position, doc_id, line_no, count(*) AS n_matched
        FROM hits JOIN keywords USING (query_id) JOIN line_words USING (doc_id, token) GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY query_id, position ORDER BY n_matched DESC, line_no) = 1
)
SELECT chosen.*, regexp_replace(line, '\r$', '') AS snippet FROM chosen JOIN lines USING (doc_id, line_no)"""

FACET_COUNTS = f"""
WITH {SONG_INDEX}, {build_keywords_cte(SAVED_SEARCHES)},
ranks AS (SELECT query_id, doc_id, sum(tf_idf) AS doc_rank FROM keywords JOIN weights USING (token) GROUP BY ALL),
facets AS (
    SELECT doc_id, unnest(['lang', 'genre', 'year']) AS facet,
           unnest([lang, genre, year(make_timestamp(epoch_us(modified_at)))::VARCHAR]) AS facet_value
    FROM song_files
)
SELECT query_id AS search_id, facet, facet_value, count(*) AS n_docs, max(doc_rank) AS best_rank
FROM ranks JOIN facets USING (doc_id) GROUP BY ALL"""

PROXIMITY_HITS = f"""
WITH {SONG_QUERIES},
places AS (SELECT doc_id, unnest(words) AS token, generate_subscripts(words, 1) AS place FROM docs),
matches AS (SELECT * FROM keywords JOIN weights USING (token)),
sums AS (SELECT query_id, doc_id, count(*) AS n_matched, sum(tf_idf) AS total FROM matches GROUP BY ALL),
starts AS (SELECT query_id, doc_id, place AS start FROM keywords JOIN places USING (token)),
runs AS (
    SELECT query_id, wanted.doc_id, count(*) AS n_matched, max(place) - start + 1 AS n_words
    FROM (FROM starts JOIN matches USING (query_id, doc_id)) wanted
    ASOF JOIN places ON wanted.doc_id = places.doc_id AND wanted.token = places.token AND start <= place
    GROUP BY query_id, wanted.doc_id, start
),
ranks AS (
    SELECT query_id, doc_id, n_matched, min(n_words) AS span, total * (1 + (n_matched - 1) / span) AS doc_rank
    FROM sums JOIN runs USING (query_id, doc_id, n_matched) GROUP BY query_id, doc_id, n_matched, total
)
SELECT query_id, position, doc_id, n_matched, span, doc_rank FROM {best("ranks")}"""
