"""DuckDB reference queries for the indexing jobs. Incrementally updated indexes are fully rebuilt here."""

from termloom.jobs.indexing import TYPOGRAPHIC_RULES
from termloom.jobs.shared_sql import (
    CHANGED_SONGS,
    NEW_TEXT_WEIGHTS,
    SONG_INDEX,
    build_index_ctes,
    raw_words_sql,
    build_tf_idf_ctes,
)

ORDERED_WEIGHT_TABLE = f"""
WITH {SONG_INDEX}
SELECT doc_id, doc_name, doc_path, token, tf_idf,
       row_number() OVER (PARTITION BY doc_id ORDER BY round(tf_idf, 6) DESC, token) AS position
FROM weights JOIN song_files USING (doc_id)"""

WEIGHTS_UNDER_CUSTOM_RULES = f"""
WITH docs AS (SELECT doc_id, lang, {raw_words_sql("raw_text", TYPOGRAPHIC_RULES.contractions)} AS raw
FROM song_files WHERE len(raw) > 0),
kept AS (
    SELECT doc_id, list(token) AS words FROM (SELECT doc_id, lang, unnest(raw) AS token FROM docs) uses
    WHERE NOT EXISTS (FROM stop_lists s WHERE lower(s.word) = uses.token AND (s.lang IS NULL OR s.lang = uses.lang))
    GROUP BY ALL
),
filtered AS (SELECT doc_id, words FROM docs LEFT JOIN kept USING (doc_id)), {build_tf_idf_ctes("filtered")}
SELECT doc_id, token, tf, df, tf_idf FROM weights"""

WEIGHTS_PER_ARTIST = f"""
WITH {SONG_INDEX}
SELECT *, tf * ln((n_docs + 1) / (df + 1)) AS tf_idf FROM (
    SELECT artist_id, doc_id, token, tf, count(*) OVER (PARTITION BY artist_id, token) AS df, n_docs
    FROM counts JOIN (SELECT doc_id, artist_id, count(*) OVER (PARTITION BY artist_id) AS n_docs
    FROM docs) USING (doc_id))"""

VECTOR_ENTRIES = f"""
WITH {SONG_INDEX},
numbered AS (SELECT token, row_number() OVER (ORDER BY df DESC, token) - 1 AS term_id FROM vocabulary WHERE df >= 2)
SELECT doc_id, term_id, token, tf_idf FROM weights JOIN numbered USING (token)"""

POSTING_BLOCKS = f"""
WITH {SONG_INDEX}
SELECT token, block_no, count(*) AS n_docs, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id,
       max(tf_idf) AS max_tf_idf, string_agg(doc_id || ':' || tf, ',' ORDER BY doc_id) AS postings
FROM (SELECT *, (row_number() OVER (PARTITION BY token ORDER BY doc_id) - 1) // 128 AS block_no FROM weights)
GROUP BY token, block_no"""

THINNED_WEIGHTS = f"""
WITH {SONG_INDEX},
fifths AS (
    SELECT token, min(tf_idf) AS fifth
    FROM (SELECT * FROM weights QUALIFY row_number() OVER (PARTITION BY token ORDER BY tf DESC) <= 5) GROUP BY token
)
SELECT doc_id, doc_name, doc_path, token, tf_idf FROM weights JOIN fifths USING (token) JOIN song_files USING (doc_id)
WHERE tf_idf >= fifth / 2"""

CHANGED_CORPUS = f"WITH {CHANGED_SONGS} SELECT * FROM changed"

CHANGED_CORPUS_WEIGHTS = f"WITH {CHANGED_SONGS}, {build_index_ctes('changed')} SELECT doc_id, token, tf, df, tf_idf FROM weights"

INCOMING_TEXT_WEIGHTS = (
    f"WITH {SONG_INDEX}, {NEW_TEXT_WEIGHTS} SELECT * FROM new_weights"
)

MERGED_CORPUS_WEIGHTS = f"""
WITH texts AS (
    SELECT {{corpus: 'songs', id: doc_id}} AS doc_id, raw_text FROM song_files
    UNION ALL
    SELECT {{corpus: 'documents', id: doc_id}}, text FROM documents
), {build_index_ctes("texts")}
SELECT weights.doc_id.corpus AS corpus, weights.doc_id.id AS doc_id, token, tf, df, tf_idf FROM weights"""
