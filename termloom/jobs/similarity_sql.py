"""Brute-force DuckDB reference queries for the similarity jobs."""

from termloom.jobs.shared_sql import SONG_INDEX, best, top_terms_sql

SIMILAR_BY_KEY_TERMS = f"""
WITH {SONG_INDEX},
ranks AS (
    SELECT own.doc_id, other.doc_id AS other_doc_id, sum(other.tf_idf) AS doc_rank
    FROM {top_terms_sql("weights", "doc_id", 5)} own
    JOIN weights other ON own.token = other.token AND own.doc_id <> other.doc_id
    GROUP BY ALL
)
SELECT doc_id, position, other_doc_id, doc_rank FROM {best("ranks", "doc_id", "other_doc_id")}"""

CLOSE_PAIRS = f"""
WITH {SONG_INDEX},
unit AS (
    SELECT doc_id, token, tf_idf / sqrt(sum(tf_idf * tf_idf) OVER (PARTITION BY doc_id)) AS x
    FROM weights WHERE tf_idf > 0
)
SELECT own.doc_id, other.doc_id AS other_doc_id, sum(own.x * other.x) AS cosine
FROM unit own JOIN unit other ON own.token = other.token AND own.doc_id <> other.doc_id
GROUP BY ALL HAVING round(cosine, 6) >= 0.4"""

CLOSEST_SONGS = f"""
SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY round(cosine, 6) DESC, other_doc_id) AS position,
       other_doc_id, cosine
FROM ({CLOSE_PAIRS}) QUALIFY position <= 5"""

RELATED_TERMS = f"""
WITH {SONG_INDEX},
key_terms AS (SELECT doc_id, token, count(*) OVER (PARTITION BY token) AS n FROM {top_terms_sql("weights", "doc_id", 10)}),
pairs AS (
    SELECT a.token, b.token AS related_token, count(*) AS n_both, count(*) / (a.n + b.n - count(*)) AS overlap
    FROM key_terms a JOIN key_terms b ON a.doc_id = b.doc_id AND a.token <> b.token
    GROUP BY a.token, b.token, a.n, b.n HAVING count(*) >= 2
)
SELECT token, row_number() OVER (PARTITION BY token ORDER BY overlap DESC, related_token) AS position, related_token,
       n_both, overlap
FROM pairs QUALIFY position <= 5"""

RECOMMENDED_SONGS = f"""
WITH {SONG_INDEX},
rated AS (
    SELECT user_id, song_id AS doc_id, max(stars) AS stars FROM review_tokens WHERE user_id IS NOT NULL GROUP BY ALL
),
tastes AS (
    SELECT user_id, token, sum(tf_idf) AS tf_idf FROM rated JOIN weights USING (doc_id) WHERE stars >= 4 GROUP BY ALL
),
ranks AS (
    SELECT user_id, doc_id, sum(tf_idf) AS doc_rank
    FROM (SELECT user_id, token FROM {top_terms_sql("tastes", "user_id", 10)})
    JOIN weights USING (token) ANTI JOIN rated USING (user_id, doc_id) GROUP BY ALL
)
SELECT user_id, position, doc_id, doc_rank FROM {best("ranks", "user_id")}"""

_WALK_STEPS = ",".join(f"""
doc_mass_{step} AS (
    SELECT doc_id, sum(mass * to_doc) AS mass FROM token_mass_{step} JOIN edges USING (token) GROUP BY ALL
),
token_mass_{step + 1} AS (
    SELECT token, sum(mass) AS mass FROM (
        SELECT token, 0.85 * mass * to_token AS mass FROM doc_mass_{step} JOIN edges USING (doc_id)
        UNION ALL SELECT token, 0.15 * mass FROM token_mass_1)
    GROUP BY ALL
)""" for step in range(1, 11))

RANDOM_WALK_SCORES = f"""
WITH {SONG_INDEX},
edges AS MATERIALIZED (
    SELECT doc_id, token, tf_idf / sum(tf_idf) OVER (PARTITION BY token) AS to_doc,
           tf_idf / sum(tf_idf) OVER (PARTITION BY doc_id) AS to_token
    FROM weights WHERE tf_idf > 0
),
token_mass_1 AS (
    SELECT token, 1 / count(*) OVER () AS mass
    FROM (SELECT DISTINCT token FROM edges WHERE token IN ('love', 'forever'))
), {_WALK_STEPS}
SELECT doc_id, mass AS score FROM doc_mass_10 WHERE mass > 0"""

# All files that fuzzy-match a title. The job may return any one of the top-scoring matches.
FITTING_FILES = r"""
WITH spelled AS (
    SELECT *, regexp_replace(' ' || lower(coalesce(title, doc_name)) || ' ', '[[:punct:][:space:]]+', ' ', 'g') AS s
    FROM (SELECT DISTINCT title FROM keyword_weights WHERE title IS NOT NULL
          UNION ALL BY NAME SELECT doc_id, doc_name FROM song_files)
),
counts AS (
    SELECT *, count(*) AS tf
    FROM (SELECT title, doc_id, doc_name, substr(s, unnest(range(1, length(s) - 1)), 3) AS token FROM spelled)
    GROUP BY ALL
),
weights AS (
    SELECT *, tf * ln(((SELECT count(*) FROM song_files) + 1) / (count(doc_id) OVER (PARTITION BY token) + 1)) AS w
    FROM counts
),
units AS (SELECT *, w / sqrt(sum(w * w) OVER (PARTITION BY title, doc_id)) AS unit FROM weights WHERE w > 0)
SELECT titles.title, files.doc_id, files.doc_name, sum(titles.unit * files.unit) AS cosine
FROM units titles JOIN units files USING (token) WHERE titles.doc_id IS NULL AND files.doc_id IS NOT NULL
GROUP BY ALL HAVING round(cosine, 6) >= 0.6"""
