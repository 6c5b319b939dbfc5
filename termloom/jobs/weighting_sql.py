"""DuckDB reference queries for the weighting jobs."""

from termloom.jobs.shared_sql import (
    ARTICLE_INDEX,
    SONG_INDEX,
    SONG_WORDS,
    best,
    top_terms_sql,
    standard_words_sql,
    build_tf_idf_ctes,
)

ARTICLE_TERM_COUNTS = f"WITH {ARTICLE_INDEX} SELECT doc_id, token, tf FROM counts"

DOCUMENT_FREQUENCIES = f"WITH {SONG_INDEX} SELECT token, df FROM vocabulary"

CORPUS_SIZE = f"WITH {SONG_WORDS} SELECT count(*) AS n_docs FROM docs"

VOCABULARY = f"WITH {SONG_INDEX} SELECT token, df, n_docs, idf FROM vocabulary"

SONG_WEIGHTS = f"WITH {SONG_INDEX} SELECT * FROM weights"

WEIGHTS_WITH_SONG_COLUMNS = f"""
WITH {SONG_INDEX} SELECT doc_id, token, tf_idf, artist_id, lang, genre FROM weights JOIN song_files USING (doc_id)"""

# Omits doc_id because it is a surrogate key generated by the job.
REVIEW_WEIGHTS = f"""
WITH reviews AS MATERIALIZED (SELECT row_number() OVER () AS doc_id, *, document AS words FROM review_tokens),
{build_tf_idf_ctes("reviews")}
SELECT token, tf, df, idf, tf_idf, review_id, song_id, user_id, stars, origin.device AS device,
       len(document) AS n_tokens
FROM weights JOIN reviews USING (doc_id)"""

VERSE_WEIGHTS = f"""
WITH verses AS (SELECT verse_id AS doc_id, word_codes AS words, lang FROM coded_verses), {build_tf_idf_ctes("verses")}
SELECT doc_id AS verse_id, token, tf, df, idf, tf_idf, lang FROM weights JOIN verses USING (doc_id)"""

WEIGHT_VARIANTS = f"""
WITH {SONG_INDEX},
lengths AS (SELECT doc_id, sum(tf) AS n_words, sqrt(sum(tf_idf * tf_idf)) AS norm FROM weights GROUP BY ALL)
SELECT doc_id, token, tf_idf, tf_idf / n_words AS relative_weight, (1 + ln(tf)) * idf AS damped_weight,
       CASE WHEN norm = 0 THEN 0 ELSE tf_idf / norm END AS unit_weight
FROM weights JOIN lengths USING (doc_id)"""

BIGRAM_WEIGHTS = f"""
WITH {SONG_WORDS},
paired AS (
    SELECT doc_id, list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1]) AS words FROM docs
),
{build_tf_idf_ctes("paired")}
SELECT doc_id, token AS bigram, tf, df, tf_idf FROM weights"""

ARTICLE_TOP_TERMS = f"WITH {ARTICLE_INDEX} SELECT doc_id, position, token, tf_idf FROM {top_terms_sql('weights', 'doc_id', 10)}"

ARTIST_TOP_TERMS = f"""
WITH {SONG_WORDS},
artists AS (
    SELECT artist_id AS doc_id, flatten(list(words)) AS words FROM docs WHERE artist_id IS NOT NULL GROUP BY artist_id
),
{build_tf_idf_ctes("artists")}
SELECT doc_id AS artist_id, position, token, tf, df, tf_idf FROM {top_terms_sql("weights", "doc_id", 10)}"""

ARTICLE_SUMMARIES = rf"""
WITH {ARTICLE_INDEX},
pieces AS (
    SELECT doc_id, list_filter(list_transform(
        string_split(regexp_replace(text, '([.!?])[ \t\v\f\r]', '\1' || chr(10), 'g'), chr(10)),
        lambda piece: regexp_replace(piece, '^[ \t\v\f\r]+|[ \t\v\f\r]+$', '', 'g')), lambda piece: piece <> '') AS cut
    FROM documents
),
sentences AS (
    SELECT *, {standard_words_sql("sentence")} AS words
    FROM (SELECT doc_id, unnest(cut) AS sentence, generate_subscripts(cut, 1) AS sentence_no FROM pieces)
),
firsts AS (SELECT doc_id, words, min(sentence_no) AS sentence_no FROM sentences GROUP BY ALL),
uses AS (SELECT *, count(*) AS n FROM (SELECT doc_id, sentence_no, unnest(words) AS token FROM firsts) GROUP BY ALL),
norms AS (SELECT doc_id, sqrt(sum(tf_idf * tf_idf)) AS norm FROM weights GROUP BY ALL),
ranks AS (
    SELECT doc_id, sentence_no, sum(n * idf * tf_idf) / sqrt(sum(n * idf * n * idf)) / norm AS doc_rank
    FROM uses JOIN weights USING (doc_id, token) JOIN norms USING (doc_id) WHERE idf > 0
    GROUP BY doc_id, sentence_no, norm
)
SELECT doc_id, position, sentence_no, sentence, doc_rank AS score
FROM {best("ranks", "doc_id", "sentence_no")} JOIN sentences USING (doc_id, sentence_no) WHERE position <= 3"""
