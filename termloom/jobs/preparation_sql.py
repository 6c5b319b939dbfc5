"""DuckDB reference queries for the text preprocessing jobs."""

from termloom.jobs.shared_sql import (
    SONG_WORDS,
    STOP_WORD_LIST,
    strip_contractions_sql,
    strip_punctuation_sql,
    tokens,
)

TEXTS_WITHOUT_CONTRACTIONS = f"SELECT doc_id, {strip_contractions_sql('raw_text')} AS no_contractions FROM song_files"

TEXTS_WITHOUT_PUNCTUATION = f"SELECT doc_id, {strip_punctuation_sql('raw_text')} AS no_punctuation FROM song_files"

CLEANED_TEXTS = f"SELECT *, {strip_punctuation_sql('no_contractions')} AS no_punctuation FROM ({TEXTS_WITHOUT_CONTRACTIONS})"

TOKEN_LISTS = f"""
SELECT doc_id, len(pieces) AS n_tokens, coalesce(array_to_string(pieces, ' '), '') AS tokens
FROM (SELECT doc_id, {tokens("raw_text")} AS pieces FROM song_files)"""

NON_EMPTY_DOCUMENTS = f"WITH {SONG_WORDS} SELECT doc_id, doc_name, doc_path, len(raw) AS n_raw_words FROM docs"

WORD_LISTS = f"""
WITH {SONG_WORDS}
SELECT doc_id, len(raw) AS n_raw_words, len(words) AS n_words, coalesce(array_to_string(words, ' '), '') AS words
FROM docs"""

WORD_OCCURRENCES = f"""
WITH {SONG_WORDS}
SELECT doc_id, doc_name, generate_subscripts(words, 1) AS position, unnest(words) AS token FROM docs"""

REVIEW_TOKENS_WITHOUT_STOP_WORDS = f"""
SELECT review_id, generate_subscripts(kept, 1) AS position, unnest(kept) AS token
FROM (SELECT DISTINCT review_id,
             list_filter(document, lambda t: t IS NULL OR NOT list_contains({STOP_WORD_LIST}, lower(t))) AS kept
      FROM review_tokens)"""
