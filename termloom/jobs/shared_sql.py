"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each rule is implemented as directly as possible."""

from __future__ import annotations

from collections.abc import Sequence

from termloom.functions.stop_words import STOP_WORDS
from termloom.functions.text import CONTRACTIONS


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


STOP_WORD_LIST = "[" + ", ".join(map(quoted, STOP_WORDS)) + "]"
WHITESPACE_PATTERN = r"'[ \t\n\v\f\r]+'"


def strip_contractions_sql(text: str, patterns: Sequence[str] = CONTRACTIONS) -> str:
    """Build an expression that removes each contraction pattern from ``text``, in order."""
    for pattern in patterns:
        text = f"regexp_replace({text}, {quoted(pattern)}, '', 'gi')"
    return text


def strip_punctuation_sql(text: str) -> str:
    """Build an expression that removes ASCII punctuation from ``text``."""
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def tokens(text: str) -> str:
    """Build an expression that lowercases ``text`` and splits it on whitespace into non-empty tokens."""
    return f"list_filter(regexp_split_to_array(lower(coalesce({text}, '')), {WHITESPACE_PATTERN}), lambda piece: piece <> '')"


def raw_words_sql(text: str, patterns: Sequence[str] = CONTRACTIONS) -> str:
    """Build an expression that tokenizes ``text`` after removing contractions and punctuation."""
    return tokens(strip_punctuation_sql(strip_contractions_sql(text, patterns)))


def remove_stop_words_sql(words: str) -> str:
    """Build an expression that removes stop words from a list of lowercase words."""
    return (
        f"list_filter({words}, lambda word: NOT list_contains({STOP_WORD_LIST}, word))"
    )


def standard_words_sql(text: str) -> str:
    """Build an expression for the terms to index: the cleaned tokens of ``text``, excluding stop words."""
    return remove_stop_words_sql(raw_words_sql(text))


def build_document_ctes(corpus: str, prefix: str = "") -> str:
    """Build the CTEs ``files`` (all rows, plus ``raw`` and ``words``) and ``docs`` (rows with non-empty ``raw``)."""
    return f"""
{prefix}files AS (
    SELECT *, {remove_stop_words_sql("raw")} AS words FROM (SELECT *, {raw_words_sql("raw_text")} AS raw FROM {corpus})
),
{prefix}docs AS (SELECT * FROM {prefix}files WHERE len(raw) > 0)"""


def build_tf_idf_ctes(documents: str, prefix: str = "") -> str:
    """Build the CTEs ``counts``, ``vocabulary`` and ``weights`` from a relation with ``doc_id`` and ``words``."""
    return f"""
{prefix}counts AS (
    SELECT doc_id, token, count(*) AS tf FROM (SELECT doc_id, unnest(words) AS token FROM {documents}) GROUP BY ALL
),
{prefix}vocabulary AS (
    SELECT *, ln((n_docs + 1) / (df + 1)) AS idf FROM (
        SELECT token, count(*) AS df, (SELECT count(*) FROM {documents}) AS n_docs
        FROM {prefix}counts WHERE token IS NOT NULL GROUP BY token)
),
{prefix}weights AS (
    SELECT doc_id, token, tf, df, idf, tf * idf AS tf_idf FROM {prefix}counts LEFT JOIN {prefix}vocabulary USING (token)
)"""


def build_index_ctes(corpus: str, prefix: str = "") -> str:
    """Combine ``build_document_ctes`` and ``build_tf_idf_ctes`` for a relation with ``doc_id`` and ``raw_text``."""
    return f"{build_document_ctes(corpus, prefix)}, {build_tf_idf_ctes(prefix + 'docs', prefix)}"


def build_keywords_cte(queries: str) -> str:
    """Build the CTE ``keywords`` (``query_id, token``) from a relation with ``query_id`` and ``query_text``."""
    return rf"""
keywords AS (
    SELECT DISTINCT query_id, regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token
    FROM (SELECT query_id, unnest(regexp_split_to_array(query_text, {WHITESPACE_PATTERN})) AS piece FROM {queries})
    WHERE token <> ''
)"""


def best(
    scores: str, partition_by: str = "query_id", tiebreaker: str = "doc_id"
) -> str:
    """Build a subquery for the top five rows per partition by ``doc_rank``, with their ``position``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY round(doc_rank, 6) DESC, {tiebreaker}) AS position
    FROM {scores} QUALIFY position <= 5)"""


def top_terms_sql(weights: str, partition_by: str, k: int) -> str:
    """Build a subquery for the top ``k`` rows per partition by ``tf_idf``, then ``token``, with their ``position``."""
    return f"""(
    SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY round(tf_idf, 6) DESC, token) AS position
    FROM {weights} QUALIFY position <= {k})"""


def standard_hits_sql(weights: str = "weights", keywords: str = "keywords") -> str:
    """Build the standard search subquery, which returns ``query_id, doc_id, doc_rank, position``."""
    return best(
        f"(SELECT query_id, doc_id, sum(tf_idf) AS doc_rank FROM {keywords} JOIN {weights} USING (token) GROUP BY ALL)"
    )


ARTICLES = "(SELECT *, text AS raw_text FROM documents)"
SAVED_SEARCHES = "(SELECT search_id AS query_id, query_text FROM saved_searches)"

SONG_WORDS = build_document_ctes("song_files")
SONG_INDEX = build_index_ctes("song_files")
ARTICLE_INDEX = build_index_ctes(ARTICLES)
SONG_QUERIES = f"{SONG_INDEX}, {build_keywords_cte('search_queries')}"
SONG_HITS = f"{SONG_QUERIES}, hits AS {standard_hits_sql()}"

CHANGED_SONGS = """
deciding AS (
    SELECT * FROM song_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
),
changed AS (
    SELECT doc_id, doc_name, doc_path, raw_text, NULL::BIGINT AS last_change_id
    FROM song_files ANTI JOIN deciding USING (doc_id)
    UNION ALL
    SELECT doc_id, doc_name, doc_path, raw_text, change_id FROM deciding WHERE op = 'put'
)"""

NEW_TEXT_WEIGHTS = f"""
new_counts AS (
    SELECT change_id, doc_id, token, count(*) AS tf
    FROM (SELECT change_id, doc_id, unnest({standard_words_sql("raw_text")}) AS token
          FROM (SELECT DISTINCT change_id, doc_id, raw_text FROM song_changes WHERE op = 'put'))
    GROUP BY ALL
),
new_weights AS (
    SELECT change_id, doc_id, token, tf, coalesce(vocabulary.df, 0) AS df,
           tf * ln(((SELECT count(*) FROM docs) + 1) / (coalesce(vocabulary.df, 0) + 1)) AS tf_idf
    FROM new_counts LEFT JOIN vocabulary USING (token)
)"""

# Per-term contribution to the BM25 score. Requires the columns tf, df, n_words, k1 and b.
BM25 = """ln(1 + ((SELECT count(*) FROM docs) - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE))
    * tf * (k1 + 1) / (tf + k1 * (1 - b + b * n_words / (SELECT avg(len(words)) FROM docs)))"""
DOCUMENT_LENGTHS = "(SELECT doc_id, len(words) AS n_words FROM docs)"

# DuckDB's levenshtein counts bytes, not characters. Encode each character as a single byte based on
# its index among the keyword's distinct characters; all other characters share one sentinel byte.
_SINGLE_BYTE_ENCODING_TEMPLATE = (
    "array_to_string(list_transform(string_split({}, ''),"
    " lambda c: chr(1 + coalesce(list_position(alphabet, c), 0))), '')"
)

SUGGESTIONS = f"""
unknown AS (
    SELECT keyword, lower(keyword) AS word, list_distinct(string_split(lower(keyword), '')) AS alphabet,
           length(lower(keyword)) + unnest(range(-2, 3)) AS token_length
    FROM (SELECT DISTINCT token AS keyword FROM keywords ANTI JOIN vocabulary USING (token))
),
pairs AS (
    SELECT keyword, token AS suggestion, df,
           CASE WHEN strlen(word) + strlen(token) = length(word) + length(token) THEN levenshtein(word, token)
                ELSE levenshtein({_SINGLE_BYTE_ENCODING_TEMPLATE.format("word")}, {_SINGLE_BYTE_ENCODING_TEMPLATE.format("token")})
                END::INT AS distance
    FROM unknown JOIN vocabulary ON token_length = length(token)
),
suggestions AS (
    SELECT keyword, suggestion, distance, df FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY distance, df DESC, suggestion) = 1
)"""
