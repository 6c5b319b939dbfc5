"""DuckDB reference queries for the jobs whose output is fully determined by the input data."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_covered_words_ctes(width: int, partition_by: str) -> str:
    """Build CTEs ``split`` and ``covered`` to find word positions in n-grams repeated per ``partition_by`` group."""
    return f"""
split AS (SELECT *, {_WORDS} AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest(list_transform(starts, lambda i: array_to_string(words[i : i + {width - 1}], ' '))) AS spelling
    FROM (SELECT doc_id, words, range(1, len(words) - {width - 2}) AS starts FROM split)
),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + {width})) AS place
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY {partition_by}) > 1)
)"""


REPEATED_PASSAGES = f"""
WITH {_build_covered_words_ctes(35, "spelling")},
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM placed ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

LINE_RULE_VERDICTS = rf"""
WITH {_build_covered_words_ctes(5, "doc_id, spelling")},
lines AS (
    SELECT doc_id, source, line,
           trim(regexp_replace(regexp_replace(lower(line), '[0-9]+', '0', 'g'), '[\x20\x09-\x0D]+', ' ', 'g'), ' ')
               AS normalised
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM documents)
    WHERE normalised <> ''
),
marked AS (
    SELECT lines.*, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, normalised) > greatest(3, 0.01 * n)
               AS frequent
    FROM lines JOIN (SELECT source, count(*) AS n FROM documents GROUP BY source) hosts
        ON lines.source IS NOT DISTINCT FROM hosts.source
),
per_document AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_repeats, count(*) FILTER (frequent) AS n_frequent,
           sum(if(frequent, 0, length(normalised))) < 0.5 * sum(length(normalised)) AS little_left
    FROM marked GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_repeats, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND NOT coalesce(little_left, false) AS kept,
       coalesce(n_frequent, 0) AS n_frequent_lines, coalesce(little_left, false) AS depleted
FROM split LEFT JOIN per_document USING (doc_id)
    LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)"""
