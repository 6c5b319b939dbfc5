"""Check each URL capture against a blocklist as of its fetch time.

Timestamped entries are converted to validity intervals, and an as-of join finds the intervals that contain
a capture's fetch time. It runs as an equi-join on time buckets (the ``cell`` column) sized to each
interval's length. An interval spans at most two buckets, and a bucket holds at most 17 intervals per
pattern, so neither a frequent host nor a long history causes row explosion. Uses only built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.rows import join_as_struct
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import number_rows
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

# In ascending order of precedence, for entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, then host (group 1), optional port, and path (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)(?::[^/?#]*)?([^?#\s]*)"
_MAX_TIMESTAMP_MICROS = 1 << 58


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries to intervals with ``pattern``, ``action``, ``category``, ``valid_from`` and ``valid_to``.

    ``valid_to`` is exclusive, and null for open-ended intervals.

    An entry has a ``pattern``, one of the ``ACTIONS``, a ``category``, ``effective_at`` and ``expires_at``.
    It is valid until it expires or the next entry for its pattern takes effect. Ties go to the stricter
    action, then the later expiry. Entries without a host, an effective date or a known action are ignored.
    """
    action = F.lower(F.trim("action"))
    precedence = F.array_position(F.lit(list(ACTIONS)), action)
    expiry = F.col("expires_at").cast("timestamp")
    entry = F.struct(
        precedence,
        expiry.isNull(),
        expiry.alias("expires_at"),
        action.alias("action"),
        "category",
    )
    labels = _extract_host_labels("pattern")
    segments = _extract_path_segments("pattern")
    valid_entries = entries.filter(
        (F.size(labels) > 0) & (precedence > 0) & F.col("effective_at").isNotNull()
    )
    valid_from = F.col("effective_at").cast("timestamp").alias("valid_from")
    changes = valid_entries.groupBy(
        _pattern(labels, segments).alias("pattern"), valid_from
    ).agg(F.max(entry).alias("entry"))
    changes = changes.select(
        "pattern", "valid_from", "entry.expires_at", "entry.action", "entry.category"
    )

    changes = number_rows(changes, ["pattern"], ["valid_from"])
    next_changes = changes.selectExpr(
        "pattern", "position - 1 AS position", "valid_from AS replaced_at"
    )
    intervals = changes.join(next_changes, ["pattern", "position"], "left").filter(
        F.col("action") != "remove"
    )
    intervals = intervals.withColumn("valid_to", F.least("expires_at", "replaced_at"))
    is_nonempty = F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return intervals.filter(is_nonempty).select(
        "pattern", "action", "category", "valid_from", "valid_to"
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add a ``blocked`` flag and the matching entry's ``pattern``, ``category`` and ``listed_at`` to each capture.

    Captures are matched on ``url`` and ``fetched_at``. A pattern such as ``example.org/forum`` matches
    that host and its subdomains, case-insensitively, and that path and its subpaths. Among the entries
    active at fetch time, the longest host takes precedence, then the longest path. Captures without a
    URL, a fetch time or an active entry are not blocked. Duplicate rows are preserved. Input columns
    named like an output column are overwritten, and all others are kept. An empty blocklist blocks
    nothing, and empty ``captures`` returns no rows.
    """
    joined, verdict = _join_verdicts(captures, entries)
    match_cols = {
        "pattern": verdict["pattern"],
        "category": verdict["category"],
        "listed_at": verdict["valid_from"],
    }
    return joined.withColumns(
        {"blocked": verdict["action"].eqNullSafe("block"), **match_cols}
    ).drop(verdict)


def drop_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Drop the rows that ``flag_blocked_captures`` would flag as blocked, leaving the columns unchanged."""
    joined, verdict = _join_verdicts(captures, entries)
    return joined.filter(~verdict["action"].eqNullSafe("block")).drop(verdict)


def _join_verdicts(captures: DataFrame, entries: DataFrame) -> tuple[DataFrame, Column]:
    start = F.unix_micros("valid_from")
    end = F.coalesce(F.unix_micros("valid_to"), F.lit(_MAX_TIMESTAMP_MICROS))
    intervals = build_validity_intervals(entries).withColumns(
        {
            "n_labels": F.size(_extract_host_labels("pattern")),
            "n_segments": F.size(_extract_path_segments("pattern")),
            "scale": 4 * F.length(F.hex(end - start)),
        }
    )
    buckets = intervals.withColumn(
        "cell", F.explode(F.sequence(_time_bucket(start), _time_bucket(end - 1)))
    )
    buckets, max_depths = store_with_metrics(
        buckets, labels="max(n_labels)", segments="max(n_segments)"
    )
    scales = materialize(buckets.select("pattern", "scale").distinct())

    key = F.struct(
        "url", F.unix_micros(F.col("fetched_at").cast("timestamp")).alias("time")
    )
    lookups = captures.select(key.alias("key")).filter(
        F.col("key.url").isNotNull() & F.col("key.time").isNotNull()
    )
    lookups = lookups.distinct().withColumns(
        {
            "labels": _extract_host_labels("key.url"),
            "segments": _extract_path_segments("key.url"),
        }
    )
    lookups = lookups.select(
        "key",
        F.explode(
            _matching_url_patterns(max_depths["labels"], max_depths["segments"])
        ).alias("pattern"),
    )
    fetch_time = F.col("key.time")
    probes = lookup_join(lookups, scales, "pattern").withColumn(
        "cell", _time_bucket(fetch_time)
    )
    matches = lookup_join(probes, buckets, ["pattern", "scale", "cell"]).filter(
        (start <= fetch_time) & (fetch_time < end)
    )
    longest_match = F.max(
        F.struct(
            "n_labels", "n_segments", "pattern", "action", "category", "valid_from"
        )
    )
    verdicts = materialize(
        matches.groupBy("key")
        .agg(longest_match.alias("entry"))
        .select("key", "entry.*")
    )
    release_materialized(buckets, scales)
    return join_as_struct(captures, key, verdicts)


def _time_bucket(micros: Column) -> Column:
    return F.call_function("shiftright", micros, F.col("scale"))


def _extract_host_labels(url: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _extract_path_segments(url: str) -> Column:
    return F.array_remove(F.split(F.regexp_extract(url, _URL_PATTERN, 2), "/"), "")


def _pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _matching_url_patterns(max_labels: int, max_segments: int) -> Column:
    """Return every host-suffix and path-prefix pattern for ``labels`` and ``segments``, up to the given depths."""
    host_depths = F.sequence(
        F.lit(1), F.greatest(F.least(F.size("labels"), F.lit(max_labels)), F.lit(1))
    )
    path_depths = F.sequence(F.lit(0), F.least(F.size("segments"), F.lit(max_segments)))

    def build_host_patterns(n_labels: Column) -> Column:
        host = F.slice("labels", -n_labels, n_labels)
        return F.transform(
            path_depths,
            lambda n_segments: _pattern(host, F.slice("segments", 1, n_segments)),
        )

    return F.flatten(F.transform(host_depths, build_host_patterns))
