"""Tests for URL blocklist decisions against a reference that replays the list for each capture."""

from __future__ import annotations

from random import Random

from pyspark.sql import functions as F

from termloom.llm.url_lists import (
    ACTIONS,
    drop_blocked_captures,
    flag_blocked_captures,
    build_validity_intervals,
)
from tests.llm.support import with_clashing_columns, without_clashing_columns
from tests.support import assert_rows_equal, table

# Timestamps are Unix epoch seconds. All hosts and list entries are synthetic.
ENTRY_SCHEMA = (
    "pattern string, action string, category string, effective_at long, expires_at long"
)
CAPTURE_SCHEMA = "url string, fetched_at long"


def reference_decision(entries, host, path, fetched_at):
    """Return ``(blocked, pattern)`` for the most specific match active at ``fetched_at``, or ``(False, None)``."""
    for n_labels in range(len(host), 0, -1):
        for n_segments in range(len(path), -1, -1):
            pattern = "/".join([".".join(host[-n_labels:]), *path[:n_segments]])
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[3] <= fetched_at
            ]
            if history:
                _, action, _, _, expires_at = max(
                    history,
                    key=lambda e: (e[3], ACTIONS.index(e[1]), e[4] is None, e[4] or 0),
                )
                if action != "remove" and (
                    expires_at is None or fetched_at < expires_at
                ):
                    return action == "block", pattern
    return False, None


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        *[("Shop.Example.", "block", "spam", 10, None)] * 2,
        ("https://shop.example/", "remove", None, 20, None),
        ("shop.example", "allow", None, 30, None),
        ("shop.example", " Block", "malware", 30, 35),
        ("shop.example", "block", "spam", 50, None),
        ("gone.example", "block", "spam", 10, 10),
        *((pattern, "block", None, 1, None) for pattern in (None, "", "/path")),
        *(
            ("odd.example", action, None, effective_at, None)
            for action, effective_at in ((None, 1), ("ban", 1), ("block", None))
        ),
    ]
    intervals_df = build_validity_intervals(
        with_clashing_columns(table(spark, entries, ENTRY_SCHEMA))
    )
    assert_rows_equal(
        intervals_df.select(
            "pattern",
            "category",
            F.unix_seconds("valid_from"),
            F.unix_seconds("valid_to"),
        ),
        [
            ("shop.example", "spam", 10, 20),
            ("shop.example", "malware", 30, 35),
            ("shop.example", "spam", 50, None),
        ],
    )


def test_block_decisions_match_reference(spark, as_if_large, built_ins_only):
    rng = Random(0)
    timestamps = [
        sign * 3**power + offset
        for sign in (-1, 1)
        for power in range(0, 19, 2)
        for offset in (0, 1)
    ]

    def make_host_and_path():
        return [*rng.choices("ab", k=rng.randint(0, 2)), "example"], rng.choices(
            "pq", k=rng.randint(0, 2)
        )

    def make_entry():
        (host, path), action = make_host_and_path(), rng.choice(ACTIONS)
        return (
            "/".join([".".join(host), *path]),
            action,
            None,
            rng.choice(timestamps),
            rng.choice([None] * 30 + timestamps),
        )

    entries = [make_entry() for _ in range(300)]
    captures = [(*make_host_and_path(), rng.choice(timestamps)) for _ in range(500)]
    rows = [
        (f"http://{'.'.join(host)}/{'/'.join(path)}", fetched_at)
        for host, path, fetched_at in captures
    ]
    flagged_df = flag_blocked_captures(
        table(spark, rows, CAPTURE_SCHEMA), table(spark, entries, ENTRY_SCHEMA)
    )
    assert_rows_equal(
        flagged_df.select("url", "fetched_at", "blocked", "pattern"),
        [
            (*row, *reference_decision(entries, *capture))
            for row, capture in zip(rows, captures)
        ],
    )


def test_handles_edge_case_urls_and_rows(spark):
    entries_df = table(
        spark,
        [
            (p, "block", None, 0, None)
            for p in ("bad.example", "ok.example/ads", "[::1]")
        ],
        ENTRY_SCHEMA,
    )
    blocked_urls = [
        "HTTPS://user:word@WWW.Bad.Example.:8080/x?y#z",
        " bad.example",
        "//bad.example?q",
        "http://[::1]:80/",
        "http://ok.example//ads/1",
        f"http://{'a.' * 5000}bad.example{'/b' * 5000}",
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "http://notbad.example",
        "http://bad.example.org",
        "http://ok.example/ads2",
    ] * 2
    allowed_urls += [
        "http://bad.example@ok.example/",
        "http://ok.example/?to=a@bad.example",
    ]
    allowed_rows = [
        *((url, 5) for url in allowed_urls),
        ("http://bad.example", None),
        ("http://bad.example", -1),
    ]
    captures_df = with_clashing_columns(
        table(
            spark, [*allowed_rows, *((url, 5) for url in blocked_urls)], CAPTURE_SCHEMA
        )
    )
    assert_rows_equal(
        without_clashing_columns(drop_blocked_captures(captures_df, entries_df)),
        allowed_rows,
    )


def test_empty_tables(spark):
    captures_df = table(spark, [("http://a.example", 1)], CAPTURE_SCHEMA)
    assert_rows_equal(
        flag_blocked_captures(captures_df, table(spark, [], ENTRY_SCHEMA)),
        [("http://a.example", 1, False, None, None, None)],
    )
    assert flag_blocked_captures(
        captures_df.limit(0),
        table(spark, [("a.example", "block", None, 0, None)], ENTRY_SCHEMA),
    ).isEmpty()
