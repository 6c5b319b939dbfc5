"""Removing the lines that many documents of one host share, such as menus, banners and licence notices.

Lines are normalised and hashed, so only hashes are shuffled to judge a document. Built-in functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import bind
from termloom.llm.rows import join_as_struct, row_key
from termloom.llm.text_statistics import (
    WHITESPACE_PATTERN,
    fails_base_rules,
    compute_text_statistics,
)
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, release_materialized
from termloom.plans.sizing import ensure_parallelism


@dataclass(frozen=True)
class LineFrequencyThresholds:
    """A line goes if more than ``max_documents`` and more than ``max_share`` of its host's documents hold it.

    A document is depleted if less than ``min_share_left`` of the characters in its normalised lines remain.
    """

    max_documents: int = 3
    max_share: float = 0.01
    min_share_left: float = 0.5


def judge_documents(
    documents: DataFrame,
    host: str,
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """Per row: ``doc_id``, its ``text_statistics``, ``base_failed``, ``kept``, ``n_frequent_lines`` and ``depleted``.

    A document is kept if it passes the base rules and is not depleted. Null, empty and blank texts
    fail the base rules. Null hosts form one host. Rows with the same id, host and text count as one
    document, and each gets its verdict. A count that ties with a limit is within it. Other columns are
    ignored, texts of any length are read whole, and an empty table gives no rows.
    """
    profiles = materialize(
        compute_text_statistics(
            documents, F.col("doc_id"), *_line_profile_columns(host)
        )
    )
    statistics = profiles.drop("key", "host", "lines").columns
    depleted = F.coalesce("depleted", F.lit(False))
    return lookup_join(
        profiles.select("key", *statistics),
        _find_lines_to_remove(profiles, limits),
        "key",
        "left",
    ).select(
        *statistics,
        fails_base_rules().alias("base_failed"),
        (~fails_base_rules() & ~depleted).alias("kept"),
        F.coalesce(F.array_size("line_numbers"), F.lit(0))
        .cast("long")
        .alias("n_frequent_lines"),
        depleted.alias("depleted"),
    )


def remove_frequent_lines(
    documents: DataFrame,
    host: str,
    limits: LineFrequencyThresholds = LineFrequencyThresholds(),
) -> DataFrame:
    """The documents that are not depleted, with all their columns and without their frequent lines.

    Blank lines always stay, and a text that loses nothing, null included, is returned as it came.
    """
    rows, removal = join_as_struct(
        documents,
        _document_key(host),
        _find_lines_to_remove(
            ensure_parallelism(documents).select(*_line_profile_columns(host)), limits
        ),
    )

    def lines_left(lines: Column) -> Column:
        numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removal["line_numbers"]
        )
        return F.array_join(
            F.transform(numbers, lambda number: F.get(lines, number)), "\n"
        )

    text = F.when(removal.isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n"), lines_left)
    )
    return (
        rows.filter(removal.isNull() | ~removal["depleted"])
        .withColumn("text", text)
        .drop(removal)
    )


def normalise_line(line: Column) -> Column:
    """Lower case, every number as 0, and single spaces: what is left when dates and counters are set aside."""
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITESPACE_PATTERN, " "
        )
    )


def _document_key(host: str) -> Column:
    return row_key("text", host)


def _line_profile_columns(host: str) -> list[Column]:
    """A row's ``key``, the hash of its ``host``, and as ``lines`` the hash and length of each normalised line."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), normalise_line)
    hashed = F.transform(
        lines,
        lambda line: F.struct(
            F.xxhash64(line).alias("line"), F.length(line).alias("chars")
        ),
    )
    return [
        _document_key(host).alias("key"),
        F.xxhash64(host).alias("host"),
        hashed.alias("lines"),
    ]


def _find_lines_to_remove(
    profiles: DataFrame, limits: LineFrequencyThresholds
) -> DataFrame:
    """For each document with a frequent line: its ``key``, their ``line_numbers`` from 0, and ``depleted``."""
    once = materialize(profiles.select("key", "host", "lines").dropDuplicates(["key"]))
    with_words = F.filter("lines", lambda line: line["chars"] > 0)
    holders = once.select(
        "host", F.explode(F.array_distinct(with_words["line"])).alias("line")
    )
    common = materialize(
        holders.groupBy("host", "line")
        .count()
        .filter(F.col("count") > limits.max_documents)
    )
    host_sizes = once.groupBy("host").agg(F.count("*").alias("host_size"))
    frequent = lookup_join(common, host_sizes, "host").filter(
        F.col("count") > limits.max_share * F.col("host_size")
    )
    frequent = materialize(frequent.select("host", "line"))

    all_chars = F.aggregate(
        "lines.chars", F.lit(0).cast("long"), lambda total, chars: total + chars
    )
    lines = once.withColumn("all_chars", all_chars).select(
        "key", "host", "all_chars", F.posexplode("lines")
    )
    removed = lookup_join(
        lines.select("key", "host", "all_chars", "pos", "col.*"),
        frequent,
        ["host", "line"],
        "left_semi",
    )
    depleted = F.max("all_chars") - F.sum("chars") < limits.min_share_left * F.max(
        "all_chars"
    )
    removals = removed.groupBy("key").agg(
        F.collect_list("pos").alias("line_numbers"), depleted.alias("depleted")
    )
    removals = materialize(removals)
    release_materialized(once, common, frequent)
    return removals
