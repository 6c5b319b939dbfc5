"""Per-row operations on token arrays, such as term counts and bigrams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it multiple times."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def term_counts(tokens: Column) -> Column:
    """Count each distinct token, returning ``array<struct<token, tf>>`` sorted by token.

    Run-length encoding the sorted array avoids a shuffle. Null elements are grouped as one token.
    """

    def count_runs(sorted_tokens: Column) -> Column:
        last = F.size(sorted_tokens) - 1
        boundaries = F.transform(
            sorted_tokens,
            lambda token, i: F.when(
                (i == last) | ~token.eqNullSafe(F.get(sorted_tokens, i + 1)), i
            ),
        )

        def build_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, i: F.struct(
                    F.get(sorted_tokens, end).alias("token"),
                    (end - F.coalesce(F.get(run_ends, i - 1), F.lit(-1)))
                    .cast("long")
                    .alias("tf"),
                ),
            )

        return bind(
            F.filter(boundaries, lambda boundary: boundary.isNotNull()), build_counts
        )

    return bind(F.sort_array(tokens), count_runs)


def bigrams(words: Column) -> Column:
    """Return all overlapping word bigrams as space-separated strings."""

    def build_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            next_tokens,
            lambda next_token, i: F.concat(F.get(tokens, i), F.lit(" "), next_token),
        )

    return bind(words, build_bigrams)


def hash_buckets(words: Column, n_buckets: int) -> Column:
    """Map each word to a hash bucket: the CRC-32 of its UTF-8 bytes modulo ``n_buckets``."""
    return F.transform(words, lambda word: F.crc32(word.cast("binary")) % n_buckets)


def array_length(tokens: Column) -> Column:
    """Return the array length as a bigint, or null for a null array regardless of session settings."""
    return F.array_size(tokens).cast("long")
