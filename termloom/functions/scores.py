"""Term weighting formulas and score ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE_DECIMALS = 6

# Scores that are further apart than this cannot round to the same value.
TIE_MARGIN = 2 * 10.0**-SCORE_DECIMALS


def idf(n_docs: Column | int, doc_freq: Column) -> Column:
    """Compute the smoothed inverse document frequency: ``ln((n_docs + 1) / (doc_freq + 1))``."""
    return F.log((F.lit(n_docs) + 1.0) / (doc_freq + 1.0))


def bm25_idf(n_docs: int, doc_freq: Column) -> Column:
    """Compute the BM25 inverse document frequency, using the variant that is always positive."""
    return F.log(1.0 + (n_docs - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_saturation(
    tf: Column, relative_length: Column, k1: Column | float, b: Column | float
) -> Column:
    """Compute the BM25 term frequency factor. ``relative_length`` is the document length divided by the mean length."""
    return tf * (k1 + 1.0) / (tf + k1 * (1.0 - b + b * relative_length))


def round_score(score: Column, decimals: int = SCORE_DECIMALS) -> Column:
    """Round a score so comparisons ignore floating-point noise. Avoids the per-row decimal allocation of ``round``."""
    scale = 10.0**decimals
    return F.rint(score * scale) / scale


def score_sort_keys(
    score_col: str, *tiebreakers: str, decimals: int = SCORE_DECIMALS
) -> list[Column]:
    """Return sort keys for descending score. Scores that differ only due to summation order are treated as ties."""
    return [round_score(F.col(score_col), decimals).desc(), *map(F.col, tiebreakers)]


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
