"""Rank documents by quality using a Bradley-Terry model trained on pairwise preferences.

Each text has a strength, a weighted sum of its features, and is preferred to another text with
probability ``sigmoid(difference of strengths)``. The weights minimise the logistic loss on the
feature differences of preference pairs. The corpus is then filtered at a strength quantile.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    CHUNK_BYTES,
    split_batch,
    to_list_array,
    map_chunks,
    map_texts,
)
from termloom.llm.text_features import FEATURE_NAMES, extract_text_features
from termloom.plans.scratch import materialize

MAX_EXAMPLES = 20_000

# Strengths are rounded and clipped so that any corpus has at most 200,001 distinct values.
STRENGTH_LIMIT = 100.0
_STRENGTH_DECIMALS = 3

_KNOT_QUANTILES = (0.0, 0.02, 0.25, 0.75, 0.9, 0.97, 1.0)
_RIDGE_PENALTY = 1e-4
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualityRanker:
    """Piecewise linear ranking model with a linear calibration from strength to log-odds of high quality."""

    knots: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the strength of each feature row. Texts with no words rank below all others."""
        strengths = (
            _piecewise_linear_basis(features, self.knots) @ self.weights
        ).round(_STRENGTH_DECIMALS)
        has_words = features[:, FEATURE_NAMES.index("log_words")] > 0
        return np.where(
            has_words,
            strengths.clip(1 - STRENGTH_LIMIT, STRENGTH_LIMIT),
            -STRENGTH_LIMIT,
        )

    def probability(self, strength: Column) -> Column:
        """Return the probability that a text with this strength is high quality."""
        return (1 + F.tanh((self.slope * strength + self.intercept) / 2)) / 2


def fit_to_preferences(
    documents: DataFrame, preferences: DataFrame, max_pairs: int = MAX_EXAMPLES
) -> QualityRanker:
    """Fit a ranker on (``better_id``, ``worse_id``) pairs. Pairs with a null or unknown id are ignored.

    :param max_pairs: maximum number of training pairs, sampled by a hash of their ids.
    """
    pairs = preferences.select("better_id", "worse_id").dropna()
    pairs = pairs.orderBy(F.xxhash64(*pairs.columns), *pairs.columns).take(max_pairs)
    ids, features = _collect_features(
        documents, {doc_id for pair in pairs for doc_id in pair}
    )
    id_to_index = {doc_id: index for index, doc_id in enumerate(ids)}
    pair_indices = np.array(
        [
            [id_to_index[a], id_to_index[b]]
            for a, b in pairs
            if a in id_to_index and b in id_to_index
        ],
        int,
    ).reshape(-1, 2)
    return _fit_pairwise_ranker(features, pair_indices[:, 0], pair_indices[:, 1])


def fit_to_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityRanker:
    """Fit a ranker on (``doc_id``, ``quality``) labels, treating documents labelled 1 as preferred to those labelled 0.

    Other labels, null ids and unknown ids are ignored, and conflicting labels resolve to 0.
    If either class is missing, nothing can be learned and every text containing a word gets probability 0.5.

    :param max_examples: maximum number of labelled training documents, sampled by a hash of their id.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality"))
        .dropna()
    )
    doc_labels = dict(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").take(max_examples)
    )
    ids, features = _collect_features(documents, set(doc_labels))
    is_positive = np.array([doc_labels[doc_id] == 1 for doc_id in ids], bool)
    positives = np.flatnonzero(is_positive)
    negatives = np.flatnonzero(~is_positive)
    if not len(positives) or not len(negatives):
        return _fit_pairwise_ranker(features, positives[:0], negatives[:0])
    n_pairs = 2 * max(len(positives), len(negatives))
    ranker = _fit_pairwise_ranker(
        features,
        np.resize(positives, n_pairs),
        np.random.default_rng(0).permutation(np.resize(negatives, n_pairs)),
    )
    # Pairwise differences do not determine the intercept, so fit it to the labels by Platt scaling with smoothed targets.
    targets = np.where(
        is_positive,
        (len(positives) + 1) / (len(positives) + 2),
        1 / (len(negatives) + 2),
    )
    strengths = _piecewise_linear_basis(features, ranker.knots) @ ranker.weights
    slope, intercept = _fit_logistic_regression(
        np.column_stack([strengths, np.ones(len(ids))]), targets, ridge=1e-8
    )
    return replace(ranker, slope=max(float(slope), 0.0), intercept=float(intercept))


def score_documents(documents: DataFrame, ranker: QualityRanker) -> DataFrame:
    """Return ``doc_id``, full-text ``strength`` and ``score`` (the probability of high quality) for each row.

    Scores depend only on the text, so identical texts tie and other columns are ignored. Null, empty and blank
    texts get the lowest strength. Duplicate rows and null ids pass through, and empty input returns no rows.
    """
    scored_df = map_texts(
        documents,
        lambda texts: [ranker.strengths(extract_text_features(texts))],
        "strength double",
    )
    return scored_df.withColumn("score", ranker.probability(F.col("strength")))


def compute_strength_threshold(
    scored_df: DataFrame, reject_fraction: float | None = None, min_score: float = 0.3
) -> float:
    """Return the minimum strength after dropping the bottom ``reject_fraction`` of rows. Ties at that value are kept.

    :param reject_fraction: defaults to the fraction of this corpus that scores below ``min_score``, so that
        a fixed quota does not drop good documents from a clean corpus.
    """
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError(
            f"reject_share must lie between 0 and 1, but is {reject_fraction}"
        )
    aggregations = [
        F.count("*").alias("n_rows"),
        F.count_if(F.col("score") < min_score).alias("n_poor"),
    ]
    histogram = (
        scored_df.groupBy("strength").agg(*aggregations).toArrow().sort_by("strength")
    )
    strengths, n_rows, n_low_quality = (
        column.to_numpy() for column in histogram.columns
    )
    n_rejected = (
        n_low_quality.sum()
        if reject_fraction is None
        else math.floor(reject_fraction * n_rows.sum() + 1e-9)
    )
    return float(
        np.append(strengths, math.inf)[
            np.searchsorted(n_rows.cumsum(), n_rejected, "right")
        ]
    )


def rank_by_quality(
    documents: DataFrame,
    ranker: QualityRanker,
    reject_share: float | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Run ``score_documents`` and add a ``kept`` flag for rows at or above ``compute_strength_threshold``."""
    scored_df = materialize(score_documents(documents, ranker))
    return scored_df.withColumn(
        "kept",
        F.col("strength")
        >= compute_strength_threshold(scored_df, reject_share, min_score),
    )


def filter_quality_documents(
    documents: DataFrame,
    ranker: QualityRanker,
    reject_share: float | None = None,
    min_score: float = 0.3,
) -> DataFrame:
    """Return the rows that ``rank_by_quality`` keeps, with all columns. Texts are scored twice to avoid a shuffle."""
    threshold = compute_strength_threshold(
        score_documents(documents, ranker), reject_share, min_score
    )

    @F.arrow_udf("double")
    def compute_strength(texts: pa.Array) -> pa.Array:
        chunks = split_batch(
            pa.record_batch({"text": texts.fill_null("")}), "text", CHUNK_BYTES
        )
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        ranker.strengths(extract_text_features(chunk["text"]))
                        for chunk in chunks
                    ),
                ]
            )
        )

    return documents.filter(compute_strength("text") >= threshold)


def _collect_features(
    documents: DataFrame, doc_ids: set[int]
) -> tuple[list[int], np.ndarray]:
    """Collect the ids and features of a bounded set of documents to the driver, deduplicated and sorted by id."""

    def extract_chunk_features(chunk: pa.RecordBatch) -> list[pa.Array]:
        features = extract_text_features(chunk["text"].fill_null(""))
        return [
            chunk["doc_id"],
            to_list_array(
                features.ravel(), np.arange(len(chunk) + 1) * len(FEATURE_NAMES)
            ),
        ]

    ids_df = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(sorted(doc_ids), pa.int64())})
    )
    texts_df = documents.select("doc_id", "text").join(
        F.broadcast(ids_df), "doc_id", "left_semi"
    )
    features_df = map_chunks(
        texts_df, extract_chunk_features, "doc_id long, features array<double>"
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_pylist(), features.reshape(-1, len(FEATURE_NAMES))


def _fit_pairwise_ranker(
    features: np.ndarray, better_indices: np.ndarray, worse_indices: np.ndarray
) -> QualityRanker:
    knots = np.quantile(
        features if len(features) else np.zeros((1, len(FEATURE_NAMES))),
        _KNOT_QUANTILES,
        axis=0,
    )
    basis = _piecewise_linear_basis(features, knots)
    return QualityRanker(
        knots,
        _fit_logistic_regression(
            basis[better_indices] - basis[worse_indices],
            np.ones(len(better_indices)),
            _RIDGE_PENALTY,
        ),
    )


def _piecewise_linear_basis(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    """Encode each feature as its relative position between each pair of adjacent knots, clipped to [0, 1]."""
    widths = np.diff(knots, axis=0)
    basis = np.clip(
        (features[:, None, :] - knots[:-1]) / np.where(widths > 0, widths, np.inf), 0, 1
    )
    return basis.reshape(len(features), widths.size)


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimise the mean logistic loss plus a ridge penalty using Newton's method with backtracking line search."""
    n_rows, weights = max(len(inputs), 1), np.zeros(inputs.shape[1])

    def compute_loss(weights: np.ndarray) -> float:
        logits = inputs @ weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() / n_rows + ridge / 2 * weights @ weights

    for _ in range(_NEWTON_STEPS):
        probabilities = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (probabilities - targets) / n_rows + ridge * weights
        hessian = (
            inputs.T * (probabilities * (1 - probabilities))
        ) @ inputs / n_rows + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-10:
            return weights
        while compute_loss(weights - step) > compute_loss(weights):
            step /= 2
        weights = weights - step
    raise ArithmeticError(
        f"The logistic loss did not settle in {_NEWTON_STEPS} Newton steps"
    )
