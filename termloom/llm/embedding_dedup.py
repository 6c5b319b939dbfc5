"""Detect near-duplicate embeddings using Hamming tables over learned codes and exact cosine similarity reranking."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    Arrays,
    matrix_to_binary_array,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from termloom.llm.bucket_links import (
    BLOCK_ITEMS,
    CORE,
    OUTSIDE,
    RIM,
    assign_row_components,
    deduplicate_items,
    link_items,
    find_shared_buckets,
    assign_hubs,
)
from termloom.llm.quantisation import HammingIndex, fit_index
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

_CHUNK_VALUES = 1 << 17
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class CosineSearch:
    """Configuration for the cosine similarity search.

    :param recall: the target recall for pairs exactly at the threshold, used to size the hash tables.
    :param fit_rows: the maximum number of vectors, sampled by hash, used to learn the codes. All vectors are indexed.
    :param bucket_size: the mean number of vectors per bucket, which sets the length of the table keys.
    :param block_items: the maximum number of vectors on one side of a comparison. Larger buckets span several tasks.
    """

    threshold: float = 0.9
    recall: float = 0.99
    fit_rows: int = 8192
    bucket_size: int = 48
    block_items: int = BLOCK_ITEMS

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: CosineSearch = CosineSearch()
) -> DataFrame:
    """Cluster rows by ``embedding`` and return each row's ``vec_id``, ``n_links``, ``component_id`` and ``kept`` flag.

    Vectors are linked if their double-precision cosine similarity is at least the threshold, and the minimum
    id of each component is kept. Vectors that are null, empty, zero, or contain null or non-finite values are
    never linked, nor are pairs with different dimensions. Repeated rows count as exact duplicates,
    rows with a null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    vectors = _select_vectors(embeddings)
    rows = materialize(
        _map_vectors(
            vectors, _with_digest, "id long, digest binary, content array<double>"
        )
    )
    items, metrics = store_with_metrics(deduplicate_items(rows), n_items="count(1)")
    sample = (
        items.orderBy("digest")
        .limit(config.fit_rows)
        .select("content")
        .toArrow()["content"]
        .combine_chunks()
    )
    key_bits = max(1, round(math.log2(max(metrics["n_items"], 1) / config.bucket_size)))
    index = fit_index(
        _build_training_matrix(sample), key_bits, config.threshold, config.recall
    )

    schema = "item long, copies long, n_bytes long, code binary, buckets array<long>"
    encoded = materialize(
        _map_vectors(
            items.drop("digest"), partial(_encode_vectors, index=index), schema
        )
    )
    buckets = materialize(
        find_shared_buckets(
            encoded.select("item", F.explode("buckets").alias("bucket"))
        )
    )

    def meets_threshold(tile: pa.Array, left: slice, right: slice) -> np.ndarray:
        return _pairwise_cosine_similarity(tile[left], tile[right]) >= config.threshold

    candidates = assign_hubs(buckets, encoded, index.radius, config.block_items)
    contents = items.select("item", "content")
    zone_fn = partial(_assign_zones_by_angle, threshold=config.threshold)
    links = link_items(
        candidates,
        encoded,
        contents,
        index.radius,
        meets_threshold,
        zone_fn,
        config.block_items,
    )
    clusters = assign_row_components(rows, items, links).toDF(
        "vec_id", "n_links", "component_id"
    )
    release_materialized(items, encoded, buckets)
    return clusters.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.9,
    n_queries: int = 2000,
) -> float:
    """Estimate the recall of ``results`` by brute-force search of ``n_queries`` hash-sampled rows against all rows.

    There are no false positives, so comparing link counts is sufficient. Recall is 1 if there are no true links.
    """
    vectors = _select_vectors(embeddings)
    queries = vectors.join(
        results.select(F.col("vec_id").alias("id"), "n_links").distinct(), "id"
    )
    queries = queries.orderBy(F.xxhash64("id")).limit(n_queries).toArrow()
    query_vectors = queries["content"].combine_chunks()

    def count_matches(chunk: pa.RecordBatch) -> Arrays:
        return [
            [
                int(
                    (
                        _pairwise_cosine_similarity(query_vectors, chunk["content"])
                        >= threshold
                    ).sum()
                )
            ]
        ]

    n_matches = (
        _map_vectors(vectors, count_matches, "n long").agg(F.sum("n")).first()[0] or 0
    )
    n_true_links = n_matches - int(_is_valid_vector(query_vectors).sum())
    return (
        int(queries["n_links"].to_numpy().sum()) / n_true_links if n_true_links else 1.0
    )


def _select_vectors(embeddings: DataFrame) -> DataFrame:
    columns = F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast(
        "array<double>"
    ).alias("content")
    return embeddings.select(*columns).filter(F.col("id").isNotNull())


def _map_vectors(df: DataFrame, function, schema: str) -> DataFrame:
    return map_chunks(
        df, function, schema, sized_by="content", chunk_size=_CHUNK_VALUES
    )


def _with_digest(chunk: pa.RecordBatch) -> Arrays:
    values, offsets = _flatten_vectors(chunk["content"])
    spans = zip(offsets, offsets[1:], _is_valid_vector(chunk["content"]))
    digests = [
        xxhash.xxh3_128_digest(values[start:end].tobytes()) if is_valid else None
        for start, end, is_valid in spans
    ]
    return [chunk["id"], digests, chunk["content"]]


def _encode_vectors(chunk: pa.RecordBatch, index: HammingIndex) -> Arrays:
    bits = index.bits(_normalise_vectors(chunk["content"], len(index.centre)))
    buckets = index.buckets(bits)
    return [
        chunk["item"],
        chunk["copies"],
        8 * _lengths(chunk["content"]),
        matrix_to_binary_array(np.packbits(bits, axis=1)),
        to_list_array(buckets.ravel(), np.arange(len(chunk) + 1) * buckets.shape[1]),
    ]


def _build_training_matrix(sample: pa.Array) -> np.ndarray:
    """Normalise the sample at its most common dimension, falling back to an identity matrix if it is empty."""
    return (
        _normalise_vectors(sample, np.bincount(_lengths(sample)).argmax())
        if len(sample)
        else np.eye(64)
    )


def _assign_zones_by_angle(
    witnesses: pa.Array, vectors: pa.Array, threshold: float
) -> np.ndarray:
    """Assign each vector a zone by its angle to the centroid of the pivots (``witnesses``).

    The core radius is half the threshold angle, and the rim extends one full threshold angle beyond it.
    """
    cosines = _pairwise_cosine_similarity(
        vectors, pa.array([_build_training_matrix(witnesses).sum(0)])
    )[:, 0]
    radius = math.acos(threshold) / 2
    is_core = cosines > math.cos(radius) + _ROUNDING_MARGIN
    is_outside = cosines < math.cos(3 * radius) - _ROUNDING_MARGIN
    return np.select([is_core, is_outside], [CORE, OUTSIDE], RIM)


def _pairwise_cosine_similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return the cosine similarity matrix, with 0 where dimensions differ or a vector is invalid."""
    left_dims = _lengths(left)
    right_dims = _lengths(right)
    cosines = np.zeros((len(left), len(right)))
    for dim in np.intersect1d(left_dims[left_dims > 0], right_dims):
        rows = np.flatnonzero(left_dims == dim)
        columns = np.flatnonzero(right_dims == dim)
        cosines[np.ix_(rows, columns)] = (
            _normalise_vectors(left.take(rows), dim)
            @ _normalise_vectors(right.take(columns), dim).T
        )
    return cosines


def _normalise_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """Resize vectors to ``width`` dimensions and L2-normalise them. Invalid vectors become zero.

    Shorter vectors are zero-padded, and longer ones are folded by summing values at the same index modulo ``width``.
    """
    values, offsets = _flatten_vectors(vectors)
    row_ids = offsets_to_segment_ids(offsets)
    is_valid = _is_valid_vector(vectors)
    values = np.where(is_valid[row_ids], values, 0)
    # Scale by the maximum absolute value first to avoid overflow and underflow when squaring.
    max_abs = np.where(is_valid, 0.0, 1.0)
    np.maximum.at(max_abs, row_ids, np.abs(values))
    flat_indices = (
        row_ids * width
        + concat_ranges(np.zeros(len(vectors), np.int64), np.diff(offsets)) % width
    )
    matrix = np.bincount(
        flat_indices, values / max_abs[row_ids], len(vectors) * width
    ).reshape(-1, width)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _is_valid_vector(vectors: pa.Array) -> np.ndarray:
    values, offsets = _flatten_vectors(vectors)
    n_nonfinite, n_nonzero = (
        np.diff(lengths_to_offsets(mask)[offsets])
        for mask in (~np.isfinite(values), values != 0)
    )
    return (n_nonfinite == 0) & (n_nonzero > 0)


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return vectors.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        _lengths(vectors)
    )


def _lengths(vectors: pa.Array) -> np.ndarray:
    return vectors.value_lengths().fill_null(0).to_numpy()
