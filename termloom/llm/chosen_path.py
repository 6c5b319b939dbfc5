"""Detect near-duplicate texts by the Jaccard similarity of their word shingles, using a chosen-path join.

Each shingle set is first reduced to 128 MinHash tokens. A run starts with all sets in one bucket,
samples token positions, and partitions the bucket by the tokens at those positions. Child buckets are
split recursively until they are small or too similar to benefit, then compared by brute force.
Runs are added until a pair at the threshold shares a leaf bucket with the target probability
(Christiani, Pagh and Sivertsen, 2018). Links are verified on the full shingle sets: pairwise,
or in a large cluster by each set's distance from the cluster's consensus set.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    CHUNK_BYTES,
    Arrays,
    matrix_to_binary_array,
    split_batch,
    map_texts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_runs,
)
from termloom.llm.bucket_links import (
    BLOCK_ITEMS,
    CODE_BITS,
    CORE,
    OUTSIDE,
    RIM,
    assign_row_components,
    deduplicate_items,
    link_items,
    find_shared_buckets,
)
from termloom.llm.words import splitmix64_mix, build_shingle_sets
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

_N_TOKENS = 128
_BITS_PER_TOKEN = CODE_BITS // _N_TOKENS
_SIMILARITY_BITS = 24
_EXPECTED_DEPTH = 4
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class ChosenPathJoin:
    """Configuration for the chosen-path similarity join.

    :param recall: the minimum probability that a pair at the threshold is a candidate. It rises with similarity.
    :param leaf_size: buckets up to this size are not split further.
    :param dense_share: buckets whose mean similarity reaches this fraction of the threshold are not split either.
        A split separates fewer pairs as similarity grows, so the size limit rises smoothly towards that point.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    leaf_size: int = BLOCK_ITEMS
    dense_share: float = 0.7

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.dense_share <= 1
        ):
            raise ValueError(
                "threshold and dense_share must lie in (0, 1], and recall in (0, 1)"
            )
        if min(self.shingle_words, self.leaf_size) < 1:
            raise ValueError("shingle_words and leaf_size must be positive")

    def miss_probability(self, depth: int) -> float:
        """Return the probability that one run separates a pair at the threshold within ``depth`` splits."""
        min_samples, fraction = divmod(1 / self.threshold, 1)
        p_miss = 0.0
        for _ in range(depth):
            p_child_miss = 1 - self.threshold * (1 - p_miss)
            p_miss = p_child_miss**min_samples * (
                1 - fraction + fraction * p_child_miss
            )
        return max(p_miss, 1e-12)

    def max_code_distance(self) -> int:
        """Return the mean Hamming distance of a pair at the threshold plus five standard deviations."""
        p_mismatch = 1 - self.threshold
        mean_flips = _BITS_PER_TOKEN / 2
        variance = (
            p_mismatch * (mean_flips / 2 + mean_flips**2)
            - (p_mismatch * mean_flips) ** 2
        )
        return math.ceil(
            _N_TOKENS * p_mismatch * mean_flips + 5 * math.sqrt(_N_TOKENS * variance)
        )


def cluster_near_duplicates(
    documents: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_links`` to other rows, and ``class_id``, the minimum id in its cluster.

    A text shorter than the shingle width is a single shingle. Null, empty and blank texts are never
    linked. The threshold is inclusive. Repeated rows count as exact duplicates, rows with a null id
    are dropped, and other columns are ignored. Each id must identify a single text.
    Texts are compared without truncation, and empty input returns no rows.
    """
    documents = documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    schema = (
        "digest binary, n_bytes long, tokens binary, code binary, likeness_bits long"
    )
    sketches = map_texts(
        documents, partial(_compute_sketches, width=join.shingle_words), schema
    )
    rows = materialize(sketches.withColumnRenamed("doc_id", "id"))
    sets = materialize(deduplicate_items(rows))
    levels = _run_until_target_recall(sets, join)
    leaves = (
        reduce(lambda acc, level: acc.union(level), levels)
        .filter("is_leaf")
        .drop("is_leaf")
    )
    leaves = leaves.withColumn(
        "n_loose", F.when(F.col("hub").isNull(), F.col("size")).otherwise(0)
    )
    compare_fn = partial(
        _meets_jaccard_threshold, width=join.shingle_words, threshold=join.threshold
    )
    zone_fn = partial(
        _assign_zones_by_consensus, width=join.shingle_words, threshold=join.threshold
    )
    texts = documents.toDF("item", "content")
    links = link_items(
        leaves,
        sets,
        texts,
        join.max_code_distance(),
        compare_fn,
        zone_fn,
        join.leaf_size,
    )
    clusters = assign_row_components(rows, sets, links)
    release_materialized(sets, *levels)
    return clusters.toDF("doc_id", "n_links", "class_id")


def drop_near_duplicates(
    documents: DataFrame, join: ChosenPathJoin = ChosenPathJoin()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster from ``cluster_near_duplicates``, with all its columns."""
    canonical_ids = (
        cluster_near_duplicates(documents, join)
        .filter(F.col("doc_id") == F.col("class_id"))
        .select("doc_id")
    )
    canonical_docs = documents.join(materialize(canonical_ids), "doc_id", "left_semi")
    return canonical_docs.dropDuplicates(["doc_id"]).select(
        *(canonical_docs[f"`{name}`"] for name in documents.columns)
    )


def _run_until_target_recall(sets: DataFrame, join: ChosenPathJoin) -> list[DataFrame]:
    """Add runs until the target recall is reached, and return all their levels.

    Each run's recall is estimated conservatively from the deepest leaf.
    """
    levels = []
    n_runs = 0
    depth = _EXPECTED_DEPTH
    p_miss = 1.0
    while p_miss > 1 - join.recall:
        n_new_runs = math.ceil(
            math.log((1 - join.recall) / p_miss, join.miss_probability(depth))
        )
        new_levels = _split_recursively(sets, range(n_runs, n_runs + n_new_runs), join)
        levels = levels + new_levels
        n_runs = n_runs + n_new_runs
        depth = len(new_levels)
        p_miss *= join.miss_probability(depth) ** n_new_runs
    return levels


def _split_recursively(
    sets: DataFrame, run_numbers: range, join: ChosenPathJoin
) -> list[DataFrame]:
    """Return a materialized DataFrame of ``bucket, item, size, is_leaf, hub`` for each depth of the given runs."""
    # Two sets agree in a one-bit MinHash with probability (1 + similarity) / 2, so bit counts give the mean similarity.
    bit_biases = [
        2 * F.sum(F.getbit("likeness_bits", F.lit(bit))) / F.count("*") - 1
        for bit in range(_SIMILARITY_BITS)
    ]
    mean_similarity = sum(bias * bias for bias in bit_biases) / _SIMILARITY_BITS
    separability = 1 - mean_similarity / (join.dense_share * join.threshold)
    is_leaf = (F.count("*") * separability <= join.leaf_size).alias("is_leaf")
    hub = F.when(
        (separability <= 0) & (F.count("*") > join.leaf_size), F.min("item")
    ).alias("hub")

    min_samples, fraction = divmod(1 / join.threshold, 1)
    n_samples = int(min_samples) + (
        F.pmod(F.xxhash64("bucket"), F.lit(1 << 20)) < fraction * (1 << 20)
    ).cast("int")
    position = F.pmod(F.xxhash64("bucket", "sample"), F.lit(_N_TOKENS)).cast("int")
    child_bucket = F.xxhash64(
        "bucket", "sample", F.substring("tokens", 4 * position + 1, F.lit(4))
    ).alias("bucket")

    levels = []
    frontier = sets.withColumn("bucket", F.explode(F.lit(list(run_numbers))))
    while True:
        sampled = frontier.withColumn(
            "sample", F.explode(F.sequence(F.lit(1), n_samples))
        )
        children = find_shared_buckets(
            sampled.select(child_bucket, "item", "likeness_bits"), is_leaf, hub
        )
        level, metrics = store_with_metrics(children, n_open="count_if(NOT is_leaf)")
        levels.append(level)
        if not metrics["n_open"]:
            return levels
        frontier = level.filter(~F.col("is_leaf")).join(sets, "item")


def _compute_sketches(texts: pa.Array, width: int) -> Arrays:
    """Return each text's shingle set digest, byte length, MinHash tokens, and 4-bit and 1-bit MinHash sketches."""
    sets = build_shingle_sets(texts, width)
    shingles = np.concatenate(sets).astype(np.uint32)
    offsets = lengths_to_offsets([len(s) for s in sets])
    non_empty = np.flatnonzero(np.diff(offsets))
    tokens = np.zeros((len(texts), _N_TOKENS), np.uint32)
    if len(non_empty):
        starts = offsets[non_empty]
        multipliers = splitmix64_mix(
            np.arange(1, _N_TOKENS + 1, dtype=np.uint64)
        ).astype(np.uint32)
        tokens[non_empty] = np.transpose(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers | 1
            ]
        )
    nibbles = (splitmix64_mix(tokens.astype(np.uint64)) & np.uint64(15)).astype(
        np.uint8
    )
    return [
        [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
        pc.binary_length(texts),
        matrix_to_binary_array(tokens.view(np.uint8)),
        matrix_to_binary_array(nibbles[:, ::2] << 4 | nibbles[:, 1::2]),
        (nibbles[:, :_SIMILARITY_BITS] & 1) @ (1 << np.arange(_SIMILARITY_BITS)),
    ]


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    chunks = split_batch(
        pa.record_batch({"text": texts.fill_null("")}), "text", CHUNK_BYTES
    )
    return [s for chunk in chunks for s in build_shingle_sets(chunk["text"], width)]


def _assign_zones_by_consensus(
    witnesses: pa.Array, texts: pa.Array, width: int, threshold: float
) -> np.ndarray:
    """Assign each text a zone by its distance from the c shingles found in most of the pivots (``witnesses``).

    A set with m missing and e extra shingles has distance m + t * e, where t is the threshold. Two sets
    are linked if their distances sum to at most (1 - t) * c, so the core radius is half of that.
    A set within that radius overlaps too little to link with any set beyond (2 + 1 / t) times the radius.
    """
    shingles, counts = np.unique(
        np.concatenate(_build_shingle_sets(witnesses, width)), return_counts=True
    )
    consensus = shingles[2 * counts > len(witnesses)]
    sets = _build_shingle_sets(texts, width)
    sizes = np.array([len(s) for s in sets])
    overlaps = np.array(
        [
            (consensus.searchsorted(s, "right") - consensus.searchsorted(s)).sum()
            for s in sets
        ]
    )
    distances = len(consensus) - overlaps + threshold * (sizes - overlaps)
    radius = (1 - threshold) / 2 * len(consensus)
    return np.select(
        [distances < radius, distances > (2 + 1 / threshold) * radius + 1],
        [CORE, OUTSIDE],
        RIM,
    )


def _meets_jaccard_threshold(
    texts: pa.Array, left: slice, right: slice, width: int, threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the pairs in a tile whose exact Jaccard similarity is at least ``threshold``.

    Intersection sizes are computed by multiplying the two sides' incidence matrices over the shared shingles.
    """
    sets = _build_shingle_sets(texts, width)
    sizes = np.array([len(s) for s in sets])
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    shingles = shingles[order]
    set_ids = offsets_to_segment_ids(lengths_to_offsets(sizes))[order]
    equals_previous = np.zeros(len(shingles) + 1, bool)
    equals_previous[1:-1] = shingles[1:] == shingles[:-1]
    is_shared = equals_previous[:-1] | equals_previous[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1

    overlaps = np.zeros((len(sizes[left]), len(sizes[right])))
    for start, end in iter_runs(columns // _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - columns[start]] = 1
        overlaps += incidence[left] @ incidence[right].T
    return (
        overlaps / np.maximum(sizes[left, None] + sizes[None, right] - overlaps, 1)
        >= threshold
    )
