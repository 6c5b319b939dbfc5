"""Exact k-nearest-neighbor search over sparse unit vectors, using space linear in the input.

Uses the same bounds as ``close_pairs``, but computes dot products and verifies and ranks candidates within
each pair of blocks. A task emits only the top matches per vector, however many vectors are similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from termloom.functions.scores import SCORE_DECIMALS, TIE_MARGIN, score_sort_keys
from termloom.plans.blocks import (
    Block,
    pack_vector_blocks,
    block_count,
    chunk_by_cost,
    cross_blocks,
    partition_entries,
    argsort_groups,
    concat_ranges,
    remap_token_ids,
)
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, release_materialized

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]

_DENSE_CELLS = 1 << 22
_PENDING_PAIRS = 1 << 18


@dataclass(frozen=True)
class VectorBlocks:
    """A vector table partitioned into blocks, which are materialized in ``stored``."""

    stored: DataFrame
    id_type: DataType

    @classmethod
    def of(cls, vectors: DataFrame) -> VectorBlocks:
        """Materialize ``shape, shared`` rows into enough blocks for the block pairs to use all cores."""
        spark = vectors.sparkSession
        n_entries = vectors.agg(F.sum(F.size("shared.reach"))).first()[0] or 0
        n_blocks = block_count(
            spark, n_entries, math.sqrt(spark.sparkContext.defaultParallelism)
        )
        sorted_entries_expr = "sort_array(transform(shared, e -> struct(e.reach, e.token, e.weight))) AS entries"
        entries = partition_entries(
            vectors.selectExpr("shape AS id", sorted_entries_expr), n_blocks
        )
        blocks = pack_vector_blocks(
            entries.withColumn("reach", F.col("reach").cast("float")),
            lists_by=["reach"],
        )
        return cls(blocks, vectors.schema["shape"].dataType)

    def closest(
        self,
        k: int,
        floor: float,
        evidence: float,
        targets: VectorBlocks | None = None,
        decimals: int = SCORE_DECIMALS,
    ) -> DataFrame:
        """Materialize ``shape, other_shape, cosine`` for each vector's ``k`` nearest neighbors with cosine >= ``floor``.

        :param evidence: the minimum partial dot product needed to verify a pair. Affects performance only.
        :param targets: the vectors to search; defaults to a self-join.
        :param decimals: cosines equal to this many decimal places are tied, and the lower id ranks first.
        """
        other_blocks, join_condition = (
            (self, "number <= other_number") if targets is None else (targets, "true")
        )
        schema = (
            StructType()
            .add("shape", self.id_type)
            .add("other_shape", other_blocks.id_type)
            .add("cosine", "double")
        )
        options = {
            "k": k,
            "floor": floor,
            "evidence": evidence,
            "mutual": targets is None,
            "decimals": decimals,
        }
        local_top_k = cross_blocks(
            self.stored,
            other_blocks.stored,
            _find_nearest_in_blocks,
            schema,
            join_condition,
            **options,
        )
        neighbors = top_k_per_group(
            local_top_k,
            ["shape"],
            score_sort_keys("cosine", "other_shape", decimals=decimals),
            k,
        )
        neighbors = materialize(neighbors.drop("position"))
        release_materialized(local_top_k)
        return neighbors


def _find_nearest_in_blocks(
    own: Block,
    other: Block,
    k: int,
    floor: float,
    evidence: float,
    mutual: bool,
    decimals: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each vector's ``k`` nearest neighbors within a pair of blocks.

    Rows are sorted by id, so row indices break ties the same way ids would. In a self-join across two
    blocks, the second block's row indices are offset to follow the first's.
    """
    is_same_block = mutual and own.number == other.number
    scale = 10.0**SCORE_DECIMALS
    row_offset = len(own.size) if mutual and not is_same_block else 0
    pair_batches, n_retained, n_pending = [], 0, 0
    for rows, other_rows, cosines in _verify_candidates(
        own, other, floor, evidence, is_same_block
    ):
        meets_threshold = np.rint(cosines * scale) / scale >= floor
        pairs = (
            rows[meets_threshold],
            other_rows[meets_threshold] + row_offset,
            cosines[meets_threshold],
        )
        pair_batches += [pairs, (pairs[1], pairs[0], pairs[2])] if mutual else [pairs]
        n_pending += meets_threshold.sum()
        if n_pending > max(_PENDING_PAIRS, n_retained):
            pair_batches = [_top_k_pairs(pair_batches, k, decimals)]
            n_retained, n_pending = len(pair_batches[0][0]), 0
    if pair_batches:
        rows, other_rows, cosines = _top_k_pairs(pair_batches, k, decimals)
        ids, other_ids = (
            [pa.concat_arrays([own.id, other.id])] * 2
            if row_offset
            else (own.id, other.id)
        )
        yield pa.record_batch(
            {
                "shape": ids.take(rows),
                "other_shape": other_ids.take(other_rows),
                "cosine": cosines,
            }
        )


def _top_k_pairs(pair_batches: list[_Pairs], k: int, decimals: int) -> _Pairs:
    rows, other_rows, cosines = map(np.concatenate, zip(*pair_batches))
    order = np.lexsort((other_rows, -np.rint(cosines * 10.0**decimals), rows))
    top_k_idx = order[
        np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
    ]
    return rows[top_k_idx], other_rows[top_k_idx], cosines[top_k_idx]


def _verify_candidates(
    own: Block, other: Block, floor: float, evidence: float, is_same_block: bool
) -> Iterator[_Pairs]:
    """Yield the row indices and exact cosines of candidate pairs, densifying ``own`` vectors in batches."""
    tokens = remap_token_ids(own, other)
    width = len(other.vocabulary) + 1
    n_dense = max(1, min(len(own.size), _DENSE_CELLS // width))
    dense = np.zeros(n_dense * width)
    dense_idx = own.row % n_dense * width + tokens % width
    starts, other_starts = (
        np.append(0, np.cumsum(block.size)) for block in (own, other)
    )
    for rows, other_rows in _generate_candidates(
        own, other, tokens, floor, evidence, is_same_block
    ):
        cosines, sizes = np.empty(len(rows)), other.size[other_rows]
        for batch in np.split(
            np.arange(len(rows)), np.flatnonzero(np.diff(rows // n_dense)) + 1
        ):
            entry_slice = slice(starts[rows[batch[0]]], starts[rows[batch[-1]] + 1])
            dense[dense_idx[entry_slice]] = own.weight[entry_slice]
            for pair_idx in (batch[chunk] for chunk in chunk_by_cost(sizes[batch])):
                lengths = sizes[pair_idx]
                entry_idx = concat_ranges(other_starts[other_rows[pair_idx]], lengths)
                products = (
                    dense[
                        np.repeat(rows[pair_idx] % n_dense * width, lengths)
                        + other.token[entry_idx]
                    ]
                    * other.weight[entry_idx]
                )
                cosines[pair_idx] = np.add.reduceat(
                    products, np.cumsum(lengths) - lengths
                )
            dense[dense_idx[entry_slice]] = 0
        yield rows, other_rows, cosines


def _generate_candidates(
    own: Block,
    other: Block,
    tokens: np.ndarray,
    floor: float,
    evidence: float,
    is_same_block: bool,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted batches of row indices for the pairs that ``close_pairs.find_candidate_pairs`` would keep."""
    cutoff = floor - evidence - TIE_MARGIN
    posting_rows = other.row[other.by_reach]
    posting_weights = other.weight[other.by_reach]
    posting_norms = other.reach[other.by_reach].astype(float)
    list_lengths = np.bincount(other.token)
    list_starts = np.cumsum(list_lengths) - list_lengths

    # Prefix norms lie in [0, 1], so one ascending key supports a binary search for the cutoff in any posting list.
    search_keys = (
        np.repeat(2.0 * np.arange(len(list_lengths)), list_lengths) - posting_norms
    )
    probes = own.by_reach[((own.reach > cutoff) & (tokens >= 0))[own.by_reach]]
    scan_lengths = np.zeros(len(tokens), np.int64)
    scan_lengths[probes] = (
        np.searchsorted(search_keys, 2.0 * tokens[probes] - cutoff / own.reach[probes])
        - list_starts[tokens[probes]]
    )

    def compute_exclusive_norm(
        prefix_norm: np.ndarray, weight: np.ndarray
    ) -> np.ndarray:
        return np.sqrt(prefix_norm * prefix_norm - weight * weight + TIE_MARGIN)

    probes = np.flatnonzero(scan_lengths)
    for batch in (
        probes[chunk] for chunk in chunk_by_cost(scan_lengths[probes], own.row[probes])
    ):
        entry_idx = np.repeat(batch, scan_lengths[batch])
        posting_idx = concat_ranges(list_starts[tokens[batch]], scan_lengths[batch])
        order, group_starts = argsort_groups(
            own.row[entry_idx] * len(other.size) + posting_rows[posting_idx]
        )
        partial_scores = np.add.reduceat(
            (own.weight[entry_idx] * posting_weights[posting_idx])[order], group_starts
        )
        eligible_idx = np.flatnonzero(partial_scores >= evidence)
        entry_idx = entry_idx[order[group_starts[eligible_idx]]]
        posting_idx = posting_idx[order[group_starts[eligible_idx]]]
        residual_bound = compute_exclusive_norm(
            own.reach[entry_idx], own.weight[entry_idx]
        ) * compute_exclusive_norm(
            posting_norms[posting_idx], posting_weights[posting_idx]
        )
        rows = own.row[entry_idx]
        other_rows = posting_rows[posting_idx]
        is_candidate = (
            partial_scores[eligible_idx] + residual_bound >= floor - TIE_MARGIN
        ) & (rows < other_rows if is_same_block else True)
        if is_candidate.any():
            yield rows[is_candidate], other_rows[is_candidate]
