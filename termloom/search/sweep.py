"""Exact top-k retrieval for many requests without shuffling their matches.

Documents are stored in blocks ordered by id, and each task scores a few blocks for many requests.
Each request has a score threshold (``floor``), and a task stops scanning a posting list once no unseen
document can reach it (Fagin, Lotem and Naor 2003). The initial threshold comes from each term's
highest-weight postings across the corpus, so the more blocks there are, the less of each is scanned.

Blocks are searched in waves. After each wave, the score of a request's k-th hit becomes the threshold
that later documents must exceed, so a wave adds only a few rows per request. Waves grow fourfold,
or faster if they produce few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.functions.scores import (
    SCORE_DECIMALS,
    TIE_MARGIN,
    score_sort_keys,
    round_score,
)
from termloom.plans.blocks import (
    Block,
    pack_vector_blocks,
    pack_posting_lists,
    block_count,
    bundle_blocks,
    chunk_by_cost,
    cross_blocks,
    partition_entries,
    argsort_groups,
    map_blocks,
    concat_ranges,
    remap_token_ids,
)
from termloom.plans.joins import lookup_tokens
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize, store_with_metrics, release_materialized

_WAVE_GROWTH = 4

# Reading past the required depth tightens the bounds, which saves more lookups than it costs.
_READ_AHEAD = 2

# Tokens searched deeper than this provide no initial threshold and rely on the waves to establish one.
_CHAMPION_LIST_SIZE = 32

# Approximate size of an entry in an uncompressed block. A bundle has the size budget of one such block.
_ENTRY_BYTES = 24

_FILTER_SLOTS_PER_POSTING = 8


def score_with_block_sweep(
    terms: DataFrame, postings: DataFrame, token_stats: DataFrame, headroom: float = 1.0
) -> DataFrame | None:
    """Return ``request, doc_id, doc_rank`` for each request's documents up to its last guaranteed (``sure``) hit.

    Returns None if a depth, boost or weight is null, negative or non-finite, since that invalidates the bounds.

    :param terms: ``request, token, depth, boost``.
    :param postings: ``token, doc_id, weight, sure``.
    :param token_stats: ``token, df, deepest`` for the tokens in ``terms``; ``deepest`` is the token's maximum depth.
    :param headroom: if above 1, also return multi-term matches that could become hits when boosted by this factor.
    """
    spark = terms.sparkSession
    if not terms.filter(
        f"{_invalid_value_expr('boost')} OR {_invalid_value_expr('depth')}"
    ).isEmpty():
        return None
    numbered_tokens = token_stats.select(
        "token", "df", "deepest", F.monotonically_increasing_id().alias("code")
    )
    token_codes, champion_metrics = store_with_metrics(
        numbered_tokens, size=f"int(least(max(deepest), {_CHAMPION_LIST_SIZE}))"
    )
    encoded_postings = lookup_tokens(
        postings, token_codes.select("token", "df", "code"), counted=True
    ).selectExpr("doc_id AS id", "code AS token", "weight", "sure IS TRUE AS sure")
    stored_postings, posting_metrics = store_with_metrics(
        encoded_postings,
        n="count(*)",
        n_odd=f"count_if({_invalid_value_expr('weight')})",
    )
    if posting_metrics["n_odd"]:
        release_materialized(token_codes, stored_postings)
        return None

    packed = pack_posting_lists(
        stored_postings, block_count(spark, posting_metrics["n"])
    )
    blocks, block_metrics = store_with_metrics(
        packed, last="max(number)", n_bytes="max(length(block))"
    )
    n_blocks = block_metrics["last"] + 1
    release_materialized(stored_postings)
    lower_bounds = materialize(
        _with_weight_lower_bounds(token_codes, blocks, champion_metrics["size"])
    )
    request_vectors, request_metrics = store_with_metrics(
        _build_request_vectors(lookup_tokens(terms, lower_bounds), n_blocks),
        n="sum(size(entries))",
        n_hits=f"sum(least(depth, {_CHAMPION_LIST_SIZE}))",
    )
    schema = (
        StructType()
        .add("request", request_vectors.schema["id"].dataType)
        .add("doc_id", stored_postings.schema["id"].dataType)
    )
    schema.add("doc_rank", "double").add("sure", "boolean").add("depth", "long").add(
        "may_rise", "boolean"
    )
    release_materialized(token_codes, lower_bounds)

    hits = None
    start = 0
    end = 1
    n_cores = spark.sparkContext.defaultParallelism
    while start < n_blocks:
        estimated_entries = (end - start) * block_metrics["n_bytes"] // _ENTRY_BYTES
        n_bundles = min(end - start, block_count(spark, estimated_entries, n_cores))
        wave = bundle_blocks(
            blocks.filter(F.col("number").between(start, end - 1)), n_bundles
        )
        entries = partition_entries(
            _update_score_thresholds(request_vectors, hits),
            block_count(spark, request_metrics["n"], n_cores / n_bundles),
        )
        request_blocks = pack_vector_blocks(
            entries, ["depth", "floor", "last_tie", "later_floor"]
        )
        previous_hits = hits
        candidates = cross_blocks(
            request_blocks, wave, _block_candidates, schema, headroom=headroom
        )
        combined = (
            candidates
            if previous_hits is None
            else previous_hits.select(*candidates.columns).union(candidates)
        )
        hits = materialize(_limit_to_depth(combined, headroom))
        start, end = end, _next_wave_end(
            start, end, n_blocks, request_metrics["n_hits"] / max(1, candidates.count())
        )
        release_materialized(
            wave,
            request_blocks,
            candidates,
            *([] if previous_hits is None else [previous_hits]),
        )
    release_materialized(request_vectors, blocks)
    return hits.select("request", "doc_id", "doc_rank")


def _invalid_value_expr(name: str) -> str:
    return f"({name} >= 0 AND {name} < double('inf')) IS NOT TRUE"


def _next_wave_end(
    start: int, end: int, n_blocks: int, hits_per_candidate: float
) -> int:
    """Return the next wave's end, targeting a few candidates per requested hit at the previous wave's rate."""
    next_end = max(
        _WAVE_GROWTH * end, end + int(_WAVE_GROWTH * hits_per_candidate * (end - start))
    )
    return n_blocks if 2 * next_end >= n_blocks else next_end


def _build_champion_lists(held: Block, size: int) -> pa.RecordBatch:
    """Return the ``size`` highest-weight postings of ``sure`` documents for each posting list in a block."""
    indices = held.by_weight[held.sure[held.row[held.by_weight]]]
    lengths = np.bincount(held.token[indices])
    indices = indices[
        concat_ranges(np.cumsum(lengths) - lengths, np.minimum(lengths, size))
    ]
    token_codes = held.vocabulary.take(held.token[indices])
    return pa.record_batch(
        {
            "code": token_codes,
            "weight": held.weight[indices],
            "number": np.full(len(indices), held.number),
        }
    )


def _with_weight_lower_bounds(
    token_codes: DataFrame, blocks: DataFrame, size: int
) -> DataFrame:
    """Add ``proven``, the weight of each token's k-th highest ``sure`` posting, where k is ``deepest``.

    It is null if the champion list has fewer than k postings. Also adds that posting's block
    (``last_block``) and the next higher weight in the list (``heavier``).
    """
    block_champions = map_blocks(
        blocks,
        _build_champion_lists,
        "code bigint, weight double, number bigint",
        size=size,
    )
    top_postings = top_k_per_group(
        block_champions, ["code"], [F.desc("weight"), "number"], size
    )
    champion_lists = top_postings.groupBy("code").agg(
        F.expr("sort_array(collect_list(struct(position, weight, number))) AS head")
    )
    kth_posting = f"get(head, int(least(deepest, {size + 1})) - 1)"
    return token_codes.join(champion_lists, "code", "left").selectExpr(
        "token",
        "df",
        "code",
        f"{kth_posting}.weight AS proven",
        f"{kth_posting}.number AS last_block",
        f"array_min(filter(head.weight, weight -> weight > {kth_posting}.weight)) AS heavier",
    )


def _build_request_vectors(terms: DataFrame, n_blocks: int) -> DataFrame:
    """Build one row per request, with its terms as ``entries`` and their highest score lower bound as ``floor``.

    Documents after block ``last_tie`` lose ties to those that set the bound, so they must reach ``later_floor``.
    This holds only if the bound's higher-weight documents, which may be in any block, cannot tie with it themselves.
    """
    may_tie = f"boost * heavier * (1 - 1e-12) <= boost * proven + {TIE_MARGIN}D"
    lower_bound = f"struct(coalesce(boost * proven, -1D) AS rank, if({may_tie}, {n_blocks}, last_block) AS last_tie)"
    requests = terms.groupBy(F.col("request").alias("id")).agg(
        F.expr("bigint(max(depth)) AS depth"),
        F.expr(
            "sort_array(collect_list(struct(code AS token, double(boost) AS boost))) AS entries"
        ),
        # A term's bound is only guaranteed to be valid if the term has the request's full depth.
        F.expr(f"max(struct(depth, {lower_bound} AS proof)).proof AS proof"),
    )
    return requests.select(
        "id",
        "depth",
        "entries",
        (F.col("proof.rank") * (1 - 1e-12) - TIE_MARGIN).alias("floor"),
        F.coalesce("proof.last_tie", F.lit(n_blocks)).alias("last_tie"),
        _next_score_threshold(F.col("proof.rank")).alias("later_floor"),
    )


def _next_score_threshold(score: Column) -> Column:
    """Return a lower bound on all scores that round higher than ``score``."""
    return round_score(score) * (1 - 1e-12) + 0.499 * 10.0**-SCORE_DECIMALS


def _limit_to_depth(candidates: DataFrame, headroom: float) -> DataFrame:
    rank_window = Window.partitionBy("request").orderBy(
        *score_sort_keys("doc_rank", "doc_id")
    )
    n_ahead = F.count_if("sure").over(
        rank_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranked = candidates.withColumn("n_ahead", n_ahead)
    if headroom == 1:
        return ranked.filter("n_ahead < depth")
    cutoff_score = F.expr("min(if(n_ahead < depth, doc_rank, NULL))").over(
        Window.partitionBy("request")
    )
    can_reach_cutoff = F.col("may_rise") & (
        F.col("doc_rank") * headroom >= cutoff_score - TIE_MARGIN
    )
    return ranked.withColumn("within_reach", can_reach_cutoff).filter(
        "n_ahead < depth OR within_reach"
    )


def _update_score_thresholds(
    request_vectors: DataFrame, hits: DataFrame | None
) -> DataFrame:
    """Raise each request's threshold using its current k-th hit.

    Later documents have higher ids and lose ties, so their scores must round higher than that hit's.
    """
    if hits is None:
        return request_vectors
    kth_hits = hits.filter("sure AND n_ahead = depth - 1").selectExpr(
        "request AS id", "doc_rank"
    )
    threshold = F.greatest("floor", _next_score_threshold(F.col("doc_rank")))
    return (
        request_vectors.join(kth_hits, "id", "left")
        .withColumn("floor", threshold)
        .drop("doc_rank")
    )


def _block_candidates(
    asked: Block, held: Block, headroom: float
) -> Iterator[pa.RecordBatch]:
    """Return a block's top documents, using the score thresholds that apply to that block."""
    thresholds = np.maximum(
        asked.floor, np.where(held.number > asked.last_tie, asked.later_floor, -1)
    )
    return _top_hits_in_block(
        Block(**vars(asked) | {"floor": thresholds}), held, headroom
    )


def _top_hits_in_block(
    asked: Block, held: Block, headroom: float
) -> Iterator[pa.RecordBatch]:
    """Yield the documents in ``held`` that reach the threshold of each request in ``asked``, up to its depth.

    Also includes multi-term matches that could reach the threshold when boosted by ``headroom``.
    """
    n_docs = len(held.id)
    docs = held.row[held.by_weight]
    weights = held.weight[held.by_weight]
    list_offsets = np.append(0, np.cumsum(np.bincount(held.token)))
    request, boost, token = _competitive_terms(
        asked, remap_token_ids(asked, held), weights[list_offsets[:-1]], headroom
    )
    start = list_offsets[token]
    length = np.diff(list_offsets)[token]

    # A single posting list with enough ``sure`` documents gives a lower bound on the k-th score.
    thresholds = asked.floor.copy()
    bounding_terms = np.flatnonzero(boost * weights[start] > asked.floor[request])
    sure_positions = np.flatnonzero(np.append(held.sure.take(docs), True))
    kth_position = sure_positions.take(
        np.searchsorted(sure_positions, start[bounding_terms])
        + asked.depth[request[bounding_terms]]
        - 1,
        mode="clip",
    )
    has_k_hits = kth_position < start[bounding_terms] + length[bounding_terms]
    bounding_terms = bounding_terms[has_k_hits]
    kth_position = kth_position[has_k_hits]
    np.maximum.at(
        thresholds,
        request[bounding_terms],
        boost[bounding_terms] * weights[kth_position] * (1 - 1e-12) - TIE_MARGIN,
    )

    is_boostable = (np.bincount(request, minlength=len(thresholds)) > 1) & (
        headroom > 1
    )
    min_scores = np.where(
        is_boostable,
        np.minimum(thresholds, (thresholds - TIE_MARGIN) / headroom),
        thresholds,
    )
    n_read = _read_depths(request, boost, start, length, weights, min_scores)
    active_terms = np.flatnonzero(n_read)
    fully_read = n_read == length
    # Skip postings with the same weight as the first unread one, since they do not tighten the bound.
    n_read = _tier_starts(weights, list_offsets)[start + n_read] - start
    unread_bound = np.where(
        fully_read, 0, boost * weights.take(start + n_read, mode="clip")
    )
    required_gain = min_scores - np.bincount(request, unread_bound, len(thresholds))
    posting_keys = (held.token * np.int64(n_docs) + held.row)[held.by_token]
    posting_weights = held.weight[held.by_token]
    bitmap, bitmap_offsets = _build_membership_filter(held)

    for terms in (
        active_terms[chunk]
        for chunk in chunk_by_cost(n_read[active_terms], request[active_terms])
    ):
        term = np.repeat(terms, n_read[terms])
        position = concat_ranges(start[terms], n_read[terms])
        order, group_starts = argsort_groups(request[term] * n_docs + docs[position])
        term, position = term[order], position[order]
        term_scores = boost[term] * weights[position]
        from_full_list = fully_read[term]
        is_competitive = (
            np.add.reduceat(term_scores - unread_bound[term], group_starts)
            >= required_gain[request[term[group_starts]]]
        )
        requests, candidate_docs = (
            request[term[group_starts[is_competitive]]],
            docs[position[group_starts[is_competitive]]],
        )
        scores = np.add.reduceat(term_scores * from_full_list, group_starts)[
            is_competitive
        ]
        n_matched = np.add.reduceat(from_full_list, group_starts)[is_competitive]

        partly_read = terms[~fully_read[terms]]
        first, end = (
            np.searchsorted(requests, request[partly_read], side)
            for side in ("left", "right")
        )
        for chunk in chunk_by_cost(end - first):
            n = end[chunk] - first[chunk]
            term = np.repeat(partly_read[chunk], n)
            candidate = concat_ranges(first[chunk], n)
            possible_matches = np.flatnonzero(
                bitmap[
                    np.repeat(bitmap_offsets[token[partly_read[chunk]]], n)
                    + candidate_docs[candidate]
                ]
            )
            term = term[possible_matches]
            candidate = candidate[possible_matches]
            lookup_keys = token[term] * n_docs + candidate_docs[candidate]
            key_positions = np.searchsorted(posting_keys[:-1], lookup_keys)
            matches = np.flatnonzero(posting_keys[key_positions] == lookup_keys)
            np.add.at(
                scores,
                candidate[matches],
                boost[term[matches]] * posting_weights[key_positions[matches]],
            )
            np.add.at(n_matched, candidate[matches], 1)

        within_headroom = (
            is_boostable[requests] & (n_matched > 1) & (scores >= min_scores[requests])
        )
        sure = held.sure[candidate_docs]
        depths = asked.depth[requests]
        top = np.flatnonzero(within_headroom | (scores >= thresholds[requests]))
        top = top[
            np.lexsort((-np.rint(scores[top] * 10.0**SCORE_DECIMALS), requests[top]))
        ]
        n_ahead = np.cumsum(sure[top]) - sure[top]
        top = top[
            within_headroom[top]
            | (
                n_ahead - n_ahead[np.searchsorted(requests[top], requests[top])]
                < depths[top]
            )
        ]
        keys = {
            "request": asked.id.take(requests[top]),
            "doc_id": held.id.take(candidate_docs[top]),
        }
        values = {
            "doc_rank": scores,
            "sure": sure,
            "depth": depths,
            "may_rise": within_headroom,
        }
        yield pa.record_batch(
            keys | {name: column[top] for name, column in values.items()}
        )


def _tier_starts(weights: np.ndarray, list_offsets: np.ndarray) -> np.ndarray:
    """Map each position in the sorted posting lists, plus the end, to the start of its equal-weight run in its list."""
    is_tier_start = np.concatenate([[True], weights[1:] != weights[:-1], [True]])
    is_tier_start[list_offsets] = True
    starts = np.flatnonzero(is_tier_start)
    return np.repeat(starts, np.diff(starts, append=len(is_tier_start)))


def _build_membership_filter(held: Block) -> tuple[np.ndarray, np.ndarray]:
    """Build an approximate membership filter, returned as a bitmap and an offset per token.

    A document can contain a token only if the bitmap is set at the token's offset plus the document's row.
    """
    n_slots = _FILTER_SLOTS_PER_POSTING * len(held.row)
    offsets = np.random.default_rng(0).integers(n_slots, size=len(held.vocabulary))
    bitmap = np.zeros(n_slots + len(held.id), bool)
    bitmap[offsets[held.token] + held.row] = True
    return bitmap, offsets


def _competitive_terms(
    asked: Block, tokens: np.ndarray, max_weights: np.ndarray, headroom: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the request, boost and token of each term present in the block.

    Requests whose score upper bound cannot reach their threshold are pruned.
    """
    present = np.flatnonzero(tokens >= 0)
    request = asked.row[present]
    upper_bounds = np.bincount(
        request, asked.boost[present] * max_weights[tokens[present]], len(asked.floor)
    ) * (1 + 1e-12)
    min_scores = asked.floor if headroom == 1 else (asked.floor - TIE_MARGIN) / headroom
    competitive = present[(upper_bounds >= min_scores)[request]]
    return asked.row[competitive], asked.boost[competitive], tokens[competitive]


def _read_depths(
    request: np.ndarray,
    boost: np.ndarray,
    start: np.ndarray,
    length: np.ndarray,
    weights: np.ndarray,
    floor: np.ndarray,
) -> np.ndarray:
    """Return how many of each term's top postings to read so that every unseen document scores below ``floor``."""
    n_read = np.zeros(len(floor), np.int64)
    terms = np.arange(len(request))
    depth = 0
    while len(terms := terms[length[terms] > depth]):
        upper_bounds = np.bincount(
            request[terms], boost[terms] * weights[start[terms] + depth], len(floor)
        )
        terms = terms[(upper_bounds >= floor)[request[terms]]]
        depth = max(1, 2 * depth)
        n_read[request[terms]] = _READ_AHEAD * depth
    return np.minimum(n_read[request], length)
