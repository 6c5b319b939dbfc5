"""Removing long repeated passages, found as the repeated paths of a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. A node is a junction
unless all texts pass through it the same way, and the texts are cut at junctions into nonbranching
paths. An edge lies on exactly one such path, so a window repeats if and only if its path does.
Whether a path repeats is decided on the words found at its source coordinates, not on graph hashes.

Most text never enters the graph. Equal windows have the same minimiser, the smallest hash among their
shorter runs of words, so a window whose minimiser occurs once is unique. That screen loses nothing.
The rest is packed into bundles, and all places of a node or path in a bundle travel as one row, so a
passage that millions of texts share makes a few rows per bundle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import bind
from termloom.llm.batches import (
    Arrays,
    to_list_array,
    map_chunks,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from termloom.llm.rows import join_as_struct, row_key
from termloom.llm.text_statistics import WORD_PATTERN, words
from termloom.llm.words import (
    combine,
    reduce_sliding_windows,
    split_words,
    find_window_starts,
    hash_words,
)
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, release_materialized
from termloom.plans.sizing import ensure_parallelism

WINDOW_WORDS = 35

_BUNDLE_BYTES = 1 << 20


def find_repeated_spans(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row: ``doc_id``, its repeated ``spans`` of word numbers, ``n_removed`` words in them, and the ``kept_text``.

    A word is in a span if a window that covers it also starts anywhere else, in the same text or
    another; no occurrence is spared. Spans count from 0 and do not include their end. Null text stays
    null, and texts shorter than a window lose nothing. Repeated rows repeat each other, null ids
    are like any other, other columns are ignored, and an empty table gives no rows.
    """
    rows, found = join_as_struct(
        documents.select("doc_id", "text"),
        row_key("text"),
        _find_spans_by_text(documents, window),
    )
    return rows.select(
        "doc_id",
        F.coalesce(found["spans"], F.array()).alias("spans"),
        F.coalesce(found["n_removed"], F.lit(0)).alias("n_removed"),
        _remove_spans(found["spans"]).alias("kept_text"),
    )


def remove_repeated_spans(
    documents: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """The documents with all their columns and their ``kept_text`` as text. Those that lose every word are dropped."""
    rows, found = join_as_struct(
        documents, row_key("text"), _find_spans_by_text(documents, window)
    )
    rows = rows.filter(found.isNull() | (found["n_removed"] < F.size(words("text"))))
    return rows.withColumn("text", _remove_spans(found["spans"])).drop(found)


def _find_spans_by_text(documents: DataFrame, window: int) -> DataFrame:
    """``key``, ``spans`` and ``n_removed`` for the texts that have a repeated window."""
    if window < 2:
        raise ValueError(f"A window needs at least two words, not {window}")
    texts = documents.select(row_key("text").alias("key"), "text").filter(
        F.col("text").isNotNull()
    )
    sources = _find_candidate_passages(texts, window)
    distinct = sources.groupBy("digest").agg(
        F.count("*").alias("copies"), F.first("text").alias("text")
    )
    bundles = _bundle_passages(distinct)
    paths = _find_nonbranching_paths(bundles, window)

    repeated = materialize(
        paths.groupBy("spelling")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    marks = (
        lookup_join(paths, repeated, "spelling", "left_semi")
        .groupBy("bundle")
        .agg(_all("starts"), _all("ends"))
    )
    marks = bundles.select("bundle", "digests", "n_words").join(marks, "bundle")
    stretches = _map_bundles(
        marks,
        _merge_spans_by_passage,
        "digest binary, stretches array<struct<start int, end int>>",
    )
    located = lookup_join(
        sources.select("key", "offset", "digest"), stretches, "digest"
    )
    located = located.select("key", "offset", F.inline("stretches"))
    span = _span(
        F.col("offset") + F.col("start"), F.col("offset") + F.col("end") + (window - 1)
    )
    spans = located.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))
    spans = spans.withColumn("spans", _merged(F.col("spans")))
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    spans = materialize(spans.withColumn("n_removed", n_removed))
    release_materialized(sources, bundles, paths, repeated)
    return spans


def _find_candidate_passages(texts: DataFrame, window: int) -> DataFrame:
    """The stretches of windows whose minimiser occurs twice: ``key``, word ``offset``, ``text`` and its ``digest``."""
    schema = f"key {texts.schema['key'].dataType.simpleString()}, minimiser long, n_seen int, start int, end int"
    seeds = materialize(
        map_chunks(
            ensure_parallelism(texts),
            partial(_find_minimiser_runs, window=window),
            schema,
        )
    )
    repeated = materialize(
        seeds.groupBy("minimiser")
        .agg(F.sum("n_seen").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    suspects = lookup_join(seeds.drop("n_seen"), repeated, "minimiser", "left_semi")
    suspects = materialize(
        suspects.groupBy("key").agg(_merge_adjacent_spans().alias("stretches"))
    )
    release_materialized(seeds, repeated)

    def passage(stretch: Column) -> Column:
        covered = F.slice(
            "words",
            stretch["start"] + 1,
            stretch["end"] - stretch["start"] + (window - 1),
        )
        return F.struct(
            stretch["start"].alias("offset"), F.concat_ws(" ", covered).alias("text")
        )

    rows = texts.join(suspects.hint("shuffle_hash"), "key").withColumn(
        "words", words("text")
    )
    # The word count is a second use of the words, which keeps them from being split anew for each stretch.
    rows = rows.select(
        "key", F.inline(F.when(F.size("words") > 0, F.transform("stretches", passage)))
    )
    sources = materialize(
        rows.withColumn("digest", F.unhex(F.substring(F.sha2("text", 256), 1, 32)))
    )
    release_materialized(suspects)
    return sources


def _bundle_passages(passages: DataFrame) -> DataFrame:
    """Rows of many passages each. From here on, a place is the number of a word within its ``bundle``."""

    def pack(chunk: pa.RecordBatch) -> Arrays:
        columns = (
            chunk["digest"],
            chunk["copies"],
            chunk["text"],
            np.diff(split_words(chunk["text"]).bounds),
        )
        return [to_list_array(column, np.array([0, len(chunk)])) for column in columns]

    schema = "digests array<binary>, copies array<long>, texts array<string>, n_words array<int>"
    packed = map_chunks(passages, pack, schema, chunk_size=_BUNDLE_BYTES)
    return materialize(packed.withColumn("bundle", F.monotonically_increasing_id()))


def _map_bundles(
    bundles: DataFrame, function: Callable[[pa.RecordBatch], Arrays], schema: str
) -> DataFrame:
    return map_chunks(bundles, function, schema, sized_by="digests", chunk_size=1)


def _find_nonbranching_paths(bundles: DataFrame, window: int) -> DataFrame:
    """The passages cut at the junctions: per bundle and ``spelling``, its ``copies``, ``starts`` and ``ends``."""
    schema = (
        "node long, least_turn long, greatest_turn long, bundle long, places array<int>"
    )
    visits = _map_bundles(bundles, partial(_group_node_visits, window=window), schema)
    nodes = visits.groupBy("node").agg(
        (F.min("least_turn") != F.max("greatest_turn")).alias("branches")
    )
    junctions = materialize(nodes.filter("branches").select("node"))
    cuts = lookup_join(
        visits.select("node", "bundle", "places"),
        junctions.hint("shuffle_hash"),
        "node",
        "left_semi",
    )
    with_cuts = bundles.join(
        cuts.groupBy("bundle").agg(_all("places")), "bundle", "left"
    )
    schema = (
        "spelling binary, copies long, bundle long, starts array<int>, ends array<int>"
    )
    paths = materialize(
        _map_bundles(with_cuts, partial(_group_paths_by_text, window=window), schema)
    )
    release_materialized(junctions)
    return paths


def _find_minimiser_runs(chunk: pa.RecordBatch, window: int) -> Arrays:
    """Runs of windows with one minimiser, and how often it occurs within the run."""
    found = split_words(chunk["text"])
    seed_words = -(-window // 3)
    seeds = reduce_sliding_windows(hash_words(found), seed_words)
    seeds_per_window = window - seed_words + 1
    text, first_word = find_window_starts(found, window)
    minimisers = reduce_sliding_windows(seeds, seeds_per_window, np.minimum)[first_word]
    firsts = find_run_starts(text, minimisers)
    n_windows = np.diff(firsts, append=len(text))
    text = text[firsts]
    first_word = first_word[firsts]
    minimisers = minimisers[firsts]
    n_seeds = n_windows + seeds_per_window - 1
    is_minimiser = seeds[concat_ranges(first_word, n_seeds)] == np.repeat(
        minimisers, n_seeds
    )
    n_seen = np.diff(lengths_to_offsets(is_minimiser)[lengths_to_offsets(n_seeds)])
    start = first_word - found.bounds[text]
    return [
        chunk["key"].take(text),
        minimisers.view(np.int64),
        n_seen,
        start,
        start + n_windows,
    ]


def _group_node_visits(bundle: pa.RecordBatch, window: int) -> Arrays:
    """Each node with the places that visit it. A turn is a hash of the edges in and out; an end counts as edge 0."""
    found = split_words(bundle["texts"].flatten())
    passage, place = find_window_starts(found, window - 1)
    nodes = reduce_sliding_windows(hash_words(found), window - 1)[place]
    edges = np.zeros(len(nodes) + 1, np.uint64)
    edges[1:-1] = combine(nodes[:-1], nodes[1:]) * (passage[:-1] == passage[1:])
    order = nodes.argsort()
    nodes = nodes[order].view(np.int64)
    turns = combine(edges[:-1], edges[1:])[order].view(np.int64)
    firsts = find_run_starts(nodes)
    extremes = np.minimum.reduceat(turns, firsts), np.maximum.reduceat(turns, firsts)
    return [
        nodes[firsts],
        *extremes,
        *_group_bundle_positions(bundle, firsts, place[order]),
    ]


def _group_paths_by_text(bundle: pa.RecordBatch, window: int) -> Arrays:
    """Each path between two cuts, known by the words that its passage has there, with all places that spell it."""
    found = split_words(bundle["texts"].flatten())
    last_nodes = found.bounds[1:] - (window - 1)
    cuts = np.unique(
        np.concatenate(
            [found.bounds[:-1], bundle["places"].flatten().to_numpy(), last_nodes]
        )
    )
    starts = np.setdiff1d(cuts, last_nodes)
    ends = np.setdiff1d(cuts, found.bounds)
    data = found.data.tobytes()
    extents = zip(
        found.starts[starts].tolist(), found.ends[ends + (window - 2)].tolist()
    )
    spellings = pa.array(
        [xxhash.xxh3_128_digest(data[a:b]) for a, b in extents]
    ).dictionary_encode()
    order = spellings.indices.to_numpy().argsort()
    firsts = find_run_starts(spellings.indices.to_numpy()[order])
    starts = starts[order]
    ends = ends[order]
    copies = bundle["copies"].flatten().to_numpy()[np.searchsorted(last_nodes, starts)]
    return [
        spellings.dictionary,
        np.add.reduceat(copies, firsts),
        *_group_bundle_positions(bundle, firsts, starts, ends),
    ]


def _merge_spans_by_passage(bundle: pa.RecordBatch) -> Arrays:
    """The repeated paths of a bundle, joined where they touch, and counted from the start of their passage again."""
    starts, ends = (bundle[name].flatten().to_numpy() for name in ("starts", "ends"))
    starts, ends = np.setdiff1d(starts, ends), np.setdiff1d(ends, starts)
    bounds = lengths_to_offsets(bundle["n_words"].flatten().to_numpy())
    passage = np.searchsorted(bounds, starts, "right") - 1
    stretches = pa.StructArray.from_arrays(
        [starts - bounds[passage], ends - bounds[passage]], ["start", "end"]
    )
    firsts = find_run_starts(passage)
    return [
        bundle["digests"].flatten().take(passage[firsts]),
        to_list_array(stretches, np.append(firsts, len(passage))),
    ]


def _group_bundle_positions(
    bundle: pa.RecordBatch, firsts: np.ndarray, *places: np.ndarray
) -> Arrays:
    """For each of the groups that begin at ``firsts``, the bundle's id and the group's lists of places."""
    lists = (to_list_array(own, np.append(firsts, len(own))) for own in places)
    return [bundle["bundle"].to_numpy().repeat(len(firsts)), *lists]


def _all(lists: str) -> Column:
    return F.flatten(F.collect_list(lists)).alias(lists)


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_adjacent_spans() -> Column:
    """An aggregate that sorts disjoint ranges from ``start`` to ``end``, and joins them where they touch."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    return F.zip_with(
        F.sort_array(F.array_except(starts, ends)),
        F.sort_array(F.array_except(ends, starts)),
        _span,
    )


def _merged(spans: Column) -> Column:
    """Spans with ascending starts and ends, joined where they touch or overlap."""
    opening = F.filter(
        spans, lambda span, i: (i == 0) | (span["start"] > F.get(spans, i - 1)["end"])
    )
    closing = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (span["end"] < F.get(spans, i + 1)["start"]),
    )
    return F.zip_with(opening["start"], closing["end"], _span)


def _remove_spans(spans: Column) -> Column:
    """The text without the words of the spans. Every other word keeps the white space that followed it."""
    starts = F.concat(F.array(F.lit(0)), spans["end"])

    def between_spans(pieces: Column) -> Column:
        ends = F.concat(spans["start"], F.array(F.size(pieces)))
        return F.concat_ws(
            "",
            F.flatten(
                F.zip_with(starts, ends, lambda a, b: F.slice(pieces, a + 1, b - a))
            ),
        )

    pieces = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)
    kept = F.btrim(bind(pieces, between_spans), F.lit(" \t\n\v\f\r"))
    return F.when(spans.isNull(), F.col("text")).otherwise(kept)
