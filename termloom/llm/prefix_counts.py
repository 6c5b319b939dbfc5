"""Compute the exact BPE token count of every prefix of a text using dynamic programming.

Dropping the last token of an encoding gives the encoding of the remaining prefix. Therefore
``count[i] = count[i - len(last_token[i])] + 1``, where ``last_token[i]`` is derived from shorter prefixes.
Stored counts support truncation and token budget queries without running a tokenizer.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import (
    to_list_array,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_utf8_bytes,
)
from termloom.llm.pre_tokens import BYTE_LEVEL_PATTERN, pre_tokenize

_CHUNK_BYTES = 6 << 20
_NONE = -1


def count_prefix_tokens(documents: DataFrame, counter: PrefixCounter) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``prefix_counts`` for each document.

    ``prefix_counts[i]`` is the token count of the first ``i`` characters.
    Rows are processed independently without a shuffle, so duplicate rows and null ids pass through.
    Null and empty texts have the counts ``[0]``, and long texts are never truncated. Other columns are
    ignored, and empty input returns no rows.
    """
    return map_texts(
        documents,
        lambda texts: [
            pc.binary_length(texts),
            counter.prefix_counts(texts.to_pylist()),
        ],
        "n_bytes long, prefix_counts array<int>",
        _CHUNK_BYTES,
    )


def total_tokens(counts: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1).cast("long")


def tokens_in_prefix(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the text truncated to ``n_chars`` characters."""
    return F.get(
        counts, F.greatest(F.least(F.lit(n_chars), F.size(counts) - 1), F.lit(0))
    ).cast("long")


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within ``budget`` tokens. Prefix counts are not monotonic."""
    max_prefix_length = F.array_max(
        F.transform(counts, lambda count, n_chars: F.when(count <= budget, n_chars))
    )
    return (
        F.when(total_tokens(counts) <= budget, F.size(counts) - 1)
        .otherwise(max_prefix_length)
        .cast("long")
    )


class PrefixCounter:
    """Prefix token counter for a byte-level BPE defined by its ordered merges and special tokens.

    Internally, a token's id is its byte value, or 256 plus the rank of the merge that produces it.
    """

    def __init__(
        self, merges: Sequence[tuple[bytes, bytes]], special_tokens: Sequence[str] = ()
    ):
        token_ids = {bytes([byte]): byte for byte in range(256)}
        self._merged: dict[tuple[int, int], int] = {}
        self._right_half = [_NONE] * 256
        for left, right in merges:
            if (
                left not in token_ids
                or right not in token_ids
                or left + right in token_ids
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            self._merged[token_ids[left], token_ids[right]] = token_ids[
                left + right
            ] = len(token_ids)
            self._right_half.append(token_ids[right])
        self._lengths = [len(token) for token in token_ids]
        if any(
            token in other
            for token in special_tokens
            for other in special_tokens
            if token != other
        ):
            raise ValueError("No special string may contain another")
        self._special_pattern = (
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )

    @classmethod
    def from_tokenizer_json(cls, path: str) -> PrefixCounter:
        """Load a byte-level BPE from a ``tokenizers`` JSON file. Executors do not need access to the file."""
        config = json.loads(Path(path).read_text("utf-8"))
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens", [])
        uses_byte_level_split = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        modifies_text = config.get("normalizer") or pre_tokenizer.get(
            "add_prefix_space"
        )
        has_match_options = any(
            token.get(option)
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if (
            not uses_byte_level_split
            or modifies_text
            or has_match_options
            or config["model"].get("ignore_merges")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        # This format stores printable Latin-1 bytes as is and maps the rest to code points starting at U+0100.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable_bytes)), start=0x100)
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
            for pair in pairs
        ]
        return cls(merges, [token["content"] for token in added_tokens])

    def prefix_counts(self, texts: Sequence[str]) -> pa.Array:
        """Return the token counts of the first 0, 1, 2, ... characters of each text."""
        # An incomplete special token is tokenized as ordinary text, together with the text before it.
        split = regex.compile(self._special_pattern).split
        segments_per_text = [
            list(zip(parts[::2], [*parts[1::2], ""])) for parts in map(split, texts)
        ]
        counts_iter = iter(
            self._ordinary_counts(
                [
                    plain + special[:-1]
                    for segments in segments_per_text
                    for plain, special in segments
                ]
            )
        )
        counts = []
        for segments in segments_per_text:
            token_offset = 0
            for plain, _ in segments:
                segment_counts = next(counts_iter)
                segment_counts += token_offset
                counts.append(segment_counts)
                token_offset = segment_counts[len(plain)] + 1
        return to_list_array(
            np.concatenate(counts),
            lengths_to_offsets([len(text) + 1 for text in texts]),
        )

    def _ordinary_counts(self, texts: list[str]) -> list[np.ndarray]:
        """Return prefix token counts for texts that contain no special tokens."""
        pre_tokens, offsets = pre_tokenize(texts, BYTE_LEVEL_PATTERN)
        # A whitespace run normally splits before its last character, but is a single pre-token at the end of a prefix.
        find_whitespace_runs = regex.compile(r"\s\s+").finditer
        whitespace_runs = [
            (i, *run.span(), run[0])
            for i, text in enumerate(texts)
            for run in find_whitespace_runs(text)
        ]
        pre_tokens = pa.concat_arrays(
            [pre_tokens, pa.array([run[-1] for run in whitespace_runs], pa.binary())]
        ).dictionary_encode()
        deltas, starts, lengths = self._count_steps(pre_tokens.dictionary)
        indices = pre_tokens.indices.to_numpy()
        counts_per_text = []
        for text, start_offset, end_offset in zip(texts, offsets, offsets[1:]):
            pre_token_ids = indices[start_offset:end_offset]
            counts = lengths_to_offsets(
                deltas[concat_ranges(starts[pre_token_ids], lengths[pre_token_ids])]
            ).astype(np.int32)
            if not text.isascii():
                counts = counts[
                    np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80
                ]
            counts_per_text.append(counts)
        for (i, start, end, _), run_id in zip(whitespace_runs, indices[offsets[-1] :]):
            counts_per_text[i][end] = (
                counts_per_text[i][start]
                + deltas[starts[run_id] : starts[run_id] + lengths[run_id]].sum()
            )
        return counts_per_text

    def _count_steps(
        self, pre_tokens: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-byte token count deltas for distinct pre-tokens, with each pre-token's start offset and length.

        Pre-tokens are processed in sorted order, so each reuses the DP table for its common prefix with the previous one.
        """
        sort_order = pc.sort_indices(pre_tokens).to_numpy()
        pre_tokens = pre_tokens.take(sort_order)
        data, offsets = to_utf8_bytes(pre_tokens)
        lengths = np.diff(offsets)
        token_lengths = self._lengths
        vocab_size = len(self._lengths)
        merge_cache = {}
        last_token = [_NONE] * (lengths.max(initial=0) + 1)
        count = array("i", [0]) * len(last_token)
        all_counts = array("i")
        for pre_token, end in zip(
            pre_tokens.to_pylist(), _shared_prefix_lengths(data, offsets).tolist()
        ):
            for token in pre_token[end:]:
                start = end
                end += 1
                while start:
                    merged_token = merge_cache.get(
                        key := last_token[start] * vocab_size + token
                    )
                    if merged_token is None:
                        merged_token = merge_cache[key] = self._grow(
                            last_token[start], token
                        )
                    if merged_token == _NONE:
                        break
                    token = merged_token
                    start = end - token_lengths[merged_token]
                last_token[end], count[end] = token, count[start] + 1
            all_counts += count[1 : end + 1]
        deltas = np.diff(np.asarray(all_counts), prepend=np.int32(0))
        deltas[offsets[:-1]] = 1
        inverse_order = sort_order.argsort()
        return deltas, offsets[inverse_order], lengths[inverse_order]

    def _grow(self, previous_token: int, token: int) -> int:
        """Return the id that ``token`` merges into after a prefix ending in ``previous_token``, or ``_NONE``.

        As the prefix was merged, its last token moved up the right spine of the merge tree of ``previous_token``.
        ``token`` merges with the earliest of those tokens for which that merge precedes the token's parent merge.
        """
        merged_token = _NONE
        parent_token = len(self._lengths)
        while previous_token != _NONE:
            candidate = self._merged.get((previous_token, token), parent_token)
            if candidate < parent_token:
                merged_token = candidate
            previous_token, parent_token = (
                self._right_half[previous_token],
                previous_token,
            )
        return merged_token


def _shared_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of each sorted, distinct string and its predecessor."""
    lengths = np.diff(offsets)
    previous_lengths = np.concatenate([[0], lengths])[:-1]
    mismatches = np.flatnonzero(
        np.append(
            data != data[np.arange(len(data)) - np.repeat(previous_lengths, lengths)],
            True,
        )
    )
    return np.minimum(
        mismatches[np.searchsorted(mismatches, offsets[:-1])] - offsets[:-1],
        previous_lengths,
    )
