"""Byte-level BPE encoding and decoding, with merges ordered by a hierarchical-bitmap rank queue.

The distinct pre-tokens of a chunk of texts are stored as linked lists of bytes. Each mergeable
adjacent pair is queued in the bucket for its rank. Find-first-set over a two-level bitmap gives
the lowest queued rank, and its whole bucket is merged in one vectorized step. Entries invalidated
by earlier merges are discarded lazily when popped. No step scans a pre-token, so the cost per byte
is the same for a million-byte pre-token as for a short one.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from termloom.llm.batches import (
    to_binary_array,
    to_list_array,
    map_chunks,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    to_utf8_bytes,
)
from termloom.llm.pre_tokens import BYTE_LEVEL_PATTERN, pre_tokenize

# Large chunks amortize the fixed cost of a few array operations per rank, paid however many pairs it merges.
_CHUNK_BYTES = 8 << 20
_NONE = -1


def encode_documents(documents: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return ``doc_id`` and ``ids``, the token ids of the full text, without special tokens.

    Rows are encoded independently with no shuffle, so duplicate rows and null ids pass through.
    Null and empty texts have no tokens. Other columns are ignored, and empty input returns no rows.
    """
    return map_texts(
        documents,
        lambda texts: [vocabulary.encode(texts)],
        "ids array<int>",
        _CHUNK_BYTES,
    )


def decode_documents(encoded: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of ``ids``. Null lists and null or unknown ids produce no bytes."""
    return map_chunks(
        encoded.select("doc_id", "ids"),
        lambda chunk: [chunk["doc_id"], vocabulary.decode(chunk["ids"])],
        "doc_id long, decoded binary",
        sized_by="ids",
    )


def encode_and_decode(
    documents: DataFrame, vocabulary: BytePairVocabulary
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and ``decoded`` in one pass, so callers can verify that encoding is lossless."""

    def round_trip(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)]

    return map_texts(
        documents, round_trip, "ids array<int>, decoded binary", _CHUNK_BYTES
    )


class RankQueue:
    """Bucket priority queue of positions, keyed by rank.

    One bit per rank marks non-empty buckets, and one summary bit per 256 ranks marks non-zero bitmap words.
    """

    def __init__(self) -> None:
        self._buckets: dict[int, list[np.ndarray]] = {}
        self._words: dict[int, int] = defaultdict(int)
        self._summary = 0

    def __bool__(self) -> bool:
        return self._summary != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping negative ranks."""
        order = np.flatnonzero(ranks >= 0)
        order = order[ranks[order].argsort()]
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks)
        offsets = starts.tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), offsets, [*offsets[1:], len(ranks)]
        ):
            if rank in self._buckets:
                self._buckets[rank].append(positions[start:end])
            else:
                self._buckets[rank] = [positions[start:end]]
                self._words[rank >> 8] |= 1 << (rank & 255)
                self._summary |= 1 << (rank >> 8)

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions."""
        word = _lowest_set_bit(self._summary)
        rank = word << 8 | _lowest_set_bit(self._words[word])
        self._words[word] &= self._words[word] - 1
        if not self._words[word]:
            self._summary &= self._summary - 1
        return rank, np.concatenate(self._buckets.pop(rank))


class BytePairVocabulary:
    """Byte-level BPE vocabulary whose ranks are also token ids. The lowest rank merges first, leftmost on a tie."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = BYTE_LEVEL_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must not have capturing groups")
        self._pattern = pattern
        self._size = max(ranks.values()) + 1
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._spellings = pa.array(
            [tokens_by_rank.get(rank, b"") for rank in range(self._size + 1)],
            pa.large_binary(),
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._halves = np.full((self._size, 2), _NONE, np.int64)
        for token, rank in ranks.items():
            self._halves[rank] = _find_last_merge(token, ranks)
        merged = np.flatnonzero(self._halves[:, 0] != _NONE)
        keys = self._halves[merged, 0] * self._size + self._halves[merged, 1]
        self._pair_keys = np.append(np.sort(keys), self._size**2)
        self._pair_ranks = np.append(merged[keys.argsort()], _NONE).astype(np.int32)
        # Tokens used by a lower-ranked merge, and tokens unreachable by merging. Trained vocabularies have neither.
        self._interrupting = set(
            self._halves[merged][self._halves[merged] > merged[:, None]].tolist()
        )
        self._unreachable = [
            r
            for token, r in ranks.items()
            if len(token) > 1 and self._halves[r, 0] == _NONE
        ]

    @classmethod
    def from_rank_file(
        cls, path: str, pattern: str = BYTE_LEVEL_PATTERN
    ) -> BytePairVocabulary:
        """Load a ``.tiktoken`` file with one Base64 token and its rank per line. Executors do not need the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pre_tokens, text_offsets = pre_tokenize(texts.to_pylist(), self._pattern)
        pre_tokens = pre_tokens.dictionary_encode()
        encoded = self._merge(pre_tokens.dictionary).take(pre_tokens.indices)
        return to_list_array(encoded.values, encoded.offsets.to_numpy()[text_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = ids.flatten().fill_null(_NONE).to_numpy()
        data, offsets = to_utf8_bytes(
            self._spellings.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < self._size), flat_ids, self._size
                )
            )
        )
        return to_binary_array(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )

    def _merge(self, pre_tokens: pa.Array) -> pa.Array:
        """Apply BPE merges and return a list of token ids for each pre-token."""
        data, offsets = to_utf8_bytes(pre_tokens)
        # Each token is stored at the position of its first byte. An empty sentinel slot terminates every linked list.
        sentinel = len(data)
        tokens = np.append(self._byte_ids[data], np.int32(_NONE))
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = sentinel
        self._take_whole(pre_tokens, offsets, tokens)
        queue = RankQueue()

        def enqueue_pairs(pair_starts: np.ndarray) -> None:
            queue.push(
                self._ranks_of(tokens[pair_starts], tokens[next_pos[pair_starts]]),
                pair_starts,
            )

        for start in range(0, sentinel, 1 << 20):
            enqueue_pairs(
                np.arange(start, min(start + (1 << 20), sentinel), dtype=np.int32)
            )
        while queue:
            rank, positions = queue.pop()
            left, right = self._halves[rank].tolist()
            positions = positions[
                (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
            ]
            if not len(positions):
                continue
            if rank in self._interrupting:
                positions.sort()
                leftmost = find_run_starts(np.searchsorted(offsets, positions, "right"))
                queue.push(
                    np.full(len(positions) - len(leftmost), rank),
                    np.delete(positions, leftmost),
                )
                positions = positions[leftmost]
            elif left == right:
                positions = _drop_overlapping_pairs(np.sort(positions), next_pos)
            right_positions = next_pos[positions]
            tokens[positions], tokens[right_positions] = rank, _NONE
            next_pos[positions] = successors = next_pos[right_positions]
            prev_pos[successors] = positions
            predecessors = prev_pos[positions]
            enqueue_pairs(
                np.concatenate([positions, predecessors[predecessors != sentinel]])
            )
        token_starts = np.flatnonzero(tokens != _NONE)
        return to_list_array(
            tokens[token_starts], np.searchsorted(token_starts, offsets)
        )

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self._size + right
        indices = self._pair_keys.searchsorted(keys)
        return np.where(
            (self._pair_keys[indices] == keys) & (right != _NONE),
            self._pair_ranks[indices],
            _NONE,
        )

    def _take_whole(
        self, pre_tokens: pa.Array, offsets: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Collapse pre-tokens that are in the vocabulary but unreachable by merging into single tokens, in place."""
        if self._unreachable:
            matches = pc.index_in(
                self._spellings.take(self._unreachable),
                pre_tokens.cast(pa.large_binary()),
            )
            for rank, index in zip(self._unreachable, matches.to_pylist()):
                if index is not None:
                    tokens[offsets[index] : offsets[index + 1]] = _NONE
                    tokens[offsets[index]] = rank


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair, starting with the leftmost, in runs of overlapping pairs such as ``aaaa``."""
    positions = positions[find_run_starts(positions)]
    starts = np.flatnonzero(
        np.concatenate([[True], next_pos[positions[:-1]] != positions[1:]])
    )
    index_in_run = concat_ranges(
        np.zeros_like(starts), np.diff(starts, append=len(positions))
    )
    return positions[index_in_run % 2 == 0]


def _find_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Return the pair of token ids whose merge produces ``token``. No other pair can produce it in any text."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in ranks
        ]
        if not candidates:
            break
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else (_NONE, _NONE)
