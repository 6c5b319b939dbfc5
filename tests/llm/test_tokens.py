"""Tests for encoding, decoding and prefix token counts against ``tiktoken`` and ``tokenizers``."""

from __future__ import annotations

import base64
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termloom.llm.byte_bpe import (
    BytePairVocabulary,
    RankQueue,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from termloom.llm.jobs import (
    COUNTING_VOCABULARY,
    ENCODING_VOCABULARY,
    load_encoding_vocabulary,
)
from termloom.llm.pre_tokens import BYTE_LEVEL_PATTERN, resolve_tokenizer_path
from termloom.llm.prefix_counts import (
    PrefixCounter,
    count_prefix_tokens,
    longest_prefix,
    tokens_in_prefix,
    total_tokens,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, table

FRAGMENTS = [
    *"a aa the l 0 00 . .. = -- ' 're 'll é 日本 😀 \u088f \U00011de0 <| <|endoftext|>".split(),
    *(" ", "  ", "\n", "\n\n", "\r\n", "\t", " ", "\u0085", "\x1c"),
]
LONG_PRE_TOKENS = [
    "a" * 100_001,
    " " * 30_000 + "x",
    "".join(Random(0).choices("etaoinshr", k=60_000)),
    "=-" * 20_000,
]
EDGE_CASE_ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_prose(Random(1), 3000)]),
    (None, "no id"),
    (50, "twice"),
    (50, "twice"),
]


def generate_fuzz_texts(n_texts):
    rng = Random(2)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n_texts)
    ]


def make_reference_encoder(ranks=None):
    if ranks is None:
        entries = map(
            bytes.split,
            Path(resolve_tokenizer_path(ENCODING_VOCABULARY)).read_bytes().splitlines(),
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        "test", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_reference_token_counter():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def vocabulary():
    return load_encoding_vocabulary()


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter.from_tokenizer_json(
        resolve_tokenizer_path(COUNTING_VOCABULARY)
    )


def test_rank_queue_pops_in_order_across_bitmap_words():
    queue = RankQueue()
    queue.push(np.array([70_000, 256, -1, 255, 256]), np.arange(5))
    assert queue.pop()[0] == 255
    queue.push(np.array([3, 256]), np.array([5, 6]))
    popped = [queue.pop() for _ in range(3)]
    assert [(rank, sorted(positions)) for rank, positions in popped] == [
        (3, [5]),
        (256, [1, 4, 6]),
        (70_000, [0]),
    ]
    assert not queue


def test_token_ids_match_reference_and_round_trip(vocabulary):
    texts = [*generate_fuzz_texts(3000), *LONG_PRE_TOKENS]
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(make_reference_encoder().encode_ordinary, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_tokenization_matches_reference_across_code_points(vocabulary, counter):
    # After a letter or digit, 's is one token. Any other character is grouped with the apostrophe instead.
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "'s".join(characters[start : start + 257])
        for start in range(0, len(characters), 256)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(make_reference_encoder().encode_ordinary, texts)
    )
    assert [counts[-1] for counts in counter.prefix_counts(texts).to_pylist()] == list(
        map(make_reference_token_counter(), texts)
    )


@pytest.mark.parametrize("seed", range(20))
def test_encoding_matches_reference_for_arbitrary_merge_ranks(seed):
    rng = Random(seed)
    tokens = rng.sample(
        [bytes(letters) for n in (2, 3, 4, 5) for letters in product(b"ab", repeat=n)],
        25,
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 30))) for _ in range(300)]
    expected = list(map(make_reference_encoder(ranks).encode_ordinary, texts))
    assert BytePairVocabulary(ranks).encode(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip_exactly(spark, vocabulary):
    documents_df = with_clashing_columns(
        table(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    )
    encoder = make_reference_encoder()
    expected = [
        (doc_id, encoder.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(encode_and_decode(documents_df, vocabulary), expected)
    assert_rows_equal(
        decode_documents(encode_documents(documents_df, vocabulary), vocabulary),
        [row[::2] for row in expected],
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    [known_id] = make_reference_encoder().encode_ordinary("a")
    encoded_df = table(
        spark,
        [(1, None), (2, []), (3, [None, -1, known_id, 10**6])],
        "doc_id long, ids array<int>",
    )
    assert_rows_equal(
        decode_documents(encoded_df, vocabulary), [(1, b""), (2, b""), (3, b"a")]
    )


def test_prefix_counts_match_encoding_each_prefix(counter):
    texts = generate_fuzz_texts(600)
    count_tokens = make_reference_token_counter()
    expected = [
        [count_tokens(text[:n_chars]) for n_chars in range(len(text) + 1)]
        for text in texts
    ]
    assert counter.prefix_counts(texts).to_pylist() == expected


def test_prefix_counts_for_very_long_pre_tokens(counter):
    count_tokens = make_reference_token_counter()
    for text, counts in zip(
        LONG_PRE_TOKENS, counter.prefix_counts(LONG_PRE_TOKENS).to_pylist()
    ):
        assert [counts[12_345], counts[-1]] == [
            count_tokens(text[:12_345]),
            count_tokens(text),
        ]


def test_token_counts_for_edge_case_rows(spark, counter):
    counts_df = count_prefix_tokens(
        with_clashing_columns(table(spark, EDGE_CASE_ROWS, "doc_id long, text string")),
        counter,
    )
    count_tokens = make_reference_token_counter()
    assert_rows_equal(
        counts_df.select("doc_id", "n_bytes", total_tokens(F.col("prefix_counts"))),
        [
            (doc_id, len((text or "").encode()), count_tokens(text))
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )


def test_prefix_counts_support_truncation_and_token_budget_queries(spark, counter):
    texts = [*generate_fuzz_texts(60), "a b c information age"]
    count_tokens = make_reference_token_counter()
    counts_col = F.col("prefix_counts")
    result_df = count_prefix_tokens(make_documents(spark, texts), counter).select(
        "doc_id", tokens_in_prefix(counts_col, 9), longest_prefix(counts_col, 4)
    )
    max_prefix_lengths = [
        max(n for n in range(len(text) + 1) if count_tokens(text[:n]) <= 4)
        for text in texts
    ]
    assert_rows_equal(
        result_df,
        [
            (i, count_tokens(text[:9]), max_prefix_lengths[i])
            for i, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    "texts", [[], [None], [""]], ids=["no rows", "only null", "only empty"]
)
def test_tables_without_text(spark, vocabulary, counter, texts):
    documents_df = make_documents(spark, texts)
    assert_rows_equal(
        encode_and_decode(documents_df, vocabulary), [(0, [], b"")] * len(texts)
    )
    assert_rows_equal(
        count_prefix_tokens(documents_df, counter), [(0, 0, [0])] * len(texts)
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        PrefixCounter.from_tokenizer_json(resolve_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="each of the 256 bytes"):
        BytePairVocabulary({b"a": 0})
