"""Tests that source mixtures satisfy their target entropy, epoch limit and token budgets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from termloom.llm.mixing import MixtureConfig, mix_documents, schedule_mixture
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    without_clashing_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, table

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 900 + ["books"] * 200 + [None] * 80 + ["code"] * 20
ROWS = [
    (i, "w " * Random(i).randint(0, 30), source) for i, source in enumerate(SOURCES)
]
TOKENS_PER_SOURCE = Counter(
    source
    for _, text, source in ROWS
    for _ in range(len(split_on_whitespace(text)) + 1)
)


def entropy(weights):
    return -sum(
        weight / sum(weights) * math.log2(weight / sum(weights)) for weight in weights
    )


def validated_draws_by_source(schedule):
    """Return each source's draws in order, asserting that they are contiguous, balanced and fill its budget."""
    draws_by_source = defaultdict(list)
    for draw in sorted(schedule.collect(), key=lambda draw: draw.token_offset):
        draws_by_source[draw.source].append(draw)
    for source, draws in draws_by_source.items():
        end_offsets = [draw.token_offset + draw.n_tokens for draw in draws]
        assert [draw.token_offset for draw in draws] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - draws[0].budget) <= 16
        counts = Counter(draw.doc_id for draw in draws)
        draws_per_doc = [
            counts[doc_id] for doc_id, _, doc_source in ROWS if doc_source == source
        ]
        assert max(draws_per_doc) - min(draws_per_doc) <= 1
    return draws_by_source


@pytest.fixture(scope="module")
def documents(spark):
    return with_clashing_columns(table(spark, ROWS, SCHEMA))


def test_exponent_meets_target_entropy_and_blocks_are_permuted(
    documents, as_if_large, built_ins_only
):
    draws_by_source = validated_draws_by_source(
        schedule_mixture(
            documents, MixtureConfig(entropy_bits=1.8, max_epochs=100, block_tokens=100)
        )
    )
    first_draws = {source: draws[0] for source, draws in draws_by_source.items()}
    raw_weights = {
        source: n_tokens ** first_draws[source].exponent
        for source, n_tokens in TOKENS_PER_SOURCE.items()
    }
    assert entropy([draw.weight for draw in first_draws.values()]) == pytest.approx(
        1.8, abs=1e-6
    )
    for source, draw in first_draws.items():
        assert draw.weight == pytest.approx(
            raw_weights[source] / sum(raw_weights.values())
        )
        assert draw.budget == round(draw.weight * TOKENS_PER_SOURCE.total())
    epoch0_blocks, epoch1_blocks = (
        [
            block
            for block, _ in groupby(
                d.block for d in draws_by_source[None] if d.epoch == e
            )
        ]
        for e in (0, 1)
    )
    assert epoch0_blocks != epoch1_blocks and sorted(epoch0_blocks) == sorted(
        epoch1_blocks
    ) == sorted(set(epoch0_blocks))


def test_max_epochs_caps_source_budget(documents):
    draws_by_source = validated_draws_by_source(
        schedule_mixture(
            documents, MixtureConfig(flattening=1, max_epochs=2, budget_tokens=9000)
        )
    )
    assert draws_by_source["code"][0].budget == 2 * TOKENS_PER_SOURCE["code"]
    assert max(draw.epoch for draws in draws_by_source.values() for draw in draws) == 1
    assert sum(draws[0].budget for draws in draws_by_source.values()) == pytest.approx(
        9000, abs=2
    )


def test_mixed_documents_match_scheduled_draws(documents):
    config = MixtureConfig(flattening=0.5, max_epochs=10)
    draws_by_source = validated_draws_by_source(
        schedule_mixture(documents.repartition(5), config)
    )
    target_entropy = (entropy(list(TOKENS_PER_SOURCE.values())) + 2) / 2
    assert entropy(
        [draws[0].weight for draws in draws_by_source.values()]
    ) == pytest.approx(target_entropy, abs=1e-6)
    expected = [
        ROWS[draw.doc_id] for draws in draws_by_source.values() for draw in draws
    ]
    assert_rows_equal(
        without_clashing_columns(mix_documents(documents, config)), expected
    )


def test_zero_flattening_returns_each_edge_case_row_once(spark):
    rows = [
        (i, text, [None, "a"][i % 2])
        for i, text in enumerate([*EDGE_CASE_TEXTS, "long " * 100_000])
    ]
    rows += [
        (None, "no id", "b"),
        (None, None, None),
        (50, "twice", "c"),
        (50, "twice", "c"),
        (51, "a tie", "d"),
    ]
    assert_rows_equal(
        mix_documents(table(spark, rows, SCHEMA), MixtureConfig(flattening=0)), rows
    )


def test_precomputed_token_counts_with_single_source(spark):
    documents = table(
        spark, [(1, "a", "s", 10), (2, "b", "s", None)], f"{SCHEMA}, n int"
    )
    schedule = schedule_mixture(
        documents, MixtureConfig(budget_tokens=1000, max_epochs=2), F.col("n")
    )
    assert_rows_equal(
        schedule.select("doc_id", "n_tokens", "epoch"),
        [(1, 10, 0), (1, 10, 1), (2, 1, 0), (2, 1, 1)],
    )


def test_empty_input(spark):
    assert mix_documents(table(spark, [], SCHEMA)).isEmpty()
