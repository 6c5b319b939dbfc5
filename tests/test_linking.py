"""Test fuzzy name matching by character trigram overlap."""

from __future__ import annotations

from itertools import product

from termloom.operators.linking import link_names
from tests.support import assert_rows_equal, settings, table
from tests.test_closest import SMALL_BLOCK_SETTINGS, has_pair_shuffle


def test_links_names_with_common_trigrams_without_shuffling_candidate_pairs(
    spark, stored_plans
):
    words = [
        "".join(syllables)
        for syllables in product(
            ["bra", "kle", "tro"], ["mi", "nu", "sa"], *[["do", "ge", "vy"]] * 2
        )
    ]
    catalogue_df = table(
        spark,
        [(i, f"{word}.txt") for i, word in enumerate(words)],
        "doc_id bigint, doc_name string",
    )
    names_df = table(
        spark, [(word.title(),) for word in words] + [("zzz",), (None,)], "name string"
    )
    with settings(spark, SMALL_BLOCK_SETTINGS):
        links_df = link_names(names_df, catalogue_df)
    assert_rows_equal(
        links_df.select("name", "doc_id"),
        [(word.title(), i) for i, word in enumerate(words)],
    )
    assert not has_pair_shuffle(stored_plans)
