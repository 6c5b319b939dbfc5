"""Small synthetic corpora and pure-Python reference implementations for the operator tests."""

from __future__ import annotations

import re
from collections.abc import Hashable, Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "no break here\x1c",
    "日本語 😀 é \0 nul",
    "x" * 5000,
]

# Names that the operators use for their intermediate and output columns.
CLASHING_NAMES = (
    "id key item content digest words lines size count spans start end before block epoch weight budget shard node"
    " strength score kept n_links n_tokens n_removed n_draws ids host scale cell _key_0 _facts_0 _copy_0 _range a.b"
).split()


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def without_clashing_columns(df: DataFrame) -> list[tuple]:
    """Assert that the ``CLASHING_NAMES`` columns are unchanged and last; return the collected rows without them."""
    n_extra = len(CLASHING_NAMES)
    assert df.columns[-n_extra:] == CLASHING_NAMES
    rows = [tuple(row) for row in df.collect()]
    assert all(list(row[-n_extra:]) == CLASHING_NAMES for row in rows)
    return [row[:-n_extra] for row in rows]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, n_words: int) -> list[str]:
    syllables = "ba ko mi ru te lo zan pel dor wi sé gü".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_prose(rng: Random, n_sentences: int) -> str:
    sentences = (
        " ".join(generate_words(rng, rng.randint(5, 14))).capitalize()
        for _ in range(n_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
