"""Temperature mixing: drawing documents so that each source gets a tempered share of a token budget.

A source with the share ``p`` of all tokens gets a weight in proportion to ``p ** exponent``: 1 leaves
the mixture as it is, and 0 makes it uniform. The exponent is bisected. Each source is then dealt into
blocks, and read in a new permutation of them in every epoch until its budget is spent. Built-in
functions only; no table of sources or blocks is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.rows import join_as_struct, row_key, unique_column_name
from termloom.llm.running_totals import with_exclusive_running_total
from termloom.llm.text_statistics import words
from termloom.plans.joins import lookup_join
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.plans.sizing import ensure_parallelism

# One pass over the sources tries every midpoint that this many halvings could ask for.
_BISECTIONS_PER_PASS = 8
_SEARCH_PASSES = 3


@dataclass(frozen=True)
class MixtureConfig:
    """What to aim for.

    :param flattening: the share of the way from the entropy of the corpus to that of equal weights.
    :param entropy_bits: the entropy to reach, in place of ``flattening``.
    :param max_epochs: the most times that a source is read. It prevails over the entropy and the budget.
    :param budget_tokens: the tokens to draw; by default as many as the corpus has.
    :param block_tokens: the mean size of the blocks that are permuted.
    """

    flattening: float = 0.75
    entropy_bits: float | None = None
    max_epochs: float = 4.0
    budget_tokens: int | None = None
    block_tokens: int = 1 << 15
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.flattening <= 1
            or self.max_epochs <= 0
            or self.block_tokens < 1
        ):
            raise ValueError(
                "flattening must lie between 0 and 1, and max_epochs and block_tokens be positive"
            )


class _ExponentTrial(NamedTuple):
    """At one exponent: the sum of the powers, the entropy of the weights, and the largest weight over its share."""

    exponent: float
    power_sum: float
    entropy_bits: float
    max_boost: float


def schedule_mixture(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """One row for each draw of a document. Reading by ``progress`` keeps the weights throughout a training run.

    The columns are ``doc_id``, ``source``, ``n_tokens``, the ``exponent``, the source's ``weight`` and
    ``budget``, ``epoch``, ``block``, ``token_offset`` in the source's stream, and ``progress`` from 0 to 1.
    A budget is met to within half a document. Null sources form one source. Repeated rows are drawn
    together, as one document with the tokens of all. Null ids are like any other, and null text
    counts as empty. Sources of equal size get equal weights. Other columns are ignored, and an empty
    table gives no rows.

    :param n_tokens: the tokens of a row, taken as 1 at least. By default its words and one end mark.
    """
    return (
        _sample_documents(documents, mixture, n_tokens)
        .select("key.doc_id", "*")
        .drop("key")
    )


def mix_documents(
    documents: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    n_tokens: Column | None = None,
) -> DataFrame:
    """Each row, with all its columns, as many times as ``schedule_mixture`` draws it."""
    counts = materialize(
        _sample_documents(documents, mixture, n_tokens)
        .groupBy("key")
        .agg(F.count("*").alias("n_draws"))
    )
    rows, drawn = join_as_struct(documents, _document_key(), counts, "inner")
    copy = unique_column_name(rows, "copy")
    return (
        rows.withColumn(copy, F.explode(F.sequence(F.lit(1), drawn["n_draws"])))
        .drop(copy)
        .drop(drawn)
    )


def _document_key() -> Column:
    return row_key("text", "source")


def _sample_documents(
    documents: DataFrame, mixture: MixtureConfig, n_tokens: Column | None
) -> DataFrame:
    n_tokens = F.greatest(
        F.size(words("text")) + 1 if n_tokens is None else n_tokens, F.lit(1)
    )
    # As a field of a struct, a null source joins like any other.
    rows = ensure_parallelism(documents).groupBy(
        _document_key().alias("key"), F.struct("source").alias("origin")
    )
    rows = materialize(rows.agg(F.sum(n_tokens).alias("n_tokens")))
    sources, corpus = store_with_metrics(
        rows.groupBy("origin").agg(F.sum("n_tokens").alias("size")), tokens="sum(size)"
    )
    total = max(corpus["tokens"], 1)
    budget = min(
        total if mixture.budget_tokens is None else mixture.budget_tokens,
        mixture.max_epochs * total,
    )
    share = F.col("size") / total
    best = _bisect_exponent(
        sources.select(share.alias("share")), mixture, budget / total
    )
    weight = F.pow(share, best.exponent) / best.power_sum
    sources = sources.select(
        "origin",
        "size",
        F.ceil(F.col("size") / mixture.block_tokens).alias("n_blocks"),
        weight.alias("weight"),
        F.round(weight * budget).cast("long").alias("budget"),
    )

    seed = F.lit(mixture.seed)
    dealt = lookup_join(rows, sources, "origin").withColumn(
        "block", F.pmod(F.xxhash64(seed, "key"), F.col("n_blocks"))
    )
    blocks = dealt.groupBy(
        "origin", "block", F.ceil(F.col("budget") / F.col("size")).alias("n_epochs")
    )
    blocks = blocks.agg(F.sum("n_tokens").alias("block_size")).filter(
        F.col("n_epochs") > 0
    )
    visits = materialize(
        blocks.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.col("n_epochs") - 1))
        )
    )
    permuted = [seed, *map(F.col, ("origin", "epoch", "block"))]
    visits = with_exclusive_running_total(
        visits, F.col("block_size"), ["origin"], permuted, lead=[F.col("epoch")]
    )

    in_block = Window.partitionBy("origin", "block", "epoch").orderBy(
        F.xxhash64(seed, "epoch", "key"), "key"
    )
    offset = F.col("before") + F.sum("n_tokens").over(in_block) - F.col("n_tokens")
    drawn = dealt.join(visits, ["origin", "block"]).withColumn("token_offset", offset)
    progress = F.try_divide(
        F.col("token_offset") + F.col("n_tokens") / 2, F.col("budget")
    )
    return drawn.filter(progress < 1).select(
        "key",
        "origin.source",
        "n_tokens",
        F.lit(best.exponent).alias("exponent"),
        "weight",
        "budget",
        "epoch",
        "block",
        "token_offset",
        progress.alias("progress"),
    )


def _bisect_exponent(
    shares: DataFrame, mixture: MixtureConfig, mean_epochs: float
) -> _ExponentTrial:
    """The lowest exponent at which neither entropy nor repetition is too high. Both fall as the exponent rises."""
    trials = _evaluate_exponents(shares, 0.0, 1.0)
    if not trials:
        return _ExponentTrial(1.0, 1.0, 0.0, 1.0)
    uniform = trials[0].entropy_bits
    natural = trials[-1].entropy_bits
    flattened = natural + mixture.flattening * (uniform - natural)
    target = flattened if mixture.entropy_bits is None else mixture.entropy_bits

    def is_allowed(trial: _ExponentTrial) -> bool:
        return (
            trial.entropy_bits <= target + 1e-12
            and trial.max_boost * mean_epochs <= mixture.max_epochs
        )

    for passes_left in reversed(range(_SEARCH_PASSES)):
        first = next(
            (i for i, trial in enumerate(trials) if is_allowed(trial)), len(trials) - 1
        )
        if first == 0 or not passes_left:
            break
        trials = _evaluate_exponents(
            shares, trials[first - 1].exponent, trials[first].exponent
        )
    return trials[first]


def _evaluate_exponents(
    shares: DataFrame, low: float, high: float
) -> list[_ExponentTrial]:
    n_steps = 1 << _BISECTIONS_PER_PASS
    steps = shares.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n_steps))))
    steps = steps.withColumn("exponent", low + (high - low) * F.col("step") / n_steps)
    power = F.pow("share", "exponent")
    entropy = F.log2(F.sum(power)) - F.sum(power * F.log2(power)) / F.sum(power)
    trials = steps.groupBy("exponent").agg(
        F.sum(power), entropy, F.max(power / F.col("share")) / F.sum(power)
    )
    return sorted(_ExponentTrial(*row) for row in trials.collect())
