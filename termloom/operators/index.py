"""The search index of a corpus.

An index stores term counts, not weights. Adding a document changes the corpus size and therefore
every weight, but no other document's counts. Indexes can thus be refreshed and merged without
reprocessing any text, and a search applies ``idf`` on the query side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.columns import DEFAULT_COLUMNS, Columns, forbid_columns
from termloom.functions.arrays import array_length, term_counts
from termloom.functions.hashing import token_bucket
from termloom.functions.scores import score_sort_keys
from termloom.functions.text import STANDARD_RULES, TextRules
from termloom.operators.preparation import prepare_words
from termloom.operators.weighting import (
    document_frequency,
    join_tf_idf,
    with_idf,
    with_tf_idf,
    with_weight_variants,
)
from termloom.plans.joins import lookup_tokens
from termloom.plans.scratch import materialize, store_with_metrics
from termloom.sources.snapshots import Draft, Snapshot, SnapshotStore

FILE_COLUMNS = ("doc_name", "doc_path")
WEIGHT_TABLE_COLUMNS = ("doc_id", *FILE_COLUMNS, "token", "tf_idf")


@dataclass(frozen=True)
class TermIndex:
    """The stored term counts of a corpus, with its document frequencies and size.

    :param documents: one row per document: ``doc_id``, any passthrough columns, ``n_words``, and
        ``terms`` as ``array<struct<token, tf>>``.
    :param frequencies: ``token, df``.
    :param n_docs: the corpus size, including documents that contain only stop words and so have no terms.
    :param inverted: an optional inverted index: a copy of the counts sorted by token ``bucket``, so that a
        search can skip buckets that contain none of its keywords.
    """

    documents: DataFrame
    frequencies: DataFrame
    n_docs: int
    inverted: DataFrame | None = None

    @classmethod
    def of(cls, documents: DataFrame) -> TermIndex:
        """Build an index from ``count_terms`` output, materialized for the lifetime of the application."""
        documents, metrics = store_with_metrics(documents, n_docs="count(*)")
        return cls(
            documents,
            materialize(_count_document_frequencies(documents)),
            metrics["n_docs"],
        )

    @classmethod
    def write(
        cls, documents: DataFrame, draft: Draft, *, invert: bool = False
    ) -> TermIndex:
        """Build an index from ``count_terms`` output, writing it directly to a snapshot draft."""
        documents, metrics = store_with_metrics(
            documents, partial(draft.put, "documents"), n_docs="count(*)"
        )
        Vocabulary(_count_document_frequencies(documents), metrics["n_docs"]).write(
            draft
        )
        if invert:
            bucketed = (
                cls.read(draft).counts().withColumn("bucket", token_bucket("token"))
            )
            draft.put("inverted", bucketed.orderBy("bucket", "token", "doc_id"))
        return cls.read(draft)

    @classmethod
    def read(cls, snapshot: Snapshot) -> TermIndex:
        """Read the index from a snapshot."""
        inverted = snapshot.table("inverted") if snapshot.parts("inverted") else None
        return cls(
            snapshot.table("documents"),
            snapshot.table("frequencies"),
            snapshot.facts["n_docs"],
            inverted,
        )

    def save(self, path: str) -> TermIndex:
        """Publish the index to ``path``, replacing any existing one, and return the stored copy."""
        draft = SnapshotStore(self.documents.sparkSession, path).replace()
        draft.put("documents", self.documents)
        draft.put("frequencies", self.frequencies)
        return TermIndex.read(draft.commit(n_docs=self.n_docs))

    @property
    def vocabulary(self) -> Vocabulary:
        """The corpus statistics needed to compute TF-IDF for other texts against this corpus."""
        return Vocabulary(self.frequencies, self.n_docs)

    def counts(self, *keep: str) -> DataFrame:
        """Return one row per document and token: ``doc_id``, the ``keep`` columns, ``token, tf``."""
        return self.documents.select("doc_id", *keep, F.inline("terms"))

    def weights(self, *keep: str) -> DataFrame:
        """Return ``counts`` with ``df``, ``idf`` and ``tf_idf`` added."""
        return join_tf_idf(self.counts(*keep), self.frequencies, self.n_docs)

    def unit_weights(self) -> DataFrame:
        """Return the positive entries of the L2-normalized document vectors; see ``l2_normalize_weights``."""
        # Shuffle the counts and recompute the weights afterwards, which greatly reduces shuffle size.
        counts = (
            self.weights().select("doc_id", "token", "tf", "df").repartition("doc_id")
        )
        return l2_normalize_weights(with_tf_idf(counts, self.n_docs))

    def mean_length(self) -> float:
        """Return the mean number of words per document, or 1 for a corpus without words."""
        return self.documents.agg(F.avg("n_words")).first()[0] or 1.0


@dataclass(frozen=True)
class Vocabulary:
    """The document frequencies and the size of a corpus, without its documents."""

    frequencies: DataFrame
    n_docs: int

    @classmethod
    def read(cls, snapshot: Snapshot) -> Vocabulary:
        """Read the vocabulary of a stored index or model."""
        return cls(snapshot.table("frequencies"), snapshot.facts["n_docs"])

    def write(self, draft: Draft) -> None:
        """Write the vocabulary to a snapshot draft."""
        draft.put("frequencies", self.frequencies)
        draft.facts["n_docs"] = self.n_docs

    def table(self) -> DataFrame:
        """Return the vocabulary as ``token, df, idf`` rows."""
        return with_idf(self.frequencies, self.n_docs)

    def weigh(self, counts: DataFrame) -> DataFrame:
        """Add TF-IDF to term counts of other texts without updating the vocabulary. Unseen tokens have ``df`` 0."""
        joined = lookup_tokens(counts, self.frequencies, "left")
        return with_tf_idf(
            joined.select(*counts.columns, F.coalesce("df", F.lit(0)).alias("df")),
            self.n_docs,
        )


def count_terms(
    corpus: DataFrame,
    keep: Sequence[str] = (),
    rules: TextRules = STANDARD_RULES,
    features: Column | None = None,
) -> DataFrame:
    """Tokenize ``doc_id, raw_text`` rows and count their terms in a single pass. Supports streaming input.

    :param keep: additional columns to pass through.
    :param features: an expression to count instead of the ``words`` column, such as its bigrams.
    """
    prepared = prepare_words(
        DEFAULT_COLUMNS.take(corpus, "doc_id", "raw_text", keep=keep), rules
    )
    forbid_columns(prepared, ["n_words", "terms", "token", "tf", "df", "idf", "tf_idf"])
    return prepared.select(
        "doc_id", *keep, *term_columns(F.col("words") if features is None else features)
    )


def term_columns(words: Column) -> tuple[Column, Column]:
    """Return the ``n_words`` and ``terms`` column expressions for an array of words."""
    return array_length(words).alias("n_words"), term_counts(words).alias("terms")


def index_corpus(
    corpus: DataFrame,
    keep: Sequence[str] = (),
    rules: TextRules = STANDARD_RULES,
    columns: Columns = DEFAULT_COLUMNS,
) -> TermIndex:
    """Index a table with a unique ``doc_id`` and a ``raw_text``, passing the ``keep`` columns through."""
    return TermIndex.of(
        count_terms(columns.take(corpus, "doc_id", "raw_text", keep=keep), keep, rules)
    )


def build_index_with_words(
    corpus: DataFrame, rules: TextRules = STANDARD_RULES
) -> TermIndex:
    """Build an index that also retains each document's ``words`` in their original order."""
    prepared = prepare_words(corpus.select("doc_id", "raw_text"), rules)
    return TermIndex.of(
        prepared.select("doc_id", "words", *term_columns(F.col("words")))
    )


def store_index(
    corpus: DataFrame,
    path: str,
    keep: Sequence[str] = (),
    rules: TextRules = STANDARD_RULES,
    columns: Columns = DEFAULT_COLUMNS,
    *,
    invert: bool = False,
) -> TermIndex:
    """Like ``index_corpus``, but publish the index to ``path`` for other applications.

    :param invert: also write an inverted index sorted by token. This costs a shuffle, but pays off for many small searches.
    """
    texts = columns.take(corpus, "doc_id", "raw_text", keep=keep)
    draft = SnapshotStore(corpus.sparkSession, path).replace()
    TermIndex.write(count_terms(texts, keep, rules), draft, invert=invert)
    return TermIndex.read(draft.commit())


def load_index(spark: SparkSession, path: str) -> TermIndex:
    """Load the latest index published to ``path``."""
    return TermIndex.read(SnapshotStore(spark, path).latest())


def merge_indexes(indexes: Mapping[str, TermIndex]) -> TermIndex:
    """Merge the indexes of several named corpora, equivalent to indexing the union of their texts.

    Ids may collide across corpora, so the merged ``doc_id`` is ``struct<corpus, doc_id>``.
    """
    documents = (
        index.documents.withColumn(
            "doc_id", F.struct(F.lit(name).alias("corpus"), "doc_id")
        )
        for name, index in indexes.items()
    )
    frequencies = reduce(
        DataFrame.unionByName, (index.frequencies for index in indexes.values())
    )
    return TermIndex(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            documents,
        ),
        frequencies.groupBy("token").agg(F.sum("df").alias("df")),
        sum(index.n_docs for index in indexes.values()),
    )


def build_index(
    corpus: DataFrame,
    rules: TextRules = STANDARD_RULES,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Build the weight table of a corpus: ``doc_id, doc_name, doc_path, token, tf_idf``."""
    index = index_corpus(
        columns.take(corpus, "doc_id", *FILE_COLUMNS, "raw_text"), FILE_COLUMNS, rules
    )
    return columns.give(index.weights(*FILE_COLUMNS).select(*WEIGHT_TABLE_COLUMNS))


def order_index(weights: DataFrame, columns: Columns = DEFAULT_COLUMNS) -> DataFrame:
    """Sort a weight table by document and descending weight, and number each document's rows from 1.

    The window and the sort share a single range-partitioning shuffle.
    """
    rank_window = Window.partitionBy("doc_id").orderBy(
        *score_sort_keys("tf_idf", "token")
    )
    partitioned = columns.take(weights, *WEIGHT_TABLE_COLUMNS).repartitionByRange(
        "doc_id"
    )
    ranked = partitioned.withColumn(
        "position", F.row_number().over(rank_window).cast("long")
    )
    return columns.give(ranked.sortWithinPartitions("doc_id", "position"))


def publish_weight_table(
    corpus: DataFrame,
    path: str,
    rules: TextRules = STANDARD_RULES,
    columns: Columns = DEFAULT_COLUMNS,
) -> DataFrame:
    """Publish the index of a corpus with its sorted ``weights`` table, and return that table."""
    texts = columns.take(corpus, "doc_id", *FILE_COLUMNS, "raw_text")
    draft = SnapshotStore(corpus.sparkSession, path).replace()
    index = TermIndex.write(count_terms(texts, FILE_COLUMNS, rules), draft)
    draft.put("weights", columns.give(order_index(index.weights(*FILE_COLUMNS))))
    return draft.commit().table("weights")


def l2_normalize_weights(weights: DataFrame, *keep: str) -> DataFrame:
    """L2-normalize each document vector, returning ``doc_id``, the ``keep`` columns, ``token, tf, df, weight``.

    Zero weights are dropped, so documents with only zero weights are omitted.
    """
    normalized = with_weight_variants(weights.filter(F.col("tf_idf") > 0))
    return normalized.select(
        "doc_id", *keep, "token", "tf", "df", F.col("unit_weight").alias("weight")
    )


def _count_document_frequencies(documents: DataFrame) -> DataFrame:
    return document_frequency(documents.select(F.explode("terms.token").alias("token")))
