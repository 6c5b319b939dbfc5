"""Learning to rank: rerank a query's candidate documents with a model trained on relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.scores import (
    bm25_idf,
    bm25_saturation,
    idf,
    safe_divide,
    round_score,
)
from termloom.functions.text import (
    normalised_keywords,
    extract_title_line,
    typed_keywords,
)
from termloom.operators.index import TermIndex, index_corpus
from termloom.plans.joins import lookup_join, lookup_tokens
from termloom.plans.ranking import number_rows, top_k_per_group
from termloom.plans.scratch import materialize
from termloom.search.evaluation import ranking_quality
from termloom.search.keywords import DEFAULT_HITS
from termloom.search.scoring import BM25_B, BM25_K1
from termloom.sources.snapshots import SnapshotStore

_TEXT_FEATURES = (
    "standard_rank",
    "bm25_share",
    "coverage",
    "covers_all",
    "title_coverage",
    "length",
)

_PAIR_KEYS = ["query_id", "doc_id"]


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model over the feature columns from ``add_pair_features``."""

    coefficients: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> Ranker:
        """Train on ``add_pair_features`` rows labelled with a ``grade``. With no examples, every score is 0.

        The regression is pointwise: it fits grades rather than their order. It is therefore used only
        if it beats the standard search baseline on mean NDCG over the training examples.
        """
        if examples.isEmpty():
            return cls({})
        features = [
            name for name in examples.columns if name not in (*_PAIR_KEYS, "grade")
        ]
        vectors = VectorAssembler(inputCols=features, outputCol="features").transform(
            examples
        )
        regression = LinearRegression(
            labelCol="grade", regParam=0.01, solver="normal"
        ).fit(vectors)
        rankers = [
            cls({"standard_rank": 1.0}),
            cls(dict(zip(features, regression.coefficients.toArray().tolist()))),
        ]

        scores = F.posexplode(F.array(*(ranker.score() for ranker in rankers))).alias(
            "run", "score"
        )
        hits = top_k_per_group(
            examples.select(*_PAIR_KEYS, scores),
            ["run", "query_id"],
            [F.desc("score"), "doc_id"],
            DEFAULT_HITS,
        )
        metrics = ranking_quality(
            hits, examples.select(*_PAIR_KEYS, "grade"), runs=F.lit([0, 1])
        )
        best_run = (
            metrics.groupBy("run")
            .agg(F.avg("ndcg").alias("ndcg"))
            .orderBy(F.desc("ndcg"), "run")
            .first()
        )
        return rankers[best_run.run]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Ranker:
        """Load the ranker from the latest snapshot in ``path``."""
        return cls(SnapshotStore(spark, path).latest().facts["coefficients"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the ranker as a new snapshot."""
        SnapshotStore(spark, path).replace().commit(coefficients=self.coefficients)

    def score(self) -> Column:
        """Return a column expression that scores rows from ``add_pair_features``."""
        return round_score(
            sum(
                (F.col(name) * value for name, value in self.coefficients.items()),
                F.lit(0.0),
            ),
            12,
        )

    def rerank(self, candidates: DataFrame) -> DataFrame:
        """Rank rows from ``add_pair_features`` within each query, returning ``query_id, doc_id, score, position``."""
        scored = candidates.select("query_id", "doc_id", self.score().alias("score"))
        return number_rows(scored, ["query_id"], [F.desc("score"), "doc_id"])


def build_index_with_titles(
    corpus: DataFrame, extra_cols: Sequence[str] = ()
) -> TermIndex:
    """Build the standard index, retaining each document's ``title_words`` and ``extra_cols``."""
    title_words = normalised_keywords(extract_title_line(F.col("raw_text")))
    return index_corpus(
        corpus.withColumn("title_words", title_words), ["title_words", *extra_cols]
    )


def add_pair_features(
    index: TermIndex, queries: DataFrame, pairs: DataFrame, facets: Sequence[str] = ()
) -> DataFrame:
    """Add ranking features to distinct ``query_id, doc_id`` pairs.

    ``standard_rank`` uses the keywords as typed. The BM25 and coverage features use the preprocessed terms,
    weighted by their fraction of the query's total IDF, so that they are comparable across query lengths.

    :param index: an index from ``build_index_with_titles``.
    :param queries: one ``query_id, query_text`` row per query.
    :param facets: columns retained in the index. Each adds a feature: the fraction of the query's candidates
        with the same value as the document, since relevant documents tend to resemble each other.
    """
    counts = index.counts("n_words", "title_words").withColumn(
        "in_title", F.expr("array_contains(title_words, token)")
    )
    pair_terms = materialize(
        lookup_join(
            pairs.select(*_PAIR_KEYS), _extract_query_terms(index, queries), "query_id"
        )
    )
    saturation = bm25_saturation(
        F.col("tf"), F.col("n_words") / index.mean_length(), BM25_K1, BM25_B
    )
    match_features = (
        lookup_join(pair_terms, counts.drop("title_words"), ["doc_id", "token"])
        .groupBy(*_PAIR_KEYS)
        .agg(
            F.log1p(round_score(F.expr("sum(tf * typed_idf)"))).alias("standard_rank"),
            F.sum(saturation * F.col("share")).alias("bm25_share"),
            F.expr("sum(share) AS coverage"),
            F.expr("double(sum(share) > 0.999) AS covers_all"),
            F.expr("sum(share) FILTER (WHERE in_title) AS title_coverage"),
        )
    )
    doc_metadata = index.documents.select(
        "doc_id", *facets, F.log1p("n_words").alias("length")
    )
    enriched_pairs = materialize(lookup_join(pairs, doc_metadata, "doc_id", "left"))
    features = _add_facet_agreement(enriched_pairs, facets).join(
        match_features, _PAIR_KEYS, "left"
    )
    return features.fillna(0.0, list(_TEXT_FEATURES))


def _add_facet_agreement(pairs: DataFrame, facets: Sequence[str]) -> DataFrame:
    """Replace each facet column with ``<facet>_agreement``, which is 0 for a null value."""
    result = lookup_join(
        pairs,
        pairs.groupBy("query_id").agg(F.count("*").alias("n_candidates")),
        "query_id",
    )
    for facet in facets:
        joined = lookup_join(
            result,
            pairs.groupBy("query_id", facet).count(),
            ["query_id", facet],
            "left",
        )
        result = joined.withColumn(
            f"{facet}_agreement", safe_divide(F.col("count"), F.col("n_candidates"))
        ).drop("count")
    return result.drop("n_candidates", *facets)


def _extract_query_terms(index: TermIndex, queries: DataFrame) -> DataFrame:
    """Return ``query_id, token`` with ``typed_idf`` for as-typed keywords and ``share`` for preprocessed terms."""
    text, doc_freq = F.col("query_text"), F.col("df")
    parsed = queries.withColumns(
        {"typed": typed_keywords(text), "prepared": normalised_keywords(text)}
    )
    terms = parsed.withColumn(
        "token", F.explode(F.array_union("typed", "prepared"))
    ).selectExpr(
        "query_id",
        "token",
        "array_contains(typed, token) AS is_typed",
        "array_contains(prepared, token) AS is_word",
    )
    term_idf = F.when(F.col("is_word"), bm25_idf(index.n_docs, doc_freq)).otherwise(0.0)
    return lookup_tokens(terms, index.frequencies).select(
        "query_id",
        "token",
        F.when(F.col("is_typed"), idf(index.n_docs, doc_freq))
        .otherwise(0.0)
        .alias("typed_idf"),
        safe_divide(
            term_idf, F.sum(term_idf).over(Window.partitionBy("query_id"))
        ).alias("share"),
    )
