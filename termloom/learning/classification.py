"""Nearest-centroid (Rocchio) text classification."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.scores import score_sort_keys
from termloom.operators.index import TermIndex, Vocabulary, l2_normalize_weights
from termloom.plans.joins import lookup_join
from termloom.plans.ranking import top_k_per_group
from termloom.plans.scratch import materialize
from termloom.sources.snapshots import Snapshot, SnapshotStore


@dataclass(frozen=True)
class CentroidClassifier:
    """A classifier that stores one centroid per label and the vocabulary used to weight new documents.

    :param centres: ``label, token, centre_weight`` rows, L2-normalized per label.
    :param commonest_label: fallback label for documents with no known terms; None if the training set was empty.
    """

    vocabulary: Vocabulary
    centres: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(cls, index: TermIndex, examples: DataFrame) -> CentroidClassifier:
        """Train in a single pass on ``doc_id, label`` rows for a subset of the indexed documents."""
        labelled = index.documents.select("doc_id", "terms").join(examples, "doc_id")
        weights = l2_normalize_weights(
            index.vocabulary.weigh(
                labelled.select("doc_id", "label", F.inline("terms"))
            ),
            "label",
        )
        token_aggs = (
            F.expr("sum(weight) AS total"),
            F.expr("sum(weight * weight) AS squares"),
        )
        sums = materialize(weights.groupBy("label", "token").agg(*token_aggs))
        # Each document's squared weights sum to 1, so the sum per label equals its document count.
        label_aggs = (
            F.expr("sqrt(sum(total * total)) AS length"),
            F.expr("rint(sum(squares)) AS n_docs"),
        )
        label_stats = materialize(sums.groupBy("label").agg(*label_aggs))
        majority_class = label_stats.orderBy(F.desc("n_docs"), "label").first()
        centroids = lookup_join(sums, label_stats, "label").selectExpr(
            "label", "token", "total / length AS centre_weight"
        )
        return cls(
            index.vocabulary,
            centroids,
            majority_class.label if majority_class else None,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CentroidClassifier:
        """Load the model from the latest snapshot in ``path``."""
        return cls._read(SnapshotStore(spark, path).latest())

    @classmethod
    def _read(cls, snapshot: Snapshot) -> CentroidClassifier:
        return cls(
            Vocabulary.read(snapshot),
            snapshot.table("centres"),
            snapshot.facts["commonest_label"],
        )

    def save(self, path: str) -> CentroidClassifier:
        """Save the model as a new snapshot and return the stored copy."""
        draft = SnapshotStore(self.centres.sparkSession, path).replace()
        self.vocabulary.write(draft)
        draft.put("centres", self.centres)
        return self._read(draft.commit(commonest_label=self.commonest_label))

    def predict(self, term_counts: DataFrame) -> DataFrame:
        """Predict ``doc_id, label`` from ``doc_id, token, tf`` rows, skipping documents with no positive weight."""
        weights = self.vocabulary.weigh(term_counts).filter("tf_idf > 0")
        # A document's norm is constant across labels, so the highest dot product gives the highest cosine similarity.
        scores = (
            lookup_join(weights, self.centres, "token", "left")
            .groupBy("doc_id", "label")
            .agg(F.expr("sum(tf_idf * centre_weight) AS score"))
        )
        top_labels = top_k_per_group(
            scores, ["doc_id"], score_sort_keys("score", "label", decimals=9), 1
        )
        return top_labels.select(
            "doc_id", F.coalesce("label", F.lit(self.commonest_label)).alias("label")
        ).dropna()
