"""Test trained models against dense linear algebra, synthetic topics and held-out data."""

from __future__ import annotations

import math
import shutil
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termloom import index_corpus
from termloom.learning.classification import CentroidClassifier
from termloom.learning.random_walk import random_walk_scores
from termloom.plans.scratch import scratch_path, scratch_scope
from tests import plain
from tests.support import assert_rows_equal, make_corpus, table

COUNTS_SCHEMA = "doc_id bigint, token string, tf bigint"


@pytest.fixture(scope="module")
def themed(spark):
    """Build an index in which document ``i`` belongs to topic ``(i - 1) % 3``."""
    return index_corpus(make_corpus(spark, plain.generate_topic_texts(150, 3)))


def test_reloaded_classifier_predicts_labels_for_new_documents(spark, themed, tmp_path):
    labels_df = themed.documents.selectExpr(
        "doc_id", "string((doc_id - 1) % 3) AS label"
    )
    CentroidClassifier.fit(themed, labels_df).save(tmp_path)
    new_counts_df = table(
        spark,
        [(1, "theme2word1", 2), (1, "unseen", 5), (2, "theme1word7", 1)],
        COUNTS_SCHEMA,
    )
    assert_rows_equal(
        CentroidClassifier.load(spark, tmp_path).predict(new_counts_df),
        [(1, "2"), (2, "1")],
    )


def test_scratch_table_count_is_constant_across_iterations(spark, themed):
    def count_scratch_tables(steps):
        with scratch_scope(spark):
            random_walk_scores(themed, ["theme0word0"], steps)
            return len(
                list(Path(urlsplit(scratch_path(spark, "next")).path).parent.iterdir())
            )

    assert count_scratch_tables(2) == count_scratch_tables(5)
