"""Tests for publishing subcorpora with skewed sizes."""

from __future__ import annotations

from pyspark.sql import functions as F

from termloom import index_corpus
from termloom.operators import subcorpora
from termloom.operators.index import FILE_COLUMNS
from termloom.plans.sizing import ROWS_PER_TASK
from tests.support import assert_rows_equal, make_corpus, collect_rows, settings


def test_only_subcorpora_exceeding_task_size_use_entry_level_join(
    spark, tmp_path, monkeypatch
):
    corpus = make_corpus(spark, ["rain sea", "rain", "the", "sky sky moon"] * 8)
    artist = F.expr("CASE WHEN doc_id > 12 THEN 9 WHEN doc_id > 3 THEN doc_id % 4 END")
    index = index_corpus(corpus.withColumn("artist", artist), ["artist", *FILE_COLUMNS])
    joined_indexes = []
    compute_weights = subcorpora.subcorpus_weights
    monkeypatch.setattr(
        subcorpora,
        "subcorpus_weights",
        lambda *args: joined_indexes.append(args[0]) or compute_weights(*args),
    )
    with settings(spark, {ROWS_PER_TASK: "10"}):
        published_df = subcorpora.publish_subcorpora(index, "artist", tmp_path)
    assert_rows_equal(
        published_df, collect_rows(compute_weights(index, "artist", *FILE_COLUMNS))
    )
    assert_rows_equal(joined_indexes[0].documents.select("artist").distinct(), [(9,)])
