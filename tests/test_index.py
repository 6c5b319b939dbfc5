"""Tests for building, storing, exporting and updating indexes."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from termloom import Columns, build_index, index_corpus, load_index, search_documents
from termloom.jobs.inputs import EDITOR_COLUMNS
from termloom.jobs.reports import validate_supplied_weights
from termloom.operators.changes import CorpusStore, IndexStore
from termloom.operators.exports import (
    as_ml_vector,
    build_posting_blocks,
    publish_vectors,
)
from termloom.operators.index import FILE_COLUMNS, publish_weight_table
from termloom.operators.subcorpora import load_subcorpus, publish_subcorpora
from termloom.sources.snapshots import Draft, SnapshotStore
from tests import plain
from tests.support import (
    assert_rows_equal,
    make_corpus,
    physical_plan,
    collect_rows,
    table,
)

TEXTS = [
    "Rain, rain! We'll wait till dawn.",
    "Dawn's light; dawn rain.",
    "The and since",
    "?! ...",
    "wind-mill rain",
    "wind-mill rain",
    "",
    None,
]


def make_changes(spark, *changes):
    """Create a DataFrame of change records from (change_id, doc_id, op, text, day of month) tuples."""
    rows = [
        (
            *change[:3],
            "new.txt",
            "/new.txt",
            change[3],
            datetime(2025, 3, change[4], tzinfo=UTC),
        )
        for change in changes
    ]
    return table(
        spark,
        rows,
        "change_id bigint, doc_id bigint, op string, doc_name string, doc_path string, raw_text string,"
        " changed_at timestamp",
    )


def test_corpus_size_includes_documents_with_only_stop_words(spark):
    idf_rain = math.log(6 / 5)
    idf_two_docs = math.log(6 / 3)
    idf_one_doc = math.log(6 / 2)
    expected = [
        (1, "rain", 2 * idf_rain),
        (1, "wait", idf_one_doc),
        (1, "dawn", idf_two_docs),
        (2, "light", idf_one_doc),
        (2, "dawn", idf_two_docs),
        (2, "rain", idf_rain),
    ]
    expected += [
        (doc_id, token, weight)
        for doc_id in (5, 6)
        for token, weight in (("windmill", idf_two_docs), ("rain", idf_rain))
    ]
    assert_rows_equal(
        build_index(make_corpus(spark, TEXTS)).select("doc_id", "token", "tf_idf"),
        expected,
    )


def test_index_uses_custom_input_and_output_column_names(spark):
    columns = Columns(
        doc_id="id",
        doc_name="title",
        doc_path="url",
        raw_text="body",
        token="term",
        tf_idf="weight",
    )
    weights_df = build_index(
        make_corpus(spark, ["rain"]).toDF("id", "title", "url", "body"), columns=columns
    )
    assert weights_df.first().asDict() == {
        "id": 1,
        "title": "1.txt",
        "url": "/texts/1.txt",
        "term": "rain",
        "weight": 0.0,
    }


@pytest.mark.parametrize("missing", ["doc_name", "doc_path", "raw_text"])
def test_missing_column_is_reported_before_writing(spark, tmp_path, missing):
    with pytest.raises(ValueError, match=missing):
        publish_weight_table(
            make_corpus(spark, ["rain"]).drop(missing), tmp_path / "index"
        )
    assert not (tmp_path / "index").exists()


def test_published_table_is_sorted_and_replaced_on_rerun(spark, tmp_path):
    initial_df = publish_weight_table(
        make_corpus(spark, plain.generate_topic_texts(40, 2)), tmp_path
    )
    stored_rows = [
        row
        for file in sorted(initial_df.inputFiles())
        for row in pq.read_table(urlsplit(file).path).to_pylist()
    ]
    assert stored_rows == sorted(
        stored_rows,
        key=lambda row: (row["doc_id"], -round(row["tf_idf"], 6), row["token"]),
    )

    publish_weight_table(make_corpus(spark, ["sea"]), tmp_path)
    assert_rows_equal(load_index(spark, tmp_path).counts(), [(1, "sea", 1)])
    assert initial_df.count() == len(
        stored_rows
    ), "a reader of the earlier index must not be cut off"


def test_subcorpus_can_be_searched_independently(spark, tmp_path):
    corpus = make_corpus(
        spark, ["rain sea", "rain", "sea", "rain sky", "sky"]
    ).withColumn("artist", F.when(F.col("doc_id") > 2, 7))
    publish_subcorpora(
        index_corpus(corpus, ["artist", *FILE_COLUMNS]), "artist", tmp_path
    )
    assert_rows_equal(
        search_documents(load_subcorpus(spark, tmp_path, 7), ["rain"]).select(
            "doc_id", "doc_rank"
        ),
        [(4, math.log(2))],
    )
    assert_rows_equal(
        search_documents(load_subcorpus(spark, tmp_path, None), ["rain"]).select(
            "doc_id", "doc_rank"
        ),
        [(1, 0.0), (2, 0.0)],
    )
    assert "PushedFilters: [EqualNullSafe(artist,7)]" in physical_plan(
        load_subcorpus(spark, tmp_path, 7)
    )


def test_publishes_spark_ml_compatible_vector_per_document(spark, tmp_path):
    snapshot = publish_vectors(index_corpus(make_corpus(spark, TEXTS)), tmp_path)
    assert_rows_equal(
        snapshot.table("vocabulary").drop("idf"),
        [(0, "rain", 4), (1, "dawn", 2), (2, "windmill", 2)],
    )
    vectors = dict(
        snapshot.table("vectors")
        .select("doc_id", as_ml_vector(F.col("vector")))
        .collect()
    )
    assert sorted(vectors) == [1, 2, 3, 5, 6]
    assert vectors[3] == SparseVector(3, {})
    assert vectors[1].toArray() == pytest.approx([2 * math.log(6 / 5), math.log(2), 0])


def test_only_last_posting_block_is_partial(spark):
    blocks_df = build_posting_blocks(
        index_corpus(make_corpus(spark, ["la"] * 9 + ["la la", "la"])), block_size=4
    )
    assert collect_rows(blocks_df.drop("token", "max_tf_idf")) == [
        (0, 4, 1, 4, "1:1,2:1,3:1,4:1"),
        (1, 4, 5, 8, "5:1,6:1,7:1,8:1"),
        (2, 3, 9, 11, "9:1,10:2,11:1"),
    ]


def test_validation_indexes_valid_weights_and_quarantines_invalid_rows(
    spark, awkward_dir, tmp_path
):
    validated_rows = collect_rows(
        validate_supplied_weights(spark, awkward_dir, tmp_path)
    )
    snapshot = SnapshotStore(spark, tmp_path).latest()
    assert_rows_equal(
        snapshot.table("weights"),
        [row[:-1] for row in validated_rows if row[-1] == "ok"],
    )
    assert_rows_equal(
        snapshot.table("quarantine"), [row for row in validated_rows if row[-1] != "ok"]
    )
    assert (
        search_documents(
            snapshot.table("weights"), ["love"], columns=EDITOR_COLUMNS
        ).count()
        == 5
    )


@pytest.mark.parametrize(
    "n_untouched", [0, 30], ids=["folded into the base", "kept as overrides"]
)
def test_merge_ignores_stale_and_duplicate_changes(spark, tmp_path, n_untouched):
    store = IndexStore(spark, tmp_path)
    store.create(
        make_corpus(spark, ["rain", "sea", "sky"] + ["rain moon"] * n_untouched)
    )
    initial_changes_df = make_changes(
        spark,
        (1, 1, "delete", None, 5),
        (2, 2, "put", "gold gold", 5),
        (3, 3, "touch", "x", 5),
        (4, 99, "delete", None, 5),
    )
    late_changes_df = make_changes(
        spark,
        (5, 1, "put", "ghost", 4),
        (6, 2, "delete", None, 4),
        (7, 99, "put", "ghost", 4),
        (8, 98, "put", "sky", 4),
    )
    store.merge(initial_changes_df)
    assert bool(store.snapshots.latest().parts("overrides")) == bool(n_untouched)
    store.merge(late_changes_df.union(initial_changes_df))

    texts = {2: "gold gold", 3: "sky", 98: "sky"} | {
        4 + i: "rain moon" for i in range(n_untouched)
    }
    expected = [
        (doc_id, token, weight)
        for doc_id, vector in plain.weights(plain.counts(texts)).items()
        for token, weight in vector.items()
    ]
    assert_rows_equal(
        store.index().weights().select("doc_id", "token", "tf_idf"), expected
    )
    assert_rows_equal(store.quarantine().select("change_id"), [(3,)])


def test_failed_merge_leaves_corpus_unchanged_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    store = CorpusStore(spark, tmp_path)
    store.create(make_corpus(spark, ["rain", "sea"]))
    changes_df = make_changes(spark, (1, 1, "put", None, 1), (2, 2, "delete", None, 1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "commit", lambda *_: 1 / 0)
        store.merge(changes_df)
    assert_rows_equal(
        store.documents().select("doc_id", "raw_text"), [(1, "rain"), (2, "sea")]
    )
    store.merge(changes_df)
    assert_rows_equal(store.documents(), [(1, "new.txt", "/new.txt", None, 1)])
