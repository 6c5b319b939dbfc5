"""Tests for TF-IDF weighting of token arrays."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.ml.feature import IDF, CountVectorizer

from termloom import Columns, assign_doc_ids, index_corpus, prepare_words, tf_idf
from termloom.jobs import weighting
from termloom.jobs.inputs import read_songs
from tests import plain
from tests.support import assert_rows_equal, data_dir, collect_rows, table

WEIGHT_FIELDS = ("token", "tf", "df", "idf", "tf_idf")


def create_documents_df(spark, *token_arrays):
    return table(
        spark, [(tokens,) for tokens in token_arrays], "document array<string>"
    )


def test_tf_idf_matches_known_weights_exactly(spark):
    # The expected weights are the output of CountVectorizer and IDF for these three sample sentences.
    sentences = [
        "one flesh one bone one true religion",
        "all flesh is grass",
        "one is all all is one",
    ]
    documents_df = table(
        spark,
        [(s.split(), n) for n, s in enumerate(sentences)],
        "document array<string>, line int",
    )
    result_df = tf_idf(documents_df)
    assert result_df.columns == ["doc_id", *WEIGHT_FIELDS, "document", "line"]
    weights = {(row.line, row.token): row.tf_idf for row in result_df.collect()}
    assert Counter(line for line, _ in weights) == {0: 5, 1: 4, 2: 3}
    assert weights[0, "one"] == 0.8630462173553426
    assert weights[0, "flesh"] == weights[1, "flesh"] == 0.28768207245178085
    assert weights[1, "grass"] == 0.6931471805599453
    assert weights[2, "one"] == weights[2, "all"] == 0.5753641449035617


def test_tf_idf_matches_spark_ml(spark):
    documents_df = prepare_words(read_songs(spark, data_dir("sf0.001"))).select(
        "doc_id", "words"
    )
    vectorizer_model = CountVectorizer(inputCol="words", outputCol="counts").fit(
        documents_df
    )
    counts_df = vectorizer_model.transform(documents_df)
    vocabulary = vectorizer_model.vocabulary
    vectors_df = (
        IDF(inputCol="counts", outputCol="vector")
        .fit(counts_df)
        .transform(counts_df)
        .select("doc_id", "vector")
    )
    expected = [
        (i, vocabulary[j], float(x))
        for i, v in vectors_df.collect()
        for j, x in zip(v.indices, v.values)
    ]
    assert_rows_equal(
        tf_idf(documents_df, Columns(document="words"), keyed=True).select(
            "doc_id", "token", "tf_idf"
        ),
        expected,
    )


def test_null_and_empty_arrays_count_as_documents_and_null_tokens_have_no_weight(spark):
    result_df = tf_idf(create_documents_df(spark, ["a", None, None], [], None))
    assert_rows_equal(
        result_df.select(*WEIGHT_FIELDS),
        [("a", 1, 1, math.log(2), math.log(2)), (None, 2, None, None, None)],
    )


def test_duplicate_documents_get_distinct_ids(spark):
    rows = tf_idf(create_documents_df(spark, ["a"], ["a"])).collect()
    assert len({row.doc_id for row in rows}) == 2
    assert [(row.df, row.tf_idf) for row in rows] == [(2, 0.0), (2, 0.0)]


def test_custom_column_names_allow_input_columns_with_default_names(spark):
    columns = Columns(
        doc_id="row id",
        document="text.words",
        token="term",
        tf="n",
        df="spread",
        idf="rarity",
        tf_idf="w",
    )
    schema = "`text.words` array<string>, token string, doc_id int, tags map<string, int>, app struct<build: int>"
    row = (
        tf_idf(table(spark, [(["a", "a"], "mine", 9, {"k": 1}, (3,))], schema), columns)
        .drop("row id")
        .first()
    )
    computed = {"term": "a", "n": 2, "spread": 1, "rarity": 0.0, "w": 0.0}
    passthrough = {
        "text.words": ["a", "a"],
        "token": "mine",
        "doc_id": 9,
        "tags": {"k": 1},
        "app": {"build": 3},
    }
    assert row.asDict(recursive=True) == computed | passthrough


@pytest.mark.parametrize("name", ["doc_id", "token", "TF", "df", "idf", "tf_idf"])
def test_rejects_input_column_conflicting_with_computed_column(spark, name):
    with pytest.raises(ValueError, match="clash with computed"):
        tf_idf(spark.createDataFrame([], f"document array<string>, {name} int"))


@pytest.mark.parametrize(
    ("schema", "message"),
    [("text string", "Missing columns"), ("document string", "must be an array")],
)
def test_rejects_missing_or_non_array_document_column(spark, schema, message):
    with pytest.raises(ValueError, match=message):
        tf_idf(spark.createDataFrame([], schema))


def test_column_names_conflict_only_within_same_table():
    Columns(raw_text="text", query_text="text")
    with pytest.raises(ValueError, match="token and tf_idf"):
        Columns(token="term", tf_idf="TERM")


def test_doc_ids_are_stable_for_nondeterministic_input(spark):
    with_ids_df = assign_doc_ids(
        spark.range(200, numPartitions=4).selectExpr(
            "reflect('java.util.UUID', 'randomUUID') AS value"
        )
    )
    rows = collect_rows(with_ids_df)
    assert len({doc_id for doc_id, _ in rows}) == 200
    assert_rows_equal(with_ids_df.repartition(3), rows)


def test_task_retries_preserve_unique_doc_ids_and_corpus_size(spark):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a made-up executor failure")

    texts_df = spark.range(50, numPartitions=2).selectExpr(
        "concat('rain word', id) AS raw_text"
    )
    flaky_df = texts_df.mapInArrow(fail_on_first_attempt, texts_df.schema)
    assert assign_doc_ids(flaky_df).select("doc_id").distinct().count() == 50
    assert (
        index_corpus(flaky_df.selectExpr("raw_text AS doc_id", "raw_text")).n_docs == 50
    )


def test_assigns_unique_doc_id_to_each_input_review(spark, awkward_dir):
    reviews = plain.read(awkward_dir, "review_tokens")
    rows = collect_rows(weighting.assign_doc_ids(spark, awkward_dir))
    assert len({row[0] for row in rows} - {None}) == len(reviews)
    expected = [
        (
            r["review_id"],
            r["song_id"],
            None if r["document"] is None else len(r["document"]),
        )
        for r in reviews
    ]
    assert_rows_equal([row[1:] for row in rows], expected)


@pytest.mark.parametrize("n_buckets", [7, 1 << 18])
def test_hashed_tf_idf_merges_colliding_tokens_into_one_feature(
    spark, awkward_dir, n_buckets
):
    term_counts = plain.counts(
        {row["doc_id"]: row["text"] for row in plain.read(awkward_dir, "documents")}
    )
    buckets = {
        i: Counter(zlib.crc32(w.encode()) % n_buckets for w in counts.elements())
        for i, counts in term_counts.items()
    }
    doc_freqs = plain.frequencies(buckets)
    weights = plain.weights(buckets)
    expected = [
        (i, bucket, tf, doc_freqs[bucket], weights[i][bucket])
        for i in buckets
        for bucket, tf in buckets[i].items()
    ]
    assert_rows_equal(weighting.hashed_tf_idf(spark, awkward_dir, n_buckets), expected)
