"""Tests for the predefined jobs and the pipeline, using the sample tables with injected test cases."""

from __future__ import annotations

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termloom.llm import jobs, jobs_sql
from termloom.plans.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_clashing_columns,
    without_clashing_columns,
    split_on_whitespace,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_repeated_spans import brute_force
from tests.llm.test_tokens import make_reference_token_counter, make_reference_encoder
from tests.plain import read
from tests.support import assert_matches_sql, assert_rows_equal, data_dir, collect_rows

COPY, NEAR_COPY, BORROWER, JUNK, EMPTY = range(10_000, 10_005)


def write_with_sample_schemas(folder, **tables):
    for name, rows in tables.items():
        schema = pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder, f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the sample tables with injected duplicates, a repeated passage, corrupted text and a null text."""
    documents, labels, embeddings = (
        read(data_dir("sf0.001"), name)
        for name in ("documents", "labels", "embeddings")
    )
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    base_texts = list(
        dict.fromkeys(
            r["text"]
            for r in documents
            if r["doc_id"] in high_quality_ids and r["n_chars"] > 2000
        )
    )
    injected_texts = {
        COPY: base_texts[0],
        NEAR_COPY: f"{base_texts[1]} One more.",
        BORROWER: " ".join(
            split_on_whitespace(base_texts[2])[::-1]
            + split_on_whitespace(base_texts[3])[20:80]
        ),
        JUNK: " | ".join(split_on_whitespace(base_texts[4])),
        EMPTY: None,
    }
    documents += [
        {"doc_id": doc_id, "text": text, "source": "src0"}
        for doc_id, text in injected_texts.items()
    ]
    embeddings.append(
        {
            "vec_id": COPY,
            "embedding": [2 * value for value in embeddings[7]["embedding"]],
        }
    )
    return write_with_sample_schemas(
        tmp_path_factory.mktemp("planted"),
        documents=documents,
        labels=labels,
        embeddings=embeddings,
    )


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] or "" for row in read(folder, "documents")}


def encoding_digests(encoder, text):
    token_ids = encoder.encode_ordinary(text)
    return (
        len(token_ids),
        sha256(",".join(map(str, token_ids)).encode()).hexdigest(),
        sha256(text.encode()).hexdigest(),
    )


def test_quality_scores_are_accurate_on_holdout_without_label_leakage(
    spark, folder, texts, tmp_path
):
    scores = {
        row[0]: row[1:4] for row in collect_rows(jobs.quality_scores(spark, folder))
    }
    assert all(
        scores[doc_id][0] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id in texts
    )
    labels = read(folder, "labels")
    is_correct = [
        scores[row["doc_id"]][2] == row["quality"]
        for row in labels
        if scores[row["doc_id"]][0]
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct)

    flipped_labels = [
        row | {"quality": row["quality"] ^ scores[row["doc_id"]][0]} for row in labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None} for row in read(folder, "documents")
    ]
    rescored = jobs.quality_scores(
        spark,
        write_with_sample_schemas(
            tmp_path, documents=docs_without_metadata, labels=flipped_labels
        ),
    )
    assert {row[0]: row[1:4] for row in collect_rows(rescored)} == scores


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.line_rules, jobs_sql.LINE_RULE_VERDICTS),
        (jobs.repeated_passages, jobs_sql.REPEATED_PASSAGES),
    ],
    ids=["line rules", "repeated passages"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), sql, folder)


def test_token_counts(spark, folder, texts):
    count_tokens = make_reference_token_counter()
    expected = [
        (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 1024)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        jobs.token_counts(spark, folder).drop("chars_within_limit"), expected
    )


def test_round_trip_digests(spark, folder, texts):
    encoder = make_reference_encoder()
    assert_rows_equal(
        jobs.bpe_round_trip(spark, folder),
        [(i, *encoding_digests(encoder, text)) for i, text in texts.items()],
    )


def test_near_duplicate_documents(spark, folder, texts):
    expected = [
        (doc_id, canonical_id, n, doc_id == canonical_id)
        for doc_id, n, canonical_id in brute_force_clusters(texts.items())
    ]
    assert_rows_equal(jobs.near_duplicate_documents(spark, folder), expected)


def test_near_duplicate_embeddings(spark, folder):
    duplicates = jobs.near_duplicate_embeddings(spark, folder).filter("n_links > 0")
    assert_rows_equal(duplicates, [(7, 1, 7, True, 1.0), (COPY, 1, 7, False, 1.0)])


def test_document_shards(spark, folder, texts):
    assignments = collect_rows(
        jobs.document_shards(spark, folder).select(
            "doc_id", "shard", "law", "grown_shard"
        )
    )
    assert sorted(row[0] for row in assignments) == sorted(texts)
    assert {row[1:] for row in assignments} == {
        (shard, "bytes", None) for shard in range(jobs.N_SHARDS)
    }


def test_source_mixture(spark, folder, texts):
    budgets = dict(
        collect_rows(jobs.source_mixture(spark, folder).select("source", "budget"))
    )
    assert sum(budgets.values()) == pytest.approx(
        sum(len(split_on_whitespace(text)) + 1 for text in texts.values()), abs=10
    )


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, folder, texts, monkeypatch
):
    outputs = []
    original_write_table = corpus_pipeline.write_table

    def write_table_spy(df, path):
        outputs.append(original_write_table(df, path))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    encoded = corpus_pipeline.run(spark, folder)
    assert all(
        output.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
        for output in outputs[:-1]
    )
    filtered, deduped, span_deduped, mixed = (
        collect_rows(output.select("doc_id", "text")) for output in outputs[:-1]
    )

    high_quality_ids = {
        row["doc_id"] for row in read(folder, "labels") if row["quality"] == 1
    }
    assert set(filtered) <= texts.items() and not {JUNK, EMPTY} & dict(filtered).keys()
    assert high_quality_ids | {COPY, NEAR_COPY, BORROWER} <= dict(filtered).keys()
    assert_rows_equal(
        deduped,
        [
            (i, texts[i])
            for i, _, canonical_id in brute_force_clusters(filtered)
            if i == canonical_id
        ],
    )
    assert not {COPY, NEAR_COPY} & dict(deduped).keys()
    assert_rows_equal(
        [(i, split_on_whitespace(text)) for i, text in span_deduped],
        [(i, words) for i, _, _, words in brute_force(deduped, 35) if words],
    )
    assert (
        len(split_on_whitespace(dict(span_deduped)[BORROWER]))
        <= len(split_on_whitespace(texts[BORROWER])) - 60
    )
    assert set(mixed) < set(span_deduped) and len(set(mixed)) < len(mixed)
    encoder = make_reference_encoder()
    assert_rows_equal(
        encoded,
        [
            (i, *encoding_digests(encoder, text), encoder.encode_ordinary(text))
            for i, text in mixed
        ],
    )


def test_every_stage_handles_edge_cases_and_empty_input(spark, folder, texts):
    base_text = texts[COPY]
    rows = [
        (20_000 + i, text, None, [None, "a"][i % 2], None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, base_text * 100])
    ]
    rows += [
        (None, base_text, "en", "a", 1),
        *[(30_000, " ".join(split_on_whitespace(base_text)[::-1]), "en", "b", 1)] * 2,
    ]
    sample = spark.read.parquet(f"{folder}/documents.parquet")
    edge_case_docs = with_clashing_columns(
        materialize(sample.union(spark.createDataFrame(rows, sample.schema)))
    )

    def run_stage(stage, docs):
        result = stage(spark, docs, folder)
        return (
            result.collect()
            if stage is corpus_pipeline.encode_tokens
            else without_clashing_columns(result)
        )

    with ThreadPoolExecutor(5) as pool:
        stages = [stage for _, stage in corpus_pipeline.STAGES]
        full_results, empty_results = (
            pool.map(partial(run_stage, docs=docs), stages)
            for docs in (edge_case_docs, edge_case_docs.limit(0))
        )
    assert not any(empty_results)
    filtered, deduped, span_deduped, mixed, encoded = (
        Counter(row[0] for row in result) for result in full_results
    )
    checked_ids = (20_000, 20_001, None, 30_000)
    assert [
        [counts[doc_id] for doc_id in checked_ids]
        for counts in (filtered, deduped, span_deduped, encoded)
    ] == [
        [0, 0, 1, 2],
        [1, 1, 0, 1],
        [1, 1, 0, 0],
        [1, 1, 1, 2],
    ]
    assert mixed[20_000] > 0 and mixed[30_000] in (2, 4, 6, 8)
