"""Helpers for comparing Spark results with SQL and with plain Python values."""

from __future__ import annotations

import math
import os
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from termloom.plans.scratch import materialize
from termloom.plans.sizing import (
    BROADCAST_BYTES,
    MAX_FAN_OUT,
    ROWS_PER_TASK,
    SMALL_INPUT_BYTES,
)

# These settings force the query plans for very large inputs, even on tiny tables.
FORCE_PRUNING_SETTINGS = {ROWS_PER_TASK: "20", MAX_FAN_OUT: "0"}
FORCE_LARGE_INPUT_SETTINGS = {
    **FORCE_PRUNING_SETTINGS,
    SMALL_INPUT_BYTES: "0",
    BROADCAST_BYTES: "2000",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def data_dir(name: str) -> str:
    """Return the directory of the named test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small materialized DataFrame that Spark scans as a regular table, without Python workers."""
    return materialize(spark.createDataFrame(list(rows), schema))


def make_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a corpus DataFrame from the given texts, with IDs starting at 1."""
    rows = [
        (i, f"{i}.txt", f"/texts/{i}.txt", text)
        for i, text in enumerate(texts, start=1)
    ]
    return table(
        spark, rows, "doc_id bigint, doc_name string, doc_path string, raw_text string"
    )


def make_queries(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of queries from the given texts, with IDs starting at 1."""
    return table(spark, enumerate(texts, start=1), "query_id bigint, query_text string")


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the Parquet tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(input_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to timezone-naive UTC."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal, ignoring order and allowing for floating-point error."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame | pa.Table) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row!r:.400} != {expected_row!r:.400}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, input_dir: str) -> None:
    """Assert that column names, types and rows match the output of the reference SQL."""
    actual = _as_arrow(result)
    expected = _as_arrow(run_sql(sql, input_dir))
    assert _schema_signature(actual) == _schema_signature(
        expected
    ), f"{_schema_signature(actual)} != {_schema_signature(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def running(
    spark: SparkSession, job: Callable, *arguments: object, **options: object
) -> Iterator[Future]:
    """Run a non-terminating job in a background thread and stop active streaming queries on exit."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, *arguments, **options)
        try:
            yield future
        finally:
            while not future.done():
                for query in spark.streams.active:
                    query.stop()
                time.sleep(0.1)


def wait_until(job: Future, condition: Callable[[], object]) -> None:
    """Poll until ``condition`` holds. Fail on timeout or if the job started by ``running`` exits first."""
    deadline = time.monotonic() + 180
    while not condition():
        assert not job.done(), job.result()
        assert time.monotonic() < deadline
        time.sleep(0.1)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in result.columns
    ]
    return pa.table(columns, result.column_names)


def _schema_signature(result: pa.Table) -> list[str]:
    return [f"{field.name} {field.type}" for field in result.schema]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
