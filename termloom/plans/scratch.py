"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives Spark accurate size
statistics, so that later joins broadcast it only when it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termloom.sources.filesystem import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)
_scratch_tables: WeakKeyDictionary[DataFrame, tuple[TemporaryFolder, str]] = (
    WeakKeyDictionary()
)

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="termloom-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is valid until the enclosing ``scratch_scope`` (or, if none, the application) ends."""
    return f"{_current_folder(spark).path}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all intermediate tables created in this context on exit. Write or collect results inside it."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    reset_token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(reset_token)
        folder.remove()


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Fails if the path already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_bucketed_table(
    rows: DataFrame, path: str, key: str, n_buckets: int, *, in_place: bool = False
) -> DataFrame:
    """Like ``write_table``, but bucket by ``key`` so that joins on it do not shuffle the table.

    Spark only supports bucketing through its catalog. The entry is dropped immediately, but the files remain.

    :param in_place: whether the rows are already partitioned by bucket and can be written without a shuffle.
    """
    spark = rows.sparkSession
    name = f"termloom_{uuid.uuid4().hex}"
    partitioned = rows if in_place else rows.repartition(n_buckets, key)
    partitioned.write.bucketBy(n_buckets, key).saveAsTable(name, "parquet", path=path)
    try:
        return spark.table(name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {name}")


def materialize(
    rows: DataFrame, write: Callable[[DataFrame, str], DataFrame] | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return it. Upstream shuffle files are cleaned up."""
    spark = rows.sparkSession
    folder = _current_folder(spark)
    name = f"table-{uuid.uuid4().hex}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        materialized = (write or write_table)(rows, f"{folder.path}/{name}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    _scratch_tables[materialized] = folder, name
    return materialized


def release_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for table in tables:
        if location := _scratch_tables.pop(table, None):
            folder, name = location
            folder.remove_entry(name)


def store_with_metrics(
    rows: DataFrame,
    store: Callable[[DataFrame], DataFrame] = materialize,
    **metrics: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Store ``rows`` and compute SQL aggregates in the same pass. Null results, such as empty sums, become 0."""
    observation = Observation()
    stored = store(
        rows.observe(
            observation, *(F.expr(expr).alias(name) for name, expr in metrics.items())
        )
    )
    values = observation.get
    return stored, {name: values[name] or 0 for name in metrics}


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scope.get() or _application_folder(spark, get_shared_folder(spark))


@cache
def _application_folder(spark: SparkSession, parent: str) -> TemporaryFolder:
    return TemporaryFolder(spark, parent)
