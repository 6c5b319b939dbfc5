"""Batch and streaming access to the Parquet tables in a data directory."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from termloom.plans.scratch import scratch_path, write_table

STREAM_SCHEMAS = {
    "song_files": (
        "doc_id bigint, doc_name string, doc_path string, raw_text string, artist_id bigint,"
        " lang string, genre string, modified_at timestamp"
    ),
    "song_changes": (
        "change_id bigint, doc_id bigint, op string, doc_name string, doc_path string, raw_text string,"
        " changed_at timestamp, received_at timestamp"
    ),
    "search_queries": (
        "query_id bigint, user_id bigint, query_text string, lang string, max_docs int, page_no int,"
        " submitted_at timestamp, received_at timestamp"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table as a file stream, with a soft limit of ``bytes_per_batch`` per micro-batch."""
    # The file source requires a directory or a glob; a glob also supports single-file tables.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(STREAM_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(f"{escaped_dir}/{{{name}}}.parquet")


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a temporary path that lasts until the application exits."""
    return str(output) if output else scratch_path(spark, "output")


def save_result(result: DataFrame, output: str | None) -> DataFrame:
    """Write a job's result as a new Parquet table and return the stored rows."""
    return write_table(result, output_folder(result.sparkSession, output))
