"""Read a directory of text files as a corpus table.

Spark's built-in file readers skip empty files and names that start with a dot or an underscore.
This reader treats every regular file as a document. The listing is fetched and written one page
at a time, so no process holds all of it in memory. The files are then read in parallel.

A local path must be mounted on every node. URIs (``hdfs://``, ``s3a://``, ``gs://``) are listed
through Hadoop, and their files are opened with ``pyarrow.fs``.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from hashlib import sha256
from itertools import batched
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.columns import DEFAULT_COLUMNS, Columns
from termloom.plans.scratch import materialize, scratch_path
from termloom.sources.filesystem import Folder

FILES_PER_PAGE = 200_000
FILES_PER_TASK = 10_000
BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20

# Pickle this module's task functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_text_directory(
    spark: SparkSession,
    directory: str,
    columns: Columns = DEFAULT_COLUMNS,
    *,
    encoding: str = "utf-8",
    with_digest: bool = False,
) -> DataFrame:
    """Read ``directory`` non-recursively into one row per file: id, name, absolute path and full text.

    Ids increase in file name order and are stable across evaluations of the result. Bytes that are
    invalid in ``encoding`` become U+FFFD; line endings and byte order marks are preserved.

    :param with_digest: add ``digest``, the SHA-256 of each file's bytes.
    :raises ValueError: if the path is not a directory or contains no files.
    """
    directory = _absolute(str(directory))
    filesystem, root = _open(directory)
    if filesystem.get_file_info(root).type != arrow_fs.FileType.Directory:
        raise ValueError(f"{directory} is not a directory")

    listing_path = scratch_path(spark, "listing")
    n_files = 0
    n_bytes = 0
    for page in batched(_list_files(spark, directory), FILES_PER_PAGE):
        names, sizes = zip(*page)
        spark.createDataFrame(pa.table({"doc_name": names})).coalesce(1).write.mode(
            "append"
        ).parquet(listing_path)
        n_files = n_files + len(page)
        n_bytes = n_bytes + sum(sizes)
    if not n_files:
        raise ValueError(f"The directory {directory} holds no files")

    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        n_files // FILES_PER_TASK,
        n_bytes // BYTES_PER_TASK,
    )
    sorted_names = (
        spark.read.schema("doc_name string").parquet(listing_path).orderBy("doc_name")
    )
    files = materialize(
        sorted_names.select(F.monotonically_increasing_id().alias("doc_id"), "doc_name")
    )
    texts = files.repartition(n_tasks, "doc_id").mapInArrow(
        lambda batches: _read_files(directory, encoding, batches),
        "doc_id bigint, doc_name string, raw_text string, digest binary",
    )
    doc_path = F.concat(F.lit(directory.rstrip("/") + "/"), "doc_name")
    corpus = texts.select(
        "doc_id", "doc_name", doc_path.alias("doc_path"), "raw_text", "digest"
    )
    return columns.give(corpus if with_digest else corpus.drop("digest"))


def _absolute(directory: str) -> str:
    """Convert local paths and ``file:`` URIs to absolute paths; return other URIs unchanged."""
    if not directory:
        raise ValueError("An empty path is not a directory")
    scheme = urlsplit(directory).scheme
    if scheme == "file":
        return arrow_fs.FileSystem.from_uri(directory)[1]
    return directory if scheme else os.path.abspath(directory)


def _open(directory: str) -> tuple[arrow_fs.FileSystem, str]:
    if not urlsplit(directory).scheme:
        return arrow_fs.LocalFileSystem(), directory
    return arrow_fs.FileSystem.from_uri(directory.replace("s3a://", "s3://", 1))


def _list_files(spark: SparkSession, directory: str) -> Iterator[tuple[str, int]]:
    if urlsplit(directory).scheme:
        yield from Folder(spark, directory).files()
    else:
        with os.scandir(directory) as entries:
            yield from (
                (entry.name, entry.stat().st_size)
                for entry in entries
                if entry.is_file()
            )


def _read_files(
    directory: str, encoding: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = _open(directory)
    for batch in batches:
        texts, digests, n_bytes = [], [], 0
        for n_read, name in enumerate(batch["doc_name"].to_pylist(), start=1):
            with filesystem.open_input_stream(
                f"{root}/{name}", compression=None
            ) as file:
                content = file.readall()
            texts.append(content.decode(encoding, errors="replace"))
            digests.append(sha256(content).digest())
            n_bytes += len(content)
            if n_bytes >= _BYTES_PER_BATCH or n_read == batch.num_rows:
                files = batch.slice(n_read - len(texts), len(texts))
                yield files.append_column("raw_text", pa.array(texts)).append_column(
                    "digest", pa.array(digests)
                )
                texts, digests, n_bytes = [], [], 0
