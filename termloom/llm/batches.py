"""Helpers for running NumPy code over a column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.plans.sizing import ensure_parallelism

# Sized so that the intermediate arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 19

Arrays = Sequence[pa.Array | np.ndarray | list]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Arrays],
    schema: str | StructType,
    *,
    sized_by: str = "text",
    chunk_size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows with about ``chunk_size`` bytes or elements in column ``sized_by``."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, sized_by, chunk_size):
                yield to_record_batch(func(chunk), arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Arrays],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with the columns ``func`` computes from its text. Nulls are passed as empty strings."""
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return map_chunks(
        ensure_parallelism(texts),
        lambda chunk: [chunk["doc_id"], *func(chunk["text"])],
        f"doc_id long, {schema}",
        chunk_size=chunk_bytes,
    )


def split_batch(
    batch: pa.RecordBatch, sized_by: str, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into roughly equal chunks, each no larger than ``chunk_size`` plus one row."""
    column = batch[sized_by]
    length_func = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_func(column).fill_null(0).to_numpy() + 1)
    if len(batch):
        n_chunks = -(-offsets[-1] // chunk_size)
        for start, end in iter_runs(offsets[:-1] * n_chunks // offsets[-1]):
            yield batch.slice(start, end - start)


def to_record_batch(arrays: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from Arrow arrays, NumPy arrays or lists, cast to the types in ``schema``."""
    columns = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(arrays, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(columns, schema=schema)


def to_utf8_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_utf8_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary array with one value per row."""
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by slicing ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to cumulative offsets starting at 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts when any of the parallel ``keys`` changes value."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def iter_runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the half-open ``(start, end)`` range of each run of equal keys."""
    starts = find_run_starts(*keys).tolist()
    return zip(starts, [*starts[1:], len(keys[0])])
