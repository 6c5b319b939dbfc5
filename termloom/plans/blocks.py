"""Block-wise multiplication of two tables of sparse vectors, one block pair per task.

Joining entries on token produces one row per partial product, all of which must be shuffled for
aggregation. Instead, each table is materialized once as blocks of complete vectors, and the blocks are
cross joined. Each task has every partial product for its pairs, so it emits only the final sums needed.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from termloom.plans.scratch import materialize
from termloom.plans.sizing import BLOCK_ENTRIES, get_size_setting

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Named arrays: ``id`` and ``size`` per vector; ``row`` (vector index) and ``token`` (index into the
# block's ``vocabulary``) per entry; and any other columns passed to ``pack_vector_blocks``.
Block = SimpleNamespace

_CHUNK_SIZE = 1 << 16
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "2g",
    "spark.sql.files.openCostInBytes": "2g",
}


def block_count(spark: SparkSession, n_entries: int, min_blocks: float = 1) -> int:
    """Return the number of blocks needed for each block to fit in a task's memory."""
    return math.ceil(
        max(min_blocks, n_entries / get_size_setting(spark, BLOCK_ENTRIES))
    )


def partition_entries(vectors: DataFrame, n_blocks: int) -> DataFrame:
    """Repartition evenly, sort by ``id`` and explode ``entries`` (must be non-empty) for ``pack_vector_blocks``."""
    vector_cols = vectors.drop("entries").columns
    # An inner explode would add a filter that recomputes the array.
    exploded = (
        vectors.repartition(n_blocks)
        .sortWithinPartitions("id")
        .select(*vector_cols, F.posexplode_outer("entries"))
    )
    return exploded.selectExpr(*vector_cols, "pos = 0 AS is_first", "col.*")


def pack_vector_blocks(
    entries: DataFrame, vector_cols: Sequence[str] = (), lists_by: Sequence[str] = ()
) -> DataFrame:
    """Pack each partition into a single ``number, block`` row and materialize the result.

    :param entries: ``id, token`` and numeric columns, contiguous per vector, with ``is_first`` marking each start.
    :param vector_cols: columns that are constant within a vector.
    :param lists_by: columns that each get a ``by_<column>`` sort index, ordered by token, then descending value.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty := [batch for batch in batches if batch.num_rows]):
            return
        rows = pa.concat_batches(non_empty)
        arrays = dict(zip(rows.column_names, rows.columns))
        offsets = np.flatnonzero(arrays.pop("is_first"))
        tokens = rows["token"].dictionary_encode()
        arrays |= {name: rows[name].take(offsets) for name in ("id", *vector_cols)}
        arrays |= {
            "token": tokens.indices,
            "vocabulary": tokens.dictionary,
            "size": np.diff(offsets, append=len(rows)),
        }
        for name in lists_by:
            unique_values, value_ranks = np.unique(
                -arrays[name].to_numpy(), return_inverse=True
            )
            order, _ = argsort_groups(
                tokens.indices.to_numpy().astype(np.int64) * len(unique_values)
                + value_ranks
            )
            arrays[f"by_{name}"] = order.astype(np.int32)
        yield pa.record_batch(
            {
                "number": [TaskContext.get().partitionId()],
                "block": [serialize_arrays(arrays)],
            }
        )

    return materialize(
        entries.mapInArrow(pack_partition, "number bigint, block binary")
    )


def pack_posting_lists(postings: DataFrame, n_blocks: int) -> DataFrame:
    """Pack ``id, token, weight, sure`` rows into compressed ``number, block`` rows, range partitioned by ``id``.

    Entries are stored in token-major order, which takes a fraction of the space of ``pack_vector_blocks``.
    Unpacked blocks have ``by_token`` and ``by_weight`` sort indices. A vector is ``sure`` if all its entries are.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if non_empty := [batch for batch in batches if batch.num_rows]:
            serialized = serialize_arrays(
                _build_posting_arrays(pa.concat_batches(non_empty)), "zstd"
            )
            yield pa.record_batch(
                {"number": [TaskContext.get().partitionId()], "block": [serialized]}
            )

    partitioned = postings.repartitionByRange(n_blocks, "id")
    # Indexing integer ids in Arrow is much faster than a window sort, but Arrow cannot compare every type.
    if not isinstance(postings.schema["id"].dataType, IntegralType):
        partitioned = partitioned.withColumn(
            "is_first", F.row_number().over(Window.partitionBy("id").orderBy("id")) == 1
        )
    return partitioned.mapInArrow(pack_partition, "number bigint, block binary")


def bundle_blocks(blocks: DataFrame, n_bundles: int) -> DataFrame:
    """Materialize several blocks per row so that a ``cross_blocks`` task reads its left block once per bundle."""
    members = blocks.selectExpr(
        f"int(number % {n_bundles}) AS bundle", "struct(number, block) AS member"
    )
    return materialize(
        members.repartitionById(n_bundles, "bundle")
        .groupBy("bundle")
        .agg(F.collect_list("member"))
    )


def map_blocks(
    blocks: DataFrame,
    block_fn: Callable[..., pa.RecordBatch],
    schema: str,
    **options: object,
) -> DataFrame:
    """Apply ``block_fn(block, **options)`` to each block."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, block in zip(*batch.columns):
                yield block_fn(_unpack_block(block_id, block), **options)

    cloudpickle.register_pickle_by_value(sys.modules[block_fn.__module__])
    return blocks.mapInArrow(map_partition, schema)


def cross_blocks(
    left: DataFrame,
    right: DataFrame,
    multiply: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType,
    where: str = "true",
    **options: object,
) -> DataFrame:
    """Materialize ``multiply(block, other_block, **options)`` for each block pair, without shuffling the blocks.

    :param right: blocks or block bundles.
    :param where: SQL predicate on ``number`` and ``other_number`` that filters the pairs.
    """

    def multiply_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left_id, left_data, right_id, right_data in zip(*batch.columns):
                left_block = _unpack_block(left_id, left_data)
                members = (
                    zip(*right_data.values.flatten())
                    if isinstance(right_data, pa.ListScalar)
                    else [(right_id, right_data)]
                )
                for member in members:
                    yield from multiply(left_block, _unpack_block(*member), **options)

    cloudpickle.register_pickle_by_value(sys.modules[multiply.__module__])
    pairs = (
        left.hint("shuffle_replicate_nl")
        .crossJoin(right.toDF("other_number", "other_block"))
        .filter(where)
    )
    with file_per_task(left.sparkSession):
        return materialize(pairs.mapInArrow(multiply_pairs, schema))


@contextmanager
def file_per_task(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to read one file per task, without splitting or combining files."""
    conf = spark.conf
    previous_settings = {name: conf.get(name) for name in _FILE_PER_TASK_SETTINGS}
    try:
        for name, value in _FILE_PER_TASK_SETTINGS.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            conf.set(name, value)


def serialize_arrays(
    arrays: dict[str, pa.Array | np.ndarray], compression: str | None = None
) -> bytes:
    """Serialize named arrays of any length to Arrow IPC bytes, which Spark treats as one opaque value."""
    batch = pa.record_batch(
        {name: pa.ListArray.from_arrays([0, len(a)], a) for name, a in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(serialized: pa.BinaryScalar) -> dict[str, pa.Array]:
    """Deserialize the named arrays written by ``serialize_arrays``."""
    batch = pa.ipc.open_stream(serialized.as_buffer()).read_next_batch()
    return {name: batch[name].values for name in batch.column_names}


def remap_token_ids(block: Block, target: Block) -> np.ndarray:
    """Map each entry's token to its index in the ``target`` block's vocabulary, or -1 if it is missing."""
    return (
        pc.index_in(block.vocabulary, target.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)[block.token]
    )


def chunk_by_cost(
    costs: np.ndarray, group_ids: np.ndarray | None = None
) -> Iterator[slice]:
    """Return slices sized by total cost to fit the CPU cache. Groups in the sorted ``group_ids`` are never split."""
    boundaries = np.flatnonzero(
        np.diff((np.cumsum(costs) - costs) // _CHUNK_SIZE, prepend=-1)
    )
    if group_ids is not None:
        boundaries = np.unique(np.searchsorted(group_ids, group_ids[boundaries]))
    return (slice(start, end) for start, end in pairwise([*boundaries, len(costs)]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def argsort_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of integer keys and the start offset of each distinct key in sorted order."""
    index_bits = len(keys).bit_length()
    # Sorting keys with their index packed into the low bits is several times faster than argsort.
    if int(keys.max()).bit_length() + index_bits < 64:
        order = np.sort(keys << index_bits | np.arange(len(keys))) & (
            (1 << index_bits) - 1
        )
    else:
        order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    return order, np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1]))


def _build_posting_arrays(batch: pa.RecordBatch) -> dict[str, pa.Array | np.ndarray]:
    """Build the arrays that ``pack_posting_lists`` stores for one partition. Duplicate postings are summed."""
    if "is_first" in batch.column_names:
        ids = batch["id"].filter(batch["is_first"])
        row_indices = np.cumsum(batch["is_first"]) - 1
    else:
        ids = batch["id"].unique().sort(null_placement="at_start")
        row_indices = pc.index_in(batch["id"], ids).to_numpy()
    tokens = batch["token"].dictionary_encode()
    token_ids = tokens.indices.to_numpy().astype(np.int64)
    order, offsets = argsort_groups(token_ids * len(ids) + row_indices)
    token_ids = token_ids[order[offsets]]
    weights = np.add.reduceat(batch["weight"].to_numpy()[order], offsets)
    unique_values = np.unique(-weights)
    by_weight, _ = argsort_groups(
        token_ids * len(unique_values) + np.searchsorted(unique_values, -weights)
    )
    return {
        "id": ids,
        "sure": np.bincount(row_indices[~np.asarray(batch["sure"])], minlength=len(ids))
        == 0,
        "vocabulary": tokens.dictionary,
        "length": np.bincount(token_ids),
        "row": row_indices[order[offsets]].astype(np.min_scalar_type(len(ids))),
        "weight": weights,
        # Adjacent entries of equal weight shift equally, so relative offsets compress better than absolute indices.
        "shift": (by_weight - np.arange(len(weights))).astype(np.int32),
    }


def _unpack_block(block_id: pa.Int64Scalar, serialized: pa.BinaryScalar) -> Block:
    arrays = deserialize_arrays(serialized)
    keys = {name: arrays.pop(name) for name in ("id", "vocabulary")}
    aligned = {
        name: np.require(values, requirements="A") for name, values in arrays.items()
    }
    block = Block(number=block_id.as_py(), **keys, **aligned)
    if "shift" in arrays:
        block.token = np.repeat(np.arange(len(block.length)), block.length)
        block.by_token, block.by_weight = slice(None), block.shift + np.arange(
            len(block.shift)
        )
    else:
        block.row = np.repeat(np.arange(len(block.size)), block.size)
    return block
