"""Equi-joins for heavily skewed join keys.

Spark's adaptive skew handling considers only input bytes, and does not apply when a side is already
partitioned by the join key. These joins detect hot keys and salt them explicitly. Small inputs use a
plain join. The result is the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.scratch import materialize
from termloom.plans.sizing import (
    BROADCAST_BYTES,
    ROWS_PER_TASK,
    materialize_if_multi_source,
    fits_broadcast,
    is_small_input,
    get_size_setting,
    within_broadcast_budget,
)

# Caps the broadcast list of hot keys. Any other key accounts for less than 1 / MAX_HOT_KEYS of a join's work.
MAX_HOT_KEYS = 20_000

MAX_FILTER_VALUES = 2000

_MAX_SALT_BUCKETS = 20_000
_PROBES_PER_TASK = 100
_MAX_BROADCAST_KEY_BYTES = 64
_BLOOM_HASH_COUNT = 4
_BLOOM_KEYS_PER_CELL = 12
_BLOOM_CELL_BYTES = 100


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has only a few rows per key.

    Hot keys are salted across several tasks, and their lookup rows are replicated to each task.

    :param how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    keys = _as_list(on)
    if is_small_input(df) or fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    df = materialize_if_multi_source(df)
    rows_per_task = get_size_setting(df.sparkSession, ROWS_PER_TASK)
    # A small sample is enough to detect hot keys. The join itself uses all rows.
    fraction = min(1.0, _PROBES_PER_TASK / rows_per_task)
    key_counts = _count_rows_by_key(df.sample(fraction, seed=0), keys, "n").select(
        "key_hash", (F.col("n") / fraction).alias("n_left"), F.lit(1).alias("n_right")
    )
    return _salted_join(df, lookup_df, keys, how, key_counts)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, which must have unique keys. Small key sets are pushed down to the scan."""
    values = None if is_small_input(df) else _collect_filter_values(keys_df.select(key))
    return (
        lookup_join(df, keys_df.select(key), key, "left_semi")
        if values is None
        else df.filter(F.col(key).isin(values))
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` before a join, without shuffling it. May keep false positives.

    If there are too many keys to broadcast, a Bloom filter of bounded size is used instead.
    Exceeding its capacity only increases the false positive rate.

    :param keys_df: read more than once, so it should be materialized or cheap to compute. May have duplicate keys.
    """
    keys, spark = _as_list(on), df.sparkSession
    if fits_broadcast(keys_df):
        return df.join(F.broadcast(keys_df.select(*keys)), keys, "left_semi").select(
            *df.columns
        )
    n_cells = 1 + min(
        keys_df.count() // _BLOOM_KEYS_PER_CELL,
        get_size_setting(spark, BROADCAST_BYTES) // _BLOOM_CELL_BYTES,
    )
    cell = F.pmod("_hash", F.lit(n_cells))
    masks = {
        f"_bits{i}": F.expr(f"shiftleft(1L, int((_hash >> {40 + 6 * i}) & 63))")
        for i in range(_BLOOM_HASH_COUNT)
    }
    hashes = keys_df.select(
        F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys)).alias(
            "_hash"
        )
    )
    bloom_filter = hashes.groupBy(cell.alias("_cell")).agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    might_contain = [
        cell == F.col("_cell"),
        *(F.col(name).bitwiseAND(mask) != 0 for name, mask in masks.items()),
    ]
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    return hashed.join(
        F.broadcast(materialize(bloom_filter)), might_contain, "left_semi"
    ).drop("_hash")


def _collect_filter_values(df: DataFrame) -> list | None:
    """Collect the values of a single-column DataFrame, or return None if there are too many for an IN filter."""
    values = [value for (value,) in df.take(MAX_FILTER_VALUES + 1)]
    return values if len(values) <= MAX_FILTER_VALUES else None


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    n_pairs: float = math.inf,
) -> DataFrame:
    """Inner join two tables that may both have duplicate keys, balancing the output across tasks.

    Output rows are counted per key even if one side is small, since two small tables can produce a very large result.

    :param n_pairs: the output row count, if known. Per-key counting is skipped if the output fits in one task.
    """
    keys = _as_list(on)
    if n_pairs <= get_size_setting(left.sparkSession, ROWS_PER_TASK):
        return left.join(right, keys)
    left = materialize_if_multi_source(left)
    right = materialize_if_multi_source(right)
    key_counts = _count_rows_by_key(left, keys, "n_left").join(
        _count_rows_by_key(right, keys, "n_right"), "key_hash"
    )
    return _salted_join(left, right, keys, "inner", key_counts, multiplies=True)


def lookup_tokens(
    rows: DataFrame,
    token_stats: DataFrame,
    how: str = "inner",
    *,
    vector_size: int = 0,
    counted: bool = False,
) -> DataFrame:
    """Join ``rows`` on ``token`` to a table with one row of statistics per token, including document frequency ``df``.

    The vocabulary grows with the corpus, but a few tokens account for most of any text. The most
    frequent tokens are therefore broadcast, up to a fixed byte budget, and only the rows for
    the remaining tokens are shuffled.

    :param how: ``inner`` or ``left``.
    :param vector_size: the length of the array column in ``token_stats``, if there is one.
    :param counted: whether ``df`` bounds each token's row count, which avoids materializing and sampling for hot keys.
    """
    return reduce(
        DataFrame.unionByName,
        split_token_lookup(
            rows, token_stats, how, vector_size=vector_size, counted=counted
        ),
    )


def split_token_lookup(
    rows: DataFrame,
    token_stats: DataFrame,
    how: str = "inner",
    *,
    vector_size: int = 0,
    counted: bool = False,
) -> list[DataFrame]:
    """Return the joins that ``lookup_tokens`` unions. Any broadcast join comes first and keeps the input partitioning."""
    token_stats = (
        token_stats if fits_broadcast(token_stats) else materialize(token_stats)
    )
    if fits_broadcast(token_stats):
        return [rows.join(F.broadcast(token_stats), "token", how)]
    if is_small_input(rows):
        return [rows.join(token_stats, "token", how)]
    numeric_bytes = 8 * (len(token_stats.columns) + vector_size)
    n_tokens, token_bytes = token_stats.selectExpr(
        "count(*)", "coalesce(sum(octet_length(string(token))), 0)"
    ).first()
    if within_broadcast_budget(
        rows.sparkSession, n_tokens, token_bytes + n_tokens * numeric_bytes
    ):
        return [rows.join(F.broadcast(token_stats), "token", how)]
    rows = materialize_if_multi_source(rows)
    row_bytes = _MAX_BROADCAST_KEY_BYTES + numeric_bytes
    n_common = get_size_setting(rows.sparkSession, BROADCAST_BYTES) // row_bytes
    short_tokens = token_stats.filter(
        F.octet_length(F.col("token").cast("string")) <= _MAX_BROADCAST_KEY_BYTES
    )
    common_tokens = materialize(
        short_tokens.filter(
            F.col("df") >= _df_threshold_for_top_tokens(short_tokens, n_common)
        )
    )
    rare_rows = rows.join(
        F.broadcast(common_tokens.select("token")), "token", "left_anti"
    )
    if not counted:
        return [
            rows.join(F.broadcast(common_tokens), "token"),
            lookup_join(rare_rows, token_stats, "token", how),
        ]
    # Null tokens never match and have no document frequency to reveal skew, so keep them out of the shuffle.
    broadcast_joined = rows.join(F.broadcast(common_tokens), "token", how).filter(
        "df IS NOT NULL OR token IS NULL"
    )
    rare_tokens = token_stats.join(
        F.broadcast(common_tokens.select("token")), "token", "left_anti"
    )
    key_counts = rare_tokens.selectExpr(
        "xxhash64(token) AS key_hash", "df AS n_left", "1 AS n_right"
    )
    return [
        broadcast_joined,
        _salted_join(
            rare_rows.filter("token IS NOT NULL"),
            rare_tokens,
            ["token"],
            how,
            key_counts,
        ),
    ]


def _df_threshold_for_top_tokens(token_stats: DataFrame, n_tokens: int) -> int:
    """Return a power-of-two ``df`` threshold that selects at most ``n_tokens`` tokens, or 0 if all tokens fit."""
    bit_lengths = (
        token_stats.groupBy(F.length(F.bin("df")).alias("bits")).count().collect()
    )
    for bits, count in sorted(bit_lengths, reverse=True):
        n_tokens -= count
        if n_tokens < 0:
            return 1 << bits
    return 0


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
    *,
    multiplies: bool = False,
) -> DataFrame:
    """Join with each hot key split over a grid of salt buckets, so that every row pair matches in exactly one bucket.

    :param multiplies: whether the output may be far larger than the input, so Spark must not coalesce small partitions.
    """
    spark = left.sparkSession
    rows_per_task = get_size_setting(spark, ROWS_PER_TASK)
    n_pairs = F.col("n_left").cast("double") * F.col("n_right")
    hot_keys = (
        key_counts.filter(n_pairs > rows_per_task)
        .orderBy(n_pairs.desc())
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return left.join(right, keys, how)
    left_slices, right_slices = zip(
        *(_salt_grid_shape(key.n_left, key.n_right, rows_per_task) for key in hot_keys)
    )
    # An Arrow table becomes a local relation, which does not require Python on the executors.
    salt_grids = spark.createDataFrame(
        pa.table(
            {
                "_key_hash": pa.array([key.key_hash for key in hot_keys], pa.int64()),
                "_left_slices": pa.array(left_slices, pa.int32()),
                "_right_slices": pa.array(right_slices, pa.int32()),
            }
        )
    )

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        n_slices, n_replicas = (
            F.coalesce(f"_{name}_slices", F.lit(1)) for name in (side, other_side)
        )
        return (
            df.join(
                F.broadcast(salt_grids), F.xxhash64(*keys) == F.col("_key_hash"), "left"
            )
            .withColumn(f"_{side}_slice", F.pmod(_row_hash(df), n_slices).cast("int"))
            .withColumn(
                f"_{other_side}_slice", F.explode(F.sequence(F.lit(0), n_replicas - 1))
            )
            .drop(*salt_grids.columns)
        )

    salt_cols = ["_left_slice", "_right_slice"]
    left, right = add_salt(left, "left", "right"), add_salt(right, "right", "left")
    if multiplies:
        n_buckets = math.sumprod(left_slices, right_slices)
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            min(n_buckets, _MAX_SALT_BUCKETS),
        )
        left, right = (
            df.repartition(n_partitions, *keys, *salt_cols) for df in (left, right)
        )
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def _salt_grid_shape(
    n_left: float, n_right: float, rows_per_task: int
) -> tuple[int, int]:
    """Return the slice count per side for task-sized buckets, as square as possible to minimize replication."""
    right_rows = min(n_right, max(math.sqrt(rows_per_task), rows_per_task / n_left))
    slices = (n_left * right_rows / rows_per_task, n_right / right_rows)
    return tuple(min(_MAX_SALT_BUCKETS, math.ceil(n)) for n in slices)


def _row_hash(df: DataFrame) -> Column:
    """Return a deterministic salt, so that a retried task sends each row to the same partition."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(F.lit("salt"), *hashable_cols)


def _count_rows_by_key(df: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    return df.groupBy(F.xxhash64(*keys).alias("key_hash")).agg(
        F.count("*").alias(count_col)
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
