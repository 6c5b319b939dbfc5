"""Size checks for choosing between a simple query plan and one optimized for large inputs."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from termloom.plans.scratch import materialize

SMALL_INPUT_BYTES = "spark.termloom.smallInputBytes"
ROWS_PER_TASK = "spark.termloom.rowsPerTask"
BROADCAST_BYTES = "spark.termloom.broadcastBytes"
MAX_FAN_OUT = "spark.termloom.maxFanOut"
BLOCK_ENTRIES = "spark.termloom.blockEntries"

_ROW_OVERHEAD_BYTES = 64


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Return a termloom size setting. Per-task defaults are derived from Spark's skewed partition threshold."""
    skew_threshold = _get_byte_setting(
        spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    )
    defaults = {
        SMALL_INPUT_BYTES: skew_threshold // 4,
        ROWS_PER_TASK: max(skew_threshold // 128, 1000),
        BROADCAST_BYTES: 64 << 20,
        MAX_FAN_OUT: 8,
        BLOCK_ENTRIES: 1_500_000,
    }
    return int(spark.conf.get(name, str(defaults[name])))


def source_sizes(df: DataFrame) -> list[int]:
    """Return the size in bytes of each source table of ``df``. Spark reports unknown sizes as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]


def is_small_input(df: DataFrame) -> bool:
    """Return whether the sources of ``df`` are small enough that no key can overload a task."""
    return max(source_sizes(df)) < get_size_setting(df.sparkSession, SMALL_INPUT_BYTES)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    threshold = _get_byte_setting(
        df.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def within_broadcast_budget(
    spark: SparkSession, n_rows: float, value_bytes: float
) -> bool:
    """Return whether ``n_rows`` rows totalling ``value_bytes``, plus row overhead, fit the broadcast budget."""
    return n_rows * _ROW_OVERHEAD_BYTES + value_bytes <= get_size_setting(
        spark, BROADCAST_BYTES
    )


def is_affordable(spark: SparkSession, n_pairs: float, n_rows: int) -> bool:
    """Return whether a join producing ``n_pairs`` from ``n_rows`` fits in one task or is within the fan-out limit."""
    return n_pairs <= max(
        get_size_setting(spark, ROWS_PER_TASK),
        get_size_setting(spark, MAX_FAN_OUT) * n_rows,
    )


def materialize_if_multi_source(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if it has multiple sources, so that reusing it does not recompute its joins."""
    return materialize(df) if len(source_sizes(df)) > 1 else df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits across all cores. Large inputs are not shuffled."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    has_few_splits = sum(source_sizes(df)) < n_cores * get_size_setting(
        spark, SMALL_INPUT_BYTES
    )
    return (
        df.repartition(n_cores)
        if has_few_splits and 0 < len(df.inputFiles()) < n_cores
        else df
    )


def _get_byte_setting(spark: SparkSession, name: str) -> int:
    """Parse a Spark size setting, such as ``256MB`` or ``-1``, into bytes."""
    number, unit = re.match(
        r"\s*(-?\d+)([kmgtp]?)", spark.conf.get(name).lower()
    ).groups()
    return int(number) * 1024 ** " kmgtp".index(unit)
