"""Compute running totals in pseudo-random order, within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_running_total(
    df: DataFrame,
    weight: Column,
    group_cols: Sequence[str],
    hash_cols: Sequence[Column],
    lead: Sequence[Column] = (),
) -> DataFrame:
    """Add ``before``, the total weight of the group's preceding rows, ordered by ``lead`` and a hash of ``hash_cols``.

    The high bits of the hash split each group into even ranges. Ranges are processed independently, and
    only their totals are combined per group. The result does not depend on partitioning.

    :param df: the input, which is scanned twice and should be cheap to read.
    :param lead: leading sort columns, which should have low cardinality.
    """
    range_bits = (
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    sort_hash = F.xxhash64(*hash_cols)
    range_fields = [
        F.struct(F.lit(0).alias("_all"), *group_cols),
        *lead,
        F.shiftright(sort_hash, 64 - range_bits),
    ]
    bucketed = df.withColumn(
        "_range",
        F.struct(*(field.alias(f"_{i}") for i, field in enumerate(range_fields))),
    )

    def exclusive_sum(weight: Column, window: Window) -> Column:
        return (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )

    range_totals = bucketed.groupBy("_range").agg(F.sum(weight).alias("weight"))
    range_offset = exclusive_sum(
        F.col("weight"), Window.partitionBy("_range._0").orderBy("_range")
    )
    offset_in_range = exclusive_sum(
        weight, Window.partitionBy("_range").orderBy(sort_hash, *hash_cols)
    )
    joined = bucketed.join(
        range_totals.select("_range", range_offset.alias("_start")), "_range"
    )
    return joined.select(
        *df.columns, (F.col("_start") + offset_in_range).alias("before")
    )
