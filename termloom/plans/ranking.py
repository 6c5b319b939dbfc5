"""Row numbering within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.plans.scratch import materialize


def top_k_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position``.

    Spark limits each group to ``k`` rows per task before the shuffle, so a skewed group costs no more
    than any other. This only applies up to the window group limit threshold; above it, all rows are numbered.
    """
    if k < 0:
        raise ValueError(f"k must not be negative, but is {k}")
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return number_rows(df, group_by, order_by).filter(F.col("position") <= k)
    numbered = df.withColumn(
        "position",
        F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by)),
    )
    return numbered.filter(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("long")
    )


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` within each group. An empty ``group_by`` numbers the whole table.

    Rows are range partitioned and sorted, so a large group spans many tasks. A row's position is its
    local row number plus the group's row count in earlier partitions. Only those per-partition
    counts go through a window over the whole group.
    """
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    range_key = F.struct("_range", *group_by).alias("_key")
    range_stats = indexed_df.groupBy("_range", *group_by).agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group_by).orderBy("_range"))
    offsets = range_stats.select(
        range_key,
        (running_count - F.col("_size") - F.col("_first") + 1).alias("_shift"),
    )
    return (
        indexed_df.select("*", range_key)
        .join(offsets, "_key")
        .select(*df.columns, (F.col("_place") + F.col("_shift")).alias("position"))
    )
