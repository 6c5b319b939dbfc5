"""Join per-document results back to DataFrames with arbitrary schemas and possibly null or duplicate ids."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.joins import lookup_join


def row_key(*content_cols: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``content_cols``."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(*content_cols).alias("content"),
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for i in count() if (name := f"_{base_name}_{i}") not in existing_names
    )


def join_as_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str = "left"
) -> tuple[DataFrame, Column]:
    """Join ``lookup_df`` on its ``key`` column, nesting its other columns in a struct to avoid name collisions.

    Returns the joined DataFrame and the struct column, which is null for unmatched rows. The caller must drop it.
    """
    key_name = unique_column_name(df, "key")
    struct_name = unique_column_name(df, "facts")
    packed = lookup_df.select(
        F.col("key").alias(key_name),
        F.struct(*lookup_df.drop("key").columns).alias(struct_name),
    )
    return lookup_join(df.withColumn(key_name, key), packed, key_name, how).drop(
        key_name
    ), F.col(struct_name)
