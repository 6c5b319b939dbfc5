"""Hash expressions for bucketing tokens and comparing row sets without collecting them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_row_set(*columns: Column | str, where: Column | bool = True) -> Column:
    """Aggregate a group of distinct rows into an order-independent 128-bit hash, as ``struct<high, low>``."""
    row_hashes = {
        field: F.when(F.lit(where), F.xxhash64(F.lit(field), *columns))
        for field in ("high", "low")
    }
    return F.struct(
        *(F.bit_xor(row_hash).alias(field) for field, row_hash in row_hashes.items())
    )


def token_bucket(token: Column | str) -> Column:
    """Hash a token into one of 65,536 buckets, which keeps the bucket list small for any number of search tokens."""
    return F.pmod(F.xxhash64(token), F.lit(1 << 16)).cast("int")
