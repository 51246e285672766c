"""Null-safe joins, skew joins and multi-table unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

# Maximum number of 8-byte hashes to broadcast.
MAX_BROADCAST_HASHES = 4_000_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def skew_join(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a table aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on their partitioning. A plain join would reuse the
    aggregate's partitioning and prevent the split, whereas a null-safe join forces its own shuffle.
    """
    return null_safe_join(df, aggregated, keys, how)


def prefilter_by_keys(
    df: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join `df` to `wanted` by key hash. Hash collisions can cause rare false positives.

    If the row count of `wanted` is small enough, its hashes are broadcast to avoid shuffling `df`.
    """
    hashes = wanted.select(xxhash64(*keys).alias("_hash")).distinct()
    if wanted.count() <= MAX_BROADCAST_HASHES:
        hashes = broadcast(hashes)
    return df.join(hashes, xxhash64(*keys) == col("_hash"), "semi")


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
