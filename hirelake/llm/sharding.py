"""Contiguous, size-balanced sharding of an ordered table using DataFrame functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
)

from hirelake.llm.grouping import checkpoint_rows, with_prefix_sums


def record_size(text_col: str) -> Column:
    """Return the text's UTF-8 byte length plus one separator byte. Null text has size 1."""
    return coalesce(octet_length(text_col), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: Sequence[str] = ("doc_id",),
    size_col: str = "size",
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the consecutive row index within each shard.

    Rows are sorted by `order` and their total byte range is split evenly. Each row is assigned to
    the shard containing its midpoint, so a shard's size differs from the mean by at most the size
    of the largest row. Shards may be empty if there are few rows.

    Null keys sort first and null sizes count as 0. Duplicate rows get separate slots. Existing
    `shard` and `slot` columns are overwritten and other columns are preserved. Rows that tie on
    `order` keep their read order, and empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    twice_midpoint = 2 * col("weight_before") + coalesce(col("row")[size_col], lit(0))
    twice_total = 2 * greatest("total_weight", lit(1))
    raw_shard = call_function(
        "div", twice_midpoint.cast("decimal(20)") * n_shards, twice_total
    )
    shard = least(raw_shard, lit(n_shards - 1)).cast("int").alias("shard")
    sharded = checkpoint_rows(
        with_prefix_sums(df, order, size_col).select("row", "rows_before", shard)
    )

    offsets = sharded.groupBy("shard").agg(F.min("rows_before").alias("first"))
    slot = col("rows_before") - col("first")
    out_row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return (
        sharded.join(broadcast(offsets), "shard")
        .select(out_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by `shard`. File names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
