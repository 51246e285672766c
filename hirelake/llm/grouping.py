"""Skew-resistant group aggregations, joins and prefix sums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    getbit,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from hirelake.operators.joins import null_safe_join
from hirelake.session import with_settings
from hirelake.sources.scratch import materialize, release

# Number of salt buckets per key: one for each bit of a long bitmap.
SALT_BUCKETS = 64

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory and clean up upstream shuffle files."""
    with with_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    spread: Sequence[str],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy `having`.

    Unlike a window function, this never forces a group into one partition: aggregates are combined
    map-side, then joined back to rows salted by the `spread` columns. Null is a valid group key.
    """
    salted_df = _with_salt(df, spread)
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    totals_df = salted_df.groupBy(*keys).agg(_salt_bitmap(), *agg_exprs)
    return _join_by_salt(
        salted_df, totals_df if having is None else totals_df.filter(having), keys
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread: Sequence[str]
) -> DataFrame:
    """Join `df`, salted by the `spread` columns, to a lookup table with one row per key.

    Lookup rows are replicated only to the salt buckets their key uses, so rare keys add no overhead.
    """
    salted_df = _with_salt(df, spread)
    salt_bitmaps_df = salted_df.groupBy(*keys).agg(_salt_bitmap())
    return _join_by_salt(
        salted_df, null_safe_join(lookup_df, salt_bitmaps_df, keys), keys
    )


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Compute prefix sums in a global order without moving all rows to one partition.

    Returns each input row as the struct `row`, plus `rows_before`, `weight_before` and
    `total_weight`. Rows are range-partitioned, and only partition totals are summed centrally.
    Nulls sort first and null weights count as 0. Ties are ordered arbitrarily and may span partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiebreaker = monotonically_increasing_id().alias("serial")
    numbered_df = checkpoint_rows(df.select(struct("*").alias("row"), tiebreaker))
    sort_keys = [*(col("row")[name] for name in order_by), col("serial")]
    partitioned_df = checkpoint_rows(
        numbered_df.repartitionByRange(num_partitions, *sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    release(numbered_df)

    row_weight = coalesce(col("row")[weight_col].cast("long"), lit(0))
    cumulative_window = Window.orderBy("range")
    offsets_df = (
        partitioned_df.groupBy("range")
        .agg(count("*").alias("rows"), F.sum(row_weight).alias("weight"))
        .select(
            "range",
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("first_row"),
            (F.sum("weight").over(cumulative_window) - col("weight")).alias(
                "first_weight"
            ),
            F.sum("weight").over(Window.partitionBy()).alias("total_weight"),
        )
    )
    partition_window = (
        Window.partitionBy("range")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.repartitionById(num_partitions, "range")
        .join(broadcast(offsets_df), "range")
        .select(
            "row",
            (col("first_row") + row_number().over(partition_window) - 1).alias(
                "rows_before"
            ),
            (
                col("first_weight")
                + F.sum(row_weight).over(partition_window)
                - row_weight
            ).alias("weight_before"),
            "total_weight",
        )
    )


def uniform(*columns: str) -> Column:
    """Hash the column values to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def _with_salt(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(*spread), lit(SALT_BUCKETS)).cast("int")
    )


def _salt_bitmap() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _join_by_salt(
    salted_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    all_salts = sequence(lit(0), lit(SALT_BUCKETS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("_salts", salt) == 1)
    replicated_df = lookup_df.withColumn("_salt", explode(used_salts)).drop("_salts")
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")
