"""Running totals, ranks and exact quantiles for groups that are too large for one task.

A plain window sorts a whole group in one task. These operators range-partition each group into
slices instead. The only group-wide window runs over one row per slice to compute the slice
offsets; the slices are then ranked independently.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    when,
)

from hirelake.functions.common import any_of
from hirelake.operators.joins import null_safe_join
from hirelake.sources.scratch import materialize

# Values share a slice only if they are within about 0.4% of each other.
_BUCKETS_PER_LOG_UNIT = 256


def with_slice_offsets(
    sizes: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add `slice_start` and `group_size`, given one row per slice with its `slice_size`."""
    group_window = Window.partitionBy(*group_cols)
    cumulative = group_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sizes.withColumns(
        {
            "slice_start": F.sum("slice_size").over(cumulative) - col("slice_size"),
            "group_size": F.sum("slice_size").over(group_window),
        }
    )


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add `row_no`, a 1-based global row number, using a distributed sort."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    sizes = sorted_df.groupBy("_slice").agg(
        count("*").alias("slice_size"), F.min("_place").alias("first_place")
    )
    offsets = with_slice_offsets(sizes, [], ["_slice"]).select(
        "_slice", (col("slice_start") - col("first_place") + 1).alias("_shift")
    )
    # Safe to broadcast: `offsets` has one row per shuffle partition, regardless of data size.
    joined = sorted_df.join(broadcast(offsets), "_slice")
    return joined.select((col("_place") + col("_shift")).alias("row_no"), *df.columns)


def build_range_bucketizer(
    df: DataFrame, input_col: str, output_col: str
) -> Bucketizer:
    """Build a Bucketizer with ascending value ranges, about one per shuffle partition."""
    n_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = df.approxQuantile(
        input_col, [i / n_buckets for i in range(n_buckets)], 0.25 / n_buckets
    )
    splits = [-float("inf"), *sorted({0.0, *bounds}), float("inf")]
    return Bucketizer(splits=splits, inputCol=input_col, outputCol=output_col)


def value_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight: str | None = None,
    slice_filter: Column | None = None,
) -> DataFrame:
    """Return one row per group and distinct finite value, with `ties`, `below` and `group_size`.

    These count the group's rows with an equal value, with a smaller value, and in total, optionally
    weighted by `weight`. `slice_filter` is a predicate on the output of `with_slice_offsets`; only
    matching slices are ranked.
    """
    value = col(value_col)
    bucket = floor(signum(value) * log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    slice_keys = [*group_cols, "_band"]
    ties = F.sum(weight) if weight else count("*")
    counts = (
        df.groupBy(*group_cols, value_col)
        .agg(ties.alias("ties"))
        .withColumn("_band", bucket)
    )
    sizes = counts.groupBy(*slice_keys).agg(F.sum("ties").alias("slice_size"))
    offsets = with_slice_offsets(sizes, group_cols, ["_band"])
    if slice_filter is not None:
        offsets = offsets.filter(slice_filter)
    running_count = F.sum("ties").over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    count_below = col("slice_start") + running_count - col("ties")
    return null_safe_join(counts, offsets, slice_keys).select(
        *group_cols, value_col, "ties", count_below.alias("below"), "group_size"
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute the named quantiles of a finite `value_col` per group, with linear interpolation.

    Spark's `percentile` gives the same result but holds all of a group's distinct values in one
    task's memory. This sorts only the slices that contain a quantile.
    """
    positions = {
        name: (col("group_size") - 1) * quantile for name, quantile in quantiles.items()
    }

    def contains_index(start_col: str, size_col: str, index: Column) -> Column:
        return (col(start_col) <= index) & (index < col(start_col) + col(size_col))

    def interpolate(position: Column) -> Column:
        lower, upper = (
            F.max(when(contains_index("below", "ties", index), col(value_col)))
            for index in (floor(position), ceil(position))
        )
        weight = position - floor(position)
        return when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    slice_filter = any_of(
        contains_index("slice_start", "slice_size", index)
        for position in positions.values()
        for index in (floor(position), ceil(position))
    )
    return (
        value_ranks(df, group_cols, value_col, weight, slice_filter)
        .groupBy(*group_cols, "group_size")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )


def exact_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's median of finite values, averaging the middle two for an even count."""
    return exact_quantiles(df, group_cols, value_col, {name: 0.5}, weight).drop(
        "group_size"
    )
