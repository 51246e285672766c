"""Approximate aggregates from fixed-size sketches, for dashboards that need low latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    pmod,
    spark_partition_id,
    trunc,
    unix_date,
    xxhash64,
)

from hirelake.analytics.lifecycle import has_posting_key
from hirelake.analytics.salaries import PEER_GROUP_KEYS
from hirelake.config import DEFAULT_LOOKBACK_DAYS
from hirelake.functions.common import is_finite
from hirelake.functions.text import normalize_text
from hirelake.operators.star import Warehouse
from hirelake.sources.tables import write_partitions

# HyperLogLog sketches of 2^14 registers: 16 kB at most, with a standard error of 0.8%.
HLL_PRECISION = 14
# Approximate quantiles have a relative rank error of at most 1/1000.
QUANTILE_ACCURACY = 1_000
# Frequent-item sketches of this size have a count error of at most 0.03% of all rows.
TRACKED_TITLES = 10_000
# Number of reducers that combine the per-partition sketches before the final merge.
_MERGE_FAN_IN = 64

DAILY_SKETCHES = "country string, row_count bigint, ids binary, run_date date"


def write_daily_sketches(raw: DataFrame, path: str) -> None:
    """Write an HLL sketch of the posting ids for each country and run date in `raw`.

    Partitions for other dates are preserved, so a daily job passes only the new day's rows.
    """
    sketches = (
        raw.withColumn("country", lower("_country"))
        .filter(has_posting_key())
        .groupBy("country", "run_date")
        .agg(count("*").alias("row_count"), _distinct_sketch("id").alias("ids"))
    )
    write_partitions(sketches, path, ["run_date"])


def distinct_postings(spark: SparkSession, path: str) -> DataFrame:
    """Estimate distinct postings per country from sketches, weekly and in total (null week)."""
    return (
        spark.read.schema(DAILY_SKETCHES)
        .parquet(path)
        .withColumn("week_start", trunc("run_date", "week"))
        .groupingSets([["country", "week_start"], ["country"]], "country", "week_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("postings"),
        )
    )


def hiring_companies(
    warehouse: Warehouse, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Estimate distinct companies over a lookback window, per country and date with postings."""
    postings = warehouse.with_lower_case_countries().postings("location", "date")
    keys = ["country", "posted_date"]
    daily_sketches = (
        warehouse.with_names(
            postings.dropna(subset=keys).groupBy(*keys, "company_id").count()
        )
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), _distinct_sketch("company").alias("names"))
    )
    date_window = Window.partitionBy("country").orderBy(unix_date("posted_date"))
    lookback_window = date_window.rangeBetween(-days, 0)
    return daily_sketches.select(
        *keys,
        F.sum("count").over(lookback_window).alias("job_count"),
        hll_sketch_estimate(hll_union_agg("names").over(lookback_window)).alias(
            "companies"
        ),
    )


def salary_quantiles(
    warehouse: Warehouse, percents: tuple[int, ...] = (10, 50, 90)
) -> DataFrame:
    """Estimate salary percentiles by country and seniority, without interpolation."""
    estimates = percentile_approx(
        "salary_min", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return (
        warehouse.with_lower_case_countries()
        .postings("location")
        .filter(is_finite(col("salary_min")))
        .groupBy(*PEER_GROUP_KEYS)
        .agg(
            count("*").alias("job_count"),
            *(estimates[i].alias(f"p{percent}") for i, percent in enumerate(percents)),
        )
    )


def frequent_titles(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find titles used by at least `min_share` of the postings, without shuffling the long tail.

    The result may include titles that are below `min_share` but within the sketch's error bound.
    """
    threshold = min_share - 4 / TRACKED_TITLES
    if threshold * TRACKED_TITLES < 4:
        raise ValueError(
            f"A share of {min_share} is too small for the sketch to resolve"
        )
    max_tracked = lit(TRACKED_TITLES)
    top_k = lit(int(2 / threshold))
    # Grouping by a constant, unlike a global aggregate, returns no rows for empty input.
    merged_sketch = (
        facts.select(normalize_text(col("title")).alias("title"))
        .filter(col("title") != "")
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_FAN_IN)))
        .agg(
            call_function("approx_top_k_accumulate", "title", max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", "sketch", max_tracked).alias(
                "sketch"
            ),
            F.sum("total").alias("total"),
        )
    )
    top_titles = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    title_counts = merged_sketch.select(top_titles.alias("title", "job_count"), "total")
    return title_counts.filter(col("job_count") >= threshold * col("total"))


def _distinct_sketch(col_name: str) -> Column:
    """Build an HLL sketch of a column, hashing first because string sketches ignore ''."""
    return hll_sketch_agg(xxhash64(col_name), HLL_PRECISION)
