"""Warehouse data quality checks: referential integrity, duplicate facts and salary outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    log,
    struct,
    when,
)

from hirelake.analytics.salaries import PEER_GROUP_KEYS
from hirelake.functions.common import (
    finite,
    first_matching_label,
    is_finite,
    sum_or_zero,
)
from hirelake.operators.dimensions import existing_members
from hirelake.operators.joins import skew_join, null_safe_join, union_all
from hirelake.operators.ranking import exact_median
from hirelake.operators.star import DIMENSIONS, Warehouse
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import literal_table

# Common errors in annual salaries, mapped to the multiplier that corrects each.
PAY_CORRECTIONS = {"hourly": 2080.0, "monthly": 12.0, "tenfold": 0.1}


def key_integrity(warehouse: Warehouse) -> DataFrame:
    """Count null, orphan and matched foreign keys, and unused or duplicate rows, per dimension."""
    members = existing_members(warehouse)
    keys = warehouse.facts.select(
        *(col(f"{name}_id").alias(name) for name in DIMENSIONS)
    )
    key_occurrences = [
        keys.unpivot([], None, "dimension", "id").withColumn("is_fact", lit(True)),
        members.select("dimension", "id", lit(False).alias("is_fact")),
    ]
    key_counts = (
        union_all(key_occurrences)
        .groupBy("dimension", "id")
        .agg(
            count_if("is_fact").alias("facts"), count_if(~col("is_fact")).alias("rows")
        )
    )
    distinct_counts = members.groupBy("dimension").agg(
        count_distinct(struct("member", "country")).alias("different")
    )
    names = literal_table(
        keys.sparkSession, explode(lit(list(DIMENSIONS))).alias("dimension")
    )

    def sum_if(col_name: str, condition: Column) -> Column:
        return sum_or_zero(when(condition, col(col_name)))

    is_orphan = col("id").isNotNull() & (col("rows") == 0)
    return (
        union_all([key_counts, distinct_counts, names])
        .groupBy("dimension")
        .agg(
            sum_if("facts", col("id").isNull()).alias("null_keys"),
            sum_if("facts", is_orphan).alias("orphan_facts"),
            sum_if("facts", col("rows") > 0).alias("matched_facts"),
            count_if(is_orphan).alias("orphan_keys"),
            sum_or_zero("rows").alias("dimension_rows"),
            sum_if("rows", col("facts") == 0).alias("unused_rows"),
            (sum_or_zero("rows") - sum_or_zero("different")).alias("duplicate_rows"),
        )
    )


def reloaded_facts(facts: DataFrame) -> DataFrame:
    """Return facts that match a lower-id fact on all other columns, and so inflate counts."""
    content_cols = [name for name in facts.columns if name != "id"]
    duplicate_groups = (
        facts.groupBy(*content_cols)
        .agg(F.min("id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = skew_join(facts, duplicate_groups, content_cols).filter(
        col("id") != col("original_id")
    )
    return duplicates.select(
        col("id").alias("job_id"), "original_id", "copies", "title"
    )


def salary_outliers(warehouse: Warehouse, factor: float = 3) -> DataFrame:
    """Flag salaries that are non-positive, swapped, or off the peer median by more than `factor`.

    These values pass validation but distort averages.
    """
    salary = col("salary_min")
    median = col("peer_median")
    postings = (
        warehouse.with_lower_case_countries()
        .postings("location")
        .filter(is_finite(salary))
    )
    medians = exact_median(
        postings.filter(salary > 0), PEER_GROUP_KEYS, "salary_min", "peer_median"
    )
    issue = first_matching_label(
        [
            ("not_positive", salary <= 0),
            ("swapped", finite(col("salary_max")) < salary),
            ("low", factor * salary < median),
            ("high", salary > factor * median),
        ]
    )
    return (
        null_safe_join(postings, materialize(medians), PEER_GROUP_KEYS, "left")
        .select(
            "job_id",
            *PEER_GROUP_KEYS,
            salary,
            "salary_max",
            median,
            issue.alias("issue"),
        )
        .filter(col("issue").isNotNull())
    )


def salary_corrections(outliers: DataFrame, factor: float = 3) -> DataFrame:
    """Return corrected annual salaries for the `salary_outliers` that match a common error.

    Swapped bounds are reordered. Otherwise, the `correction` that brings the salary closest to the
    peer median is applied, provided that the result is within `factor` of the median and the
    log-scale distance is at least halved.
    """
    low = col("salary_min")
    high = col("salary_max")
    median = col("peer_median")
    best_correction = least(
        *(
            struct(
                F.abs(log(low * multiplier / median)).alias("miss"),
                lit(name).alias("correction"),
                (low * multiplier).alias("yearly_min"),
                (high * multiplier).alias("yearly_max"),
            )
            for name, multiplier in PAY_CORRECTIONS.items()
        )
    )
    is_swapped = col("issue") == "swapped"
    rescaled = col("rescaled")
    swap_correction = {
        "correction": lit("swapped"),
        "yearly_min": high,
        "yearly_max": low,
    }
    max_log_error = least(log(lit(factor)), F.abs(log(low / median)) / 2)
    correctable = outliers.withColumn("rescaled", best_correction).filter(
        is_swapped | (rescaled["miss"] <= max_log_error)
    )
    corrected_cols = [
        when(is_swapped, value).otherwise(rescaled[name]).alias(name)
        for name, value in swap_correction.items()
    ]
    return correctable.select("job_id", low, high, median, *corrected_cols)
