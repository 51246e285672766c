"""Company hiring reports. Companies are matched by exact name; postings without one are excluded.

A single staffing agency can account for a large share of all postings. To avoid skew, every report
pre-aggregates postings by company key before joining names or shuffling by company.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from hirelake.config import (
    CURATION_RULES,
    DEFAULT_LOOKBACK_DAYS,
    MAX_TOP_N,
    CurationRules,
)
from hirelake.functions.common import is_positive_finite
from hirelake.functions.postings import to_usd
from hirelake.operators.joins import null_safe_join
from hirelake.operators.ranking import exact_median
from hirelake.operators.serving import company_counts, top_companies_per_country
from hirelake.operators.star import Warehouse
from hirelake.sources.scratch import materialize


def company_leaderboards(warehouse: Warehouse, top_n: int = MAX_TOP_N) -> DataFrame:
    """Return the top companies per country, plus an overall ranking under a null country."""
    postings = warehouse.with_lower_case_countries().postings("location")
    country_scopes = array_distinct(array("country", lit(None)))
    counts = (
        warehouse.with_names(postings.groupBy("country", "company_id").count())
        .withColumn("country", explode(country_scopes))
        .groupBy("country", "company")
        .agg(F.sum("count").alias("job_count"))
    )
    totals = counts.groupBy("country").agg(F.sum("job_count").alias("total"))
    leaders = null_safe_join(
        top_companies_per_country(counts, top_n), totals, ["country"]
    )
    return leaders.withColumn("share", col("job_count") / col("total")).drop("total")


def company_profiles(
    warehouse: Warehouse,
    as_of: date,
    days: int = DEFAULT_LOOKBACK_DAYS,
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Return each company's volume, country count, median USD salary, top title and recent hiring.

    `recent_count` covers the `days` days ending on `as_of`; `prior_count` covers the period before.
    """
    postings = warehouse.with_lower_case_countries().postings("location", "date")
    salary = col("salary_min")
    usd = when(is_positive_finite(salary), to_usd(salary, col("country"), rules)).alias(
        "usd"
    )

    def count_in_period(end: date) -> Column:
        return count_if(col("posted_date").between(end - timedelta(days - 1), end))

    pre_aggregated = postings.groupBy("company_id", "country", "title", usd).agg(
        count("*").alias("job_count"),
        count_if("is_remote").alias("remote_count"),
        F.min("posted_date").alias("first_posted"),
        F.max("posted_date").alias("last_posted"),
        count_in_period(as_of).alias("recent_count"),
        count_in_period(as_of - timedelta(days)).alias("prior_count"),
    )
    base_stats = materialize(warehouse.with_names(pre_aggregated))
    activity = base_stats.groupBy("company").agg(
        *(F.sum(name).alias(name) for name in ("job_count", "remote_count")),
        count_distinct("country").alias("countries"),
        F.min("first_posted").alias("first_posted"),
        F.max("last_posted").alias("last_posted"),
        *(F.sum(name).alias(name) for name in ("recent_count", "prior_count")),
    )
    by_title = base_stats.dropna(subset="title").groupBy("company", "title")
    title_counts = by_title.agg(F.sum("job_count").alias("job_count"))
    top_titles = title_counts.groupBy("company").agg(
        _top_by_job_count("title").alias("top_title")
    )
    with_salary = base_stats.dropna(subset="usd")
    medians = exact_median(
        with_salary, ["company"], "usd", "median_min_usd", weight="job_count"
    )
    return activity.join(medians, "company", "left").join(top_titles, "company", "left")


def city_concentration(warehouse: Warehouse) -> DataFrame:
    """Return the employer count, Herfindahl index and largest employer for each city."""
    city_key = ["country", "city"]
    postings = (
        warehouse.with_lower_case_countries()
        .postings("location")
        .dropna(subset=city_key)
    )
    total = F.sum("job_count")
    return (
        company_counts(warehouse, postings, *city_key)
        .groupBy(*city_key)
        .agg(
            total.alias("job_count"),
            count("*").alias("companies"),
            (F.sum(F.pow("job_count", 2)) / F.pow(total, 2)).alias("concentration"),
            _top_by_job_count("company").alias("top_company"),
            (F.max("job_count") / total).alias("top_share"),
        )
    )


def company_cohorts(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Compute monthly retention for company cohorts, defined by the month of the first posting."""
    postings = warehouse.postings("date").filter(col("posted_date") <= as_of)
    monthly = company_counts(
        warehouse, postings.withColumn("month", trunc("posted_date", "month")), "month"
    )
    months_since = months_between("month", "cohort_month").cast("int")
    cohorts = (
        monthly.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("company"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.sum("job_count").alias("job_count"), count("*").alias("active_companies")
        )
    )
    # All of a cohort's companies are active in its first month, so the maximum is the cohort size.
    size = F.max("active_companies").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {"cohort_size": size, "retention": col("active_companies") / size}
    )


def _top_by_job_count(col_name: str) -> Column:
    """Aggregate to the value with the highest `job_count`, breaking ties by the lowest value."""
    return F.min(struct(-col("job_count"), col_name))[col_name]
