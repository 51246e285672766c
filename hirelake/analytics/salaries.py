"""Salary reports by country, seniority and remote status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    grouping,
    lit,
    lower,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.functions.common import finite, is_finite, is_positive_finite, sum_or_zero
from hirelake.functions.postings import to_usd
from hirelake.functions.text import compact_key
from hirelake.operators.joins import null_safe_join, union_all
from hirelake.operators.ranking import exact_quantiles, value_ranks
from hirelake.operators.star import Warehouse
from hirelake.sources.scratch import materialize

# Columns that define a peer group for salary comparisons.
PEER_GROUP_KEYS = ("country", "seniority")


def salary_cube(
    warehouse: Warehouse, rules: CurationRules = CURATION_RULES
) -> DataFrame:
    """Build a cube of counts and mean USD salaries over the listing's three filter dimensions.

    The cube is built from finest-grain aggregates, so each fact row is processed once instead of
    eight times. The `any_*` flags distinguish a rolled-up dimension from a null in the data.
    """
    flags = {
        "country": "any_country",
        "seniority": "any_seniority",
        "is_remote": "any_remote",
    }
    has_salary = is_finite(col("salary_min"))
    amounts = {
        bound: when(
            has_salary, finite(to_usd(col(f"salary_{bound}"), col("country"), rules))
        )
        for bound in ("min", "max")
    }
    pre_aggregated = (
        warehouse.with_lower_case_countries()
        .postings("location")
        .groupBy(*flags)
        .agg(
            count("*").alias("job_count"),
            count_if(has_salary).alias("salaried"),
            *(F.sum(amount).alias(f"sum_{bound}") for bound, amount in amounts.items()),
            *(
                count(amount).alias(f"count_{bound}")
                for bound, amount in amounts.items()
            ),
        )
    )
    means = {
        f"avg_{bound}_usd": try_divide(F.sum(f"sum_{bound}"), F.sum(f"count_{bound}"))
        for bound in amounts
    }
    measures = {"job_count": F.sum("job_count"), "salaried": F.sum("salaried"), **means}
    cube = pre_aggregated.cube(*flags).agg(
        *((grouping(name) == 1).alias(flag) for name, flag in flags.items()),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return cube.select(*flags.values(), *flags, *measures)


def usd_comparison(postings: DataFrame) -> DataFrame:
    """Compute the USD salary mean and quartiles of trusted postings by country and seniority.

    `pay_index` is the ratio of the median to the global median for the same seniority.
    """
    salary = col("salary_min_usd")
    with_salary = materialize(
        postings.filter(is_positive_finite(salary)).select(*PEER_GROUP_KEYS, salary)
    )
    # Trusted postings always have a country, so null is a safe sentinel for all countries.
    scoped = with_salary.withColumn("country", explode(array("country", lit(None))))
    probabilities = {"p25_usd": 0.25, "median_usd": 0.5, "p75_usd": 0.75}
    global_median = F.max(when(col("country").isNull(), col("median_usd")))
    quartiles = exact_quantiles(
        scoped, PEER_GROUP_KEYS, "salary_min_usd", probabilities
    ).withColumn(
        "pay_index",
        col("median_usd") / global_median.over(Window.partitionBy("seniority")),
    )
    means = with_salary.groupBy(*PEER_GROUP_KEYS).agg(
        count("*").alias("postings"), avg(salary).alias("mean_usd")
    )
    return means.join(quartiles.drop("group_size"), list(PEER_GROUP_KEYS))


def salary_standing(warehouse: Warehouse) -> DataFrame:
    """Return the percent rank within its peer group for each posting with a salary."""
    postings = warehouse.with_lower_case_countries().postings("location")
    with_salary = postings.filter(is_positive_finite(col("salary_min")))
    ranks = value_ranks(with_salary, PEER_GROUP_KEYS, "salary_min")
    return null_safe_join(with_salary, ranks, [*PEER_GROUP_KEYS, "salary_min"]).select(
        "job_id",
        *PEER_GROUP_KEYS,
        "salary_min",
        col("group_size").alias("peers"),
        col("below").alias("paid_less"),
        (col("below") / greatest(col("group_size") - 1, lit(1))).alias("standing"),
    )


def remote_share(warehouse: Warehouse) -> DataFrame:
    """Return the remote posting share and remote-to-on-site salary ratio by country and month."""
    is_remote = col("is_remote")
    salary = col("salary_min")

    def avg_salary_where(condition: Column) -> Column:
        return avg(when(condition & is_positive_finite(salary), salary))

    return (
        warehouse.with_lower_case_countries()
        .postings("location", "date")
        .dropna(subset="posted_date")
        .groupBy("country", trunc("posted_date", "month").alias("month_start"))
        .agg(
            count("*").alias("job_count"),
            count_if(is_remote).alias("remote_count"),
            count_if(~is_remote).alias("onsite_count"),
            try_divide(count_if(is_remote), count(is_remote)).alias("remote_share"),
            (avg_salary_where(is_remote) / avg_salary_where(~is_remote)).alias(
                "pay_ratio"
            ),
        )
    )


def pay_growth(warehouse: Warehouse) -> DataFrame:
    """Compute like-for-like month-over-month and year-over-year pay growth by country and month.

    A job is a (title, seniority) pair, and its pay for a month is its median salary. Each `*_ratio`
    is the median pay ratio over the jobs with a salary in both months (counted in `*_matches`), so
    a shift in the posting mix is not mistaken for growth.
    """
    period_keys = ["country", "month_start"]
    lags = {"month": 1, "year": 12}
    with_salary = (
        warehouse.with_lower_case_countries()
        .postings("location", "date")
        .filter(is_positive_finite(col("salary_min")))
        .dropna(subset=["title", "country", "posted_date"])
        .withColumn("month_start", trunc("posted_date", "month"))
        .withColumn("title", compact_key(lower("title")))
    )
    month_number = 12 * year("month_start") + month("month_start")
    job_window = Window.partitionBy("country", "title", "seniority").orderBy(
        month_number
    )
    ratio_cols = {
        name: col("pay") / F.max("pay").over(job_window.rangeBetween(-lag, -lag))
        for name, lag in lags.items()
    }
    median_pay = exact_quantiles(
        with_salary, [*period_keys, "title", "seniority"], "salary_min", {"pay": 0.5}
    )
    jobs = materialize(
        median_pay.withColumns(ratio_cols).select(*period_keys, "group_size", *lags)
    )

    ratios = jobs.unpivot(period_keys, list(lags), "lag", "ratio").dropna(
        subset="ratio"
    )
    median_ratios = exact_quantiles(
        ratios, [*period_keys, "lag"], "ratio", {"median": 0.5}
    )
    job_counts = jobs.groupBy(*period_keys).agg(F.sum("group_size").alias("job_count"))
    agg_exprs = [F.sum("job_count").alias("job_count")]
    for name in lags:
        matches_lag = col("lag") == name
        agg_exprs.append(
            sum_or_zero(when(matches_lag, col("group_size"))).alias(f"{name}_matches")
        )
        agg_exprs.append(F.max(when(matches_lag, col("median"))).alias(f"{name}_ratio"))
    return union_all([job_counts, median_ratios]).groupBy(*period_keys).agg(*agg_exprs)
