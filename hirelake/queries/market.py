"""Job market reports: companies, salaries, volume, skills and posting lifecycle."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.analytics import (
    companies,
    duplicates,
    history,
    lifecycle,
    salaries,
    sketches,
    skills,
    volume,
)
from hirelake.operators.curation import accepted, normalize_and_validate
from hirelake.queries.inputs import RUN_DATE, raw_postings, trusted
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.warehouse import read_warehouse

END_OF_LAST_MONTH = RUN_DATE.replace(day=1) - timedelta(days=1)


def top_companies_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 companies by posting count, per country and overall."""
    return companies.company_leaderboards(read_warehouse(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's volume, geographic reach, pay, top title and recent hiring."""
    return companies.company_profiles(read_warehouse(spark, data_dir), RUN_DATE)


def city_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hiring companies and their market concentration in each city."""
    return companies.city_concentration(read_warehouse(spark, data_dir))


def company_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the companies still hiring in each cohort, defined by month of first posting."""
    return companies.company_cohorts(read_warehouse(spark, data_dir), RUN_DATE)


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants by company, with each company's total posting count."""
    return duplicates.company_aliases(read_warehouse(spark, data_dir))


def posting_trends_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a year of daily postings per country, with a 7-day mean and its weekly change."""
    return volume.rolling_trends(read_warehouse(spark, data_dir), RUN_DATE)


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and mean USD salaries over a cube of country, seniority and remote flag."""
    return salaries.salary_cube(read_warehouse(spark, data_dir))


def salary_usd_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact USD salary quartiles of trusted postings by country and seniority."""
    return salaries.usd_comparison(trusted(spark, data_dir))


def salary_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's salary percent rank within its country and seniority."""
    return salaries.salary_standing(read_warehouse(spark, data_dir))


def remote_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of remote postings and remote versus on-site pay, by country and month."""
    return salaries.remote_share(read_warehouse(spark, data_dir))


def pay_growth_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year pay growth for comparable jobs, by country."""
    return salaries.pay_growth(read_warehouse(spark, data_dir))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added and fields changed since the previous month-end snapshot."""
    raw = raw_postings(spark, data_dir).filter(col("run_date") <= RUN_DATE)
    is_baseline = col("run_date") <= END_OF_LAST_MONTH
    baseline, increment = (
        accepted(normalize_and_validate(raw.filter(condition)))
        for condition in (is_baseline, ~is_baseline)
    )
    return lifecycle.snapshot_changes(baseline, increment)


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of posting versions and their validity intervals."""
    versions = history.posting_history(raw_postings(spark, data_dir))
    return history.write_history(versions, scratch_folder(spark, "history"))


def open_postings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, newly opened and newly closed postings by country and day."""
    return lifecycle.open_postings(raw_postings(spark, data_dir))


def listing_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing duration by country, treating open postings as right-censored."""
    return lifecycle.listing_survival(raw_postings(spark, data_dir), RUN_DATE)


def cross_feed_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return board postings that also appear in the paged feed, each with its closest match."""
    return duplicates.cross_feed_matches(trusted(spark, data_dir))


def repost_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trusted postings and their reposts by vacancy."""
    return duplicates.repost_groups(trusted(spark, data_dir))


def tag_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly posting counts per skill tag, with the previous week's count."""
    return skills.weekly_tag_demand(trusted(spark, data_dir))


def tag_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each skill tag's USD salary and its premium over comparable postings."""
    return skills.tag_salaries(trusted(spark, data_dir))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of skill tags with at least 1% support among tagged postings."""
    return skills.frequent_tag_sets(trusted(spark, data_dir))


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure skill demand by country from mentions of the board's tags in descriptions."""
    return skills.skill_mentions(trusted(spark, data_dir))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct postings per country, by week and overall."""
    sketch_dir = scratch_folder(spark, "sketches")
    sketches.write_daily_sketches(raw_postings(spark, data_dir), sketch_dir)
    return sketches.distinct_postings(spark, sketch_dir)


def approx_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct hiring companies over a trailing 30-day window, by country and day."""
    return sketches.hiring_companies(read_warehouse(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles by country and seniority."""
    return sketches.salary_quantiles(read_warehouse(spark, data_dir))


def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles that appear in at least 0.5% of all postings, with approximate counts."""
    return sketches.frequent_titles(read_warehouse(spark, data_dir).facts)
