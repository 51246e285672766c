"""Queries that train models on historical postings and score the remaining postings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from hirelake.analytics.volume import daily_counts
from hirelake.functions.common import is_positive_finite
from hirelake.functions.text import clean_tags
from hirelake.models import forecast, pay_effects, roles, salary, seniority, tags
from hirelake.operators.joins import skew_join
from hirelake.queries.inputs import RUN_DATE, trusted
from hirelake.sources.scratch import materialize, scratch_folder
from hirelake.sources.warehouse import read_warehouse

START_OF_YEAR = RUN_DATE.replace(month=1, day=1)
START_OF_MONTH = RUN_DATE.replace(day=1)
FORECAST_DAYS = 14


def predict_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries for this year's postings and those without one, training on the rest."""
    has_salary = is_positive_finite(col("salary_min"))
    listing = read_warehouse(spark, data_dir).listing()
    train, test = _train_test_split(
        listing, has_salary & (col("posted_date") < START_OF_YEAR)
    )
    model = salary.train_salary_model(train, scratch_folder(spark, "model"))
    actual = when(has_salary, col("salary_min")).alias("actual_min")
    return salary.predict_salary(test, model).select("job_id", actual, "predicted_min")


def predict_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict seniority for this year's and unlabelled postings, training on earlier titles."""
    postings = read_warehouse(spark, data_dir).postings("date")
    labelled = postings.withColumn(
        "actual", seniority.normalize_level(col("seniority"))
    )
    is_training = col("actual").isNotNull() & (col("posted_date") < START_OF_YEAR)
    train, test = _train_test_split(labelled, is_training)
    model = seniority.train_seniority_model(train, scratch_folder(spark, "model"))
    predictions = seniority.predict_seniority(test, model)
    return predictions.select("job_id", "actual", "predicted", "confidence")


def suggest_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three skill tags per untagged or recent posting, training on earlier tagged ones."""
    columns = ("seq", "title", "description", "tags", "posted_date")
    postings = materialize(trusted(spark, data_dir).select(*columns))
    is_tagged = size(clean_tags(col("tags"))) > 0
    return tags.suggest_tags(
        *_train_test_split(postings, is_tagged & (col("posted_date") < START_OF_MONTH))
    )


def forecast_posting_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of daily postings per country against the last two weeks' actuals."""
    counts = materialize(daily_counts(read_warehouse(spark, data_dir)))
    return forecast.forecast_volume(
        counts, RUN_DATE - timedelta(FORECAST_DAYS), FORECAST_DAYS
    )


def company_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's pay multiplier relative to the market for the same jobs."""
    return pay_effects.company_pay_effects(read_warehouse(spark, data_dir))


def role_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each trusted posting a role and job family, and join the family's volume and pay."""
    assignments = materialize(roles.assign_role_families(trusted(spark, data_dir)))
    return skew_join(assignments, roles.summarize_families(assignments), ["family"])


def _train_test_split(
    df: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into train and test sets; rows where `is_training` is null go to the test set."""
    return df.filter(is_training), df.filter(~is_training.eqNullSafe(True))
