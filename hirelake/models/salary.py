"""Salary regression trained on historical postings to impute missing salaries."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
)

from hirelake.analytics.salaries import PEER_GROUP_KEYS
from hirelake.functions.common import is_positive_finite
from hirelake.functions.text import words
from hirelake.models.features import prefix_terms, with_features
from hirelake.operators.joins import null_safe_join
from hirelake.operators.ranking import exact_median
from hirelake.sources.scratch import materialize, release

# Salaries beyond this factor of the peer median are assumed to be hourly, monthly or mistyped.
OUTLIER_FACTOR = 4
# Ridge penalty as a pseudo-count of postings. Shrinks rare effects toward the market baseline.
PENALTY_POSTINGS = 2

_NUM_FEATURES = 1 << 16
# Bound on log salary that keeps both exp(x) and exp(-x) positive, finite doubles.
_MAX_LOG = 700.0


@dataclass(frozen=True)
class SalaryModel:
    """Market-wide log-salary regression, plus a table of the residual `effect` per `company`."""

    market: LinearRegressionModel
    employers: DataFrame


def train_salary_model(listing: DataFrame, folder: str) -> SalaryModel:
    """Fit a ridge regression of log `salary_min` on postings with a salary and save the model.

    The log scale makes the effects of country, seniority, title words, company and city
    multiplicative. Company cardinality grows with the data, so company effects are fitted on the
    residuals and stored as a table. Outliers are excluded, as they would dominate the squared loss.
    """
    salary = col("salary_min")
    salaries = listing.filter(is_positive_finite(salary)).withColumn(
        "country", lower("country")
    )
    labelled = salaries.withColumn("label", log(salary))
    medians = materialize(exact_median(labelled, PEER_GROUP_KEYS, "label", "peer_log"))
    is_inlier = F.abs(col("label") - col("peer_log")) <= log(lit(OUTLIER_FACTOR))
    inliers = null_safe_join(labelled, medians, PEER_GROUP_KEYS).filter(is_inlier)
    examples = with_features(inliers, _feature_terms(), _NUM_FEATURES).select(
        "label", "features", "company"
    )
    examples = materialize(examples)
    if not (num_examples := examples.count()):
        raise ValueError("There is no salary to learn from")

    estimator = LinearRegression(
        standardization=False, solver="l-bfgs", maxIter=40, tol=1e-4
    )
    market_model = estimator.setRegParam(PENALTY_POSTINGS / num_examples).fit(examples)
    effect = F.sum(col("label") - col("prediction")) / (count("*") + PENALTY_POSTINGS)
    scored = market_model.transform(examples).dropna(subset="company")
    scored.groupBy("company").agg(effect.alias("effect")).write.parquet(
        f"{folder}/salary_employers"
    )
    market_model.save(f"{folder}/salary_model")
    release(medians, examples)
    return SalaryModel(
        market_model, listing.sparkSession.read.parquet(f"{folder}/salary_employers")
    )


def load_salary_model(folder: str) -> SalaryModel:
    """Load the model saved to `folder` by `train_salary_model`."""
    company_effects = SparkSession.active().read.parquet(f"{folder}/salary_employers")
    return SalaryModel(
        LinearRegressionModel.load(f"{folder}/salary_model"), company_effects
    )


def predict_salary(listing: DataFrame, model: SalaryModel) -> DataFrame:
    """Add `predicted_min` in local currency. Stated salaries are not used as features."""
    joined = listing.join(model.employers, "company", "left")
    scored = model.market.transform(
        with_features(joined, _feature_terms(), model.market.numFeatures)
    )
    log_salary = col("prediction") + coalesce("effect", lit(0.0))
    clipped_log_salary = greatest(least(log_salary, lit(_MAX_LOG)), lit(-_MAX_LOG))
    return scored.select(
        *listing.columns, exp(clipped_log_salary).alias("predicted_min")
    )


def _feature_terms() -> Column:
    country = lower("country")
    attributes = {
        "country": [country],
        "seniority": [lower("seniority")],
        "city": [country, col("city")],
        "remote": [col("is_remote").cast("string")],
    }
    terms = [concat_ws("=", lit(name), *cols) for name, cols in attributes.items()]
    return concat(array(*terms), prefix_terms(words(col("title")), "title"))
