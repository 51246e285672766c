"""Seniority classifier for job titles, covering variants that the rule-based patterns miss."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    lit,
    lower,
    when,
)

from hirelake.functions.text import words
from hirelake.models.features import add_prior_smoothing_rows, with_features

LEVELS = ("junior", "mid", "senior")

_NUM_FEATURES = 1 << 14


def normalize_level(seniority: Column) -> Column:
    """Return the lowercased seniority if it is in `LEVELS`, otherwise null."""
    return when(lower(seniority).isin(*LEVELS), lower(seniority))


def train_seniority_model(postings: DataFrame, folder: str) -> LogisticRegressionModel:
    """Fit a logistic regression on the title words of labelled postings and save the model.

    Titles are heavily duplicated, so training uses distinct titles weighted by frequency.
    """
    level = normalize_level(col("seniority"))
    label = (array_position(lit(list(LEVELS)), level) - 1).cast("double")
    titles = (
        postings.filter(level.isNotNull())
        .groupBy(lower("title").alias("title"), label.alias("label"))
        .agg(count("*").cast("double").alias("weight"))
    )
    examples = add_prior_smoothing_rows(
        _with_title_features(titles, _NUM_FEATURES), len(LEVELS), _NUM_FEATURES
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    model = estimator.fit(examples)
    model.save(f"{folder}/seniority_model")
    return model


def load_seniority_model(folder: str) -> LogisticRegressionModel:
    """Load the model saved to `folder` by `train_seniority_model`."""
    return LogisticRegressionModel.load(f"{folder}/seniority_model")


def predict_seniority(postings: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add each title's `predicted` seniority level and its probability as `confidence`."""
    scored = model.transform(_with_title_features(postings, model.numFeatures))
    return scored.select(
        *postings.columns,
        lit(list(LEVELS))[col("prediction").cast("int")].alias("predicted"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def _with_title_features(df: DataFrame, num_features: int) -> DataFrame:
    return with_features(df, words(col("title")), num_features)
