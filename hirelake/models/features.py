"""Text vectorization with feature hashing.

Terms are hashed into a fixed number of buckets. No vocabulary is collected, so model size is
independent of data volume and out-of-vocabulary terms need no special handling.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, lit, transform


def with_features(df: DataFrame, terms: Column, num_features: int) -> DataFrame:
    """Add `features`, a sparse binary vector of the hashed terms."""
    tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def prefix_terms(terms: Column, prefix: str) -> Column:
    """Prefix terms with their source field to distinguish the same word in different fields."""
    return transform(terms, lambda term: concat(lit(f"{prefix}="), term))


def add_prior_smoothing_rows(
    examples: DataFrame, num_classes: int, num_features: int
) -> DataFrame:
    """Apply add-one smoothing to class priors by appending one zero-vector row per class.

    This also ensures the classifier sees every label index, even those absent from `examples`.
    """
    priors = examples.sparkSession.range(num_classes, numPartitions=1).select(
        col("id").cast("double").alias("label"), lit(1.0).alias("weight")
    )
    smoothing_rows = with_features(priors, array().cast("array<string>"), num_features)
    return examples.select(*smoothing_rows.columns).union(smoothing_rows)
