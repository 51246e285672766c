"""Skill tag suggestions for untagged postings, learned from tagged ones.

Naive Bayes uses title and description words to predict a posting's most characteristic tag, called
its profile. The classifier alone misses tags shared by many job types, such as 'sql', so the
suggestions are the most frequent tags among training postings with the same profile.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    broadcast,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
)

from hirelake.functions.text import clean_tags, words
from hirelake.models.features import (
    prefix_terms,
    add_prior_smoothing_rows,
    with_features,
)
from hirelake.operators.joins import null_safe_join, union_all
from hirelake.sources.scratch import materialize

_NUM_FEATURES = 1 << 14


def suggest_tags(
    train_postings: DataFrame, postings: DataFrame, vocab_size: int = 30, top_k: int = 3
) -> DataFrame:
    """Return the `top_k` most likely tags for each posting, keyed by `seq`.

    Candidates are the `vocab_size` most frequent training tags. `score` is the estimated
    probability that the posting has the tag.
    """
    tags = clean_tags(col("tags")).alias("tags")
    tagged = materialize(_with_text_features(train_postings).select("features", tags))
    exploded = tagged.select("features", explode("tags").alias("tag"))
    frequent_tags = (
        exploded.groupBy("tag").count().orderBy(desc("count"), "tag").take(vocab_size)
    )
    vocabulary = [row["tag"] for row in frequent_tags]

    label = array_position(lit(vocabulary).cast("array<string>"), col("tag")) - 1
    examples = exploded.withColumns({"label": label.cast("double"), "weight": lit(1.0)})
    estimator = NaiveBayes(smoothing=0.1, weightCol="weight", predictionCol="profile")
    model = estimator.fit(
        add_prior_smoothing_rows(
            examples.filter(label >= 0), len(vocabulary) or 1, _NUM_FEATURES
        )
    )

    # Safe to broadcast: one row per profile and suggestion, so at most `vocab_size * top_k` rows.
    top_tags = _rank_tags(model.transform(tagged), vocabulary).filter(
        col("row_no") <= top_k
    )
    predictions = model.transform(_with_text_features(postings))
    suggestions = null_safe_join(predictions, broadcast(top_tags), ["profile"])
    return suggestions.select("seq", "row_no", "tag", "score")


def _rank_tags(predictions: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Rank all vocabulary tags within each profile by smoothed relative frequency."""
    all_profiles = predictions.sparkSession.range(len(vocabulary)).toDF("profile")
    counts = [count_if(array_contains("tags", tag)) for tag in vocabulary]
    tag_counts = (
        union_all([predictions.select("profile", "tags"), all_profiles])
        .groupBy("profile")
        .agg(
            count("tags").alias("postings"),
            array(*counts).cast("array<long>").alias("uses"),
        )
        .select("profile", "postings", posexplode("uses").alias("tag_no", "uses"))
    )
    rank_window = Window.partitionBy("profile").orderBy(desc("uses"), "tag_no")
    return tag_counts.select(
        "profile",
        row_number().over(rank_window).alias("row_no"),
        lit(vocabulary).cast("array<string>")[col("tag_no")].alias("tag"),
        ((col("uses") + 0.5) / (col("postings") + 1)).alias("score"),
    )


def _with_text_features(postings: DataFrame) -> DataFrame:
    terms = concat(
        prefix_terms(words(col("title")), "title"), words(col("description"))
    )
    return with_features(postings, terms, _NUM_FEATURES)
