"""Skill demand and salary analytics over trusted postings."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    product,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from hirelake.analytics.salaries import PEER_GROUP_KEYS
from hirelake.functions.common import is_positive_finite, sum_or_zero
from hirelake.functions.text import WORD_CHARACTERS, clean_tags
from hirelake.operators.joins import skew_join
from hirelake.operators.ranking import exact_median, exact_quantiles
from hirelake.sources.scratch import materialize

# Broadcast threshold for the vocabulary, including each tag's text and per-row overhead.
MAX_BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 64


def weekly_tag_demand(postings: DataFrame) -> DataFrame:
    """Return each tag's weekly posting count, share of tagged postings and prior-week count."""
    week = trunc("posted_date", "week").alias("week_start")
    counts = materialize(
        postings.dropna(subset="posted_date")
        .select(week, posexplode(clean_tags(col("tags"))).alias("place", "tag"))
        .groupBy("week_start", "tag")
        .agg(
            count("*").alias("postings"),
            count_if(col("place") == 0).alias("as_first_tag"),
        )
    )
    weekly_totals = counts.groupBy("week_start").agg(
        F.sum("as_first_tag").alias("tagged")
    )
    prior_week = (
        Window.partitionBy("tag").orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    )
    return skew_join(counts, weekly_totals, ["week_start"]).select(
        "week_start",
        "tag",
        "postings",
        (col("postings") / col("tagged")).alias("share"),
        coalesce(F.sum("postings").over(prior_week), lit(0)).alias("previous_postings"),
    )


def tag_salaries(postings: DataFrame) -> DataFrame:
    """Return each tag's median USD salary and median `premium` (ratio to the peer group median)."""
    salary = col("salary_min_usd")
    salaries = materialize(
        postings.filter(is_positive_finite(salary)).select(
            *PEER_GROUP_KEYS, salary, "tags"
        )
    )
    medians = materialize(
        exact_median(salaries, PEER_GROUP_KEYS, "salary_min_usd", "peer_median")
    )
    exploded = salaries.join(medians, list(PEER_GROUP_KEYS)).select(
        explode(clean_tags(col("tags"))).alias("tag"),
        salary.alias("median_usd"),
        (salary / col("peer_median")).alias("premium"),
    )
    measures = ["median_usd", "premium"]
    unpivoted = exploded.unpivot("tag", measures, "measure", "value")
    return (
        exact_quantiles(unpivoted, ["tag", "measure"], "value", {"median": 0.5})
        .groupBy("tag", col("group_size").alias("postings"))
        .agg(
            *(
                F.max(when(col("measure") == m, col("median"))).alias(m)
                for m in measures
            )
        )
    )


def frequent_tag_sets(
    postings: DataFrame, min_share: float = 0.01, min_postings: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more tags, with their support and lift.

    FP-growth mines compressed prefix trees, which avoids enumerating each posting's tag subsets.
    """
    baskets = materialize(
        postings.select(clean_tags(col("tags")).alias("tags")).filter(size("tags") > 0)
    )
    total = baskets.count()
    min_count = max(min_postings, math.ceil(Fraction(str(min_share)) * total))
    # FPGrowth uses ceil(minSupport * total); subtract 0.5 so that it comes to exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="tags", minSupport=min(1.0, (min_count - 0.5) / max(total, 1))
    )
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    )
    tag_sets = itemsets.select(
        sort_array("items").alias("tags"),
        col("freq").alias("postings"),
        try_divide("freq", lit(total)).alias("support"),
    )
    single_tag_support = tag_sets.filter(size("tags") == 1).select(
        col("tags")[0].alias("tag"), col("support").alias("tag_support")
    )
    return (
        tag_sets.filter(size("tags") > 1)
        .withColumn("tag", explode("tags"))
        .join(single_tag_support, "tag")
        .groupBy(*tag_sets.columns)
        .agg((col("support") / product("tag_support")).alias("lift"))
    )


def skill_mentions(postings: DataFrame) -> DataFrame:
    """Count postings per country whose description mentions each known tag, tagged with it or not.

    Descriptions are tokenized and joined to the tag vocabulary. The join alone matches single-word
    tags. Other tags ('machine learning', 'c++') use their rarest token as the join key, and are
    then matched in full against only the descriptions that contain that token.
    """
    texts = materialize(
        postings.select(
            "seq",
            "country",
            clean_tags(col("tags")).alias("tags"),
            lower("description").alias("text"),
        )
    )
    vocabulary = materialize(
        _with_anchor_token(texts.select(explode("tags").alias("tag")).distinct())
    )

    tag, text = col("tag"), col("text")
    is_single_word = tag.rlike(rf"\A[{WORD_CHARACTERS}]+\z")
    is_phrase_match = text.contains(tag) & _mark_word_boundaries(text).contains(
        _mark_word_boundaries(tag)
    )
    mentions = (
        _with_candidate_tags(texts, vocabulary)
        .filter(is_single_word | is_phrase_match)
        .groupBy("country", "tag")
        .agg(
            count("*").alias("postings"),
            count_if(~array_contains("tags", tag)).alias("untagged"),
        )
    )
    with_totals = mentions.join(texts.groupBy("country").count(), "country")
    return with_totals.withColumn("share", col("postings") / col("count")).drop("count")


def _with_candidate_tags(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Join each text to every `tag` whose anchor token it contains.

    A small vocabulary is broadcast. For a large one, the tokens are shuffled without the full
    text, and only the matching tags are joined back to it.
    """
    tokens = texts.withColumn("anchor", explode(_distinct_tokens(col("text"))))
    row_bytes = octet_length("tag") + octet_length("anchor") + _ROW_OVERHEAD_BYTES
    if vocabulary.agg(sum_or_zero(row_bytes)).first()[0] <= MAX_BROADCAST_BYTES:
        return tokens.join(broadcast(vocabulary), "anchor")
    return texts.join(tokens.select("seq", "anchor").join(vocabulary, "anchor"), "seq")


def _distinct_tokens(text: Column) -> Column:
    """Return the distinct tokens in `text`: words and any other non-space characters."""
    return array_distinct(
        regexp_extract_all(text, lit(f"[{WORD_CHARACTERS}]+|[^ ]"), 0)
    )


def _with_anchor_token(tags: DataFrame) -> DataFrame:
    """Add each tag's least frequent token across all tags as `anchor`; ties go to the longest."""
    tokens = tags.withColumn("anchor", explode(_distinct_tokens(col("tag"))))
    with_counts = skew_join(tokens, tokens.groupBy("anchor").count(), ["anchor"])
    rarest_token = F.min(struct("count", -length("anchor"), "anchor"))["anchor"]
    return with_counts.groupBy("tag").agg(rarest_token.alias("anchor"))


def _mark_word_boundaries(lowercase_text: Column) -> Column:
    """Insert start (S) and end (E) boundary markers, which cannot occur in lowercase text.

    A marked substring matches if and only if it occurs with no letter or digit on either side.
    """
    marked = regexp_replace(lowercase_text, f"[^{WORD_CHARACTERS}]", "E$0S")
    return concat(lit("S"), marked, lit("E"))
