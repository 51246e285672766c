"""Clustering of postings into job families across languages and title variants.

'Engenheiro de Dados' and 'ETL Developer' have no words in common, but their descriptions do. Titles
are first normalized to roles by removing seniority and noise words. Each role is then represented
as a vector of the words overrepresented in its postings and linked to a similar, more frequent
role. A role with no such match starts a new family, so the data determines the number of families.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    struct,
    when,
)

from hirelake.functions.common import is_positive_finite
from hirelake.functions.text import normalize_text
from hirelake.operators.components import edges_from_pairs, with_component
from hirelake.operators.joins import skew_join
from hirelake.operators.ranking import exact_median, with_global_row_number
from hirelake.sources.scratch import materialize

# Title words that describe seniority or employment terms rather than the role itself.
LEVEL_WORDS = (
    "trainee|intern|graduate|entry.level|junior|júnior|jr|associate|mid.level|middle|pleno|"
    "senior|sênior|sr|lead|staff|principal|chief|head of|i|ii|iii|iv"
)
TITLE_NOISE_WORDS = r"remote|hybrid|on.?site|urgent|m/w/d|m/f/d|ref\W*\d+"

# Minimum cosine similarity between word vectors required to link two roles.
MIN_FAMILY_SIMILARITY = 0.18
# Added to similarity bounds so that floating-point error never prunes a valid pair.
_FLOAT_TOLERANCE = 1e-9


def role_of(title: Column) -> Column:
    """Strip seniority, noise words and punctuation; fall back to the normalized title if empty."""
    noise_pattern = (
        rf"(?U)\b(?:{LEVEL_WORDS}|{TITLE_NOISE_WORDS})\b|[^\p{{L}}\p{{M}}\p{{Nd}}+#]"
    )
    stripped = normalize_text(regexp_replace(normalize_text(title), noise_pattern, " "))
    return coalesce(nullif(stripped, lit("")), normalize_text(title))


def assign_role_families(
    postings: DataFrame, min_similarity: float = MIN_FAMILY_SIMILARITY
) -> DataFrame:
    """Assign each trusted posting a `role` and a `family`, named after its most frequent role."""
    text = lower(concat_ws(" ", "role", "tags", "description"))
    words = array_distinct(regexp_extract_all(text, lit(r"\p{L}{2,}"), 0)).alias(
        "words"
    )
    tokenized = materialize(
        postings.withColumn("role", role_of(col("title"))).select(
            "seq", "title", "country", "seniority", "salary_min_usd", "role", words
        )
    )
    # Rank roles by descending frequency, so the lowest row number in a family identifies its name.
    role_counts = tokenized.groupBy("role").agg(count("*").alias("postings"))
    roles = materialize(
        with_global_row_number(role_counts, [desc("postings"), col("role")])
    )
    edges = _link_similar_roles(
        materialize(_word_weights(tokenized, roles)), min_similarity
    )
    family_names = roles.select(
        col("row_no").alias("founder"), col("role").alias("family")
    )
    families = with_component(roles, "row_no", edges, "founder").join(
        family_names, "founder"
    )
    return tokenized.join(families, "role").select(*tokenized.columns[:-1], "family")


def summarize_families(families: DataFrame) -> DataFrame:
    """Compute the posting count, role count and median USD salary per family.

    `families` is the output of `assign_role_families`.
    """
    counts = families.groupBy("family").agg(
        count("*").alias("family_postings"),
        count_distinct("role").alias("family_roles"),
    )
    with_salary = families.filter(is_positive_finite(col("salary_min_usd")))
    medians = exact_median(
        with_salary, ["family"], "salary_min_usd", "family_median_usd"
    )
    return counts.join(medians, "family", "left")


def _word_weights(tokenized: DataFrame, roles: DataFrame) -> DataFrame:
    """Build each role's unit vector of positive per-word KL divergence terms against the corpus."""
    total = tokenized.count()
    word_counts = (
        tokenized.withColumn("word", explode("words")).groupBy("role", "word").count()
    )
    market_shares = word_counts.groupBy("word").agg(
        (F.sum("count") / total).alias("market_share")
    )
    share = col("count") / col("postings")
    divergence = col("divergence")
    word_scores = (
        skew_join(word_counts, market_shares, ["word"])
        .join(roles, "role")
        .withColumn("divergence", share * log(share / col("market_share")))
        .filter(divergence > 0)
        .select("row_no", "postings", "word", divergence)
    )
    norms = word_scores.groupBy("row_no").agg(sqrt(F.sum(divergence**2)).alias("norm"))
    weight = (divergence / col("norm")).alias("weight")
    return skew_join(word_scores, norms, ["row_no"]).select(
        "row_no", "postings", "word", weight
    )


def _link_similar_roles(weights: DataFrame, min_similarity: float) -> DataFrame:
    """Link each role to one similar, more frequent role, if there is one.

    Most roles match the candidate chosen by word voting, which can be verified in linear time. The
    rest fall back to an exact search for their best match among the more frequent roles.
    """
    matches = materialize(
        _best_cosine_matches(_voted_candidates(weights), weights, min_similarity)
    )
    unmatched = weights.join(matches, "row_no", "anti")
    candidates = _prefix_candidates(unmatched, weights, min_similarity)
    pairs = matches.unionByName(
        _best_cosine_matches(candidates, weights, min_similarity)
    )
    return edges_from_pairs(pairs, "row_no", "other")


def _voted_candidates(weights: DataFrame) -> DataFrame:
    """Pair each role with a more frequent one, chosen by a weighted vote of its words.

    Each word votes for the role with the highest product of word weight and posting count.
    """
    sort_key = struct(col("weight") * col("postings"), -col("row_no"))
    top_roles = weights.groupBy("word").agg(
        max_by("row_no", sort_key).alias("other"),
        max_by("weight", sort_key).alias("other_weight"),
    )
    votes = skew_join(weights, top_roles, ["word"]).filter(col("other") < col("row_no"))
    return _top_match_per_role(_dot_products(votes))


def _prefix_candidates(
    unmatched: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Pair `unmatched` roles with more frequent ones by prefix filtering, with no false negatives.

    Against a unit vector, a subset of words contributes at most its own norm to the cosine. A
    role's most common words can therefore be skipped while their cumulative norm is below the
    threshold: any match must share one of the remaining words, and those must cover the difference.
    """
    doc_freqs = (
        weights.groupBy("word").agg(count("*").alias("roles")).filter(col("roles") > 1)
    )
    frequency_window = Window.partitionBy("row_no").orderBy(desc("roles"), "word")
    cumulative_norm = (
        sqrt(F.sum(col("weight") ** 2).over(frequency_window)) + _FLOAT_TOLERANCE
    )
    is_skipped = col("reach") < min_similarity
    skipped_norm = F.max(when(is_skipped, col("reach")).otherwise(_FLOAT_TOLERANCE))
    prefixes = (
        skew_join(unmatched, doc_freqs, ["word"])
        .withColumn("reach", cumulative_norm)
        .withColumn("skipped", skipped_norm.over(frequency_window))
        .filter(~is_skipped)
    )
    pairs = prefixes.join(_alias_as_other(weights), "word").filter(
        col("other") < col("row_no")
    )
    upper_bound = col("product") + col("skipped")
    return (
        _dot_products(pairs, "skipped")
        .filter(upper_bound >= min_similarity)
        .select("row_no", "other")
    )


def _best_cosine_matches(
    candidates: DataFrame, weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each role's best candidate by exact cosine similarity, if it meets the threshold."""
    role_weights = skew_join(weights, candidates, ["row_no"])
    similarities = _dot_products(
        role_weights.join(_alias_as_other(weights), ["other", "word"])
    )
    return _top_match_per_role(similarities.filter(col("product") >= min_similarity))


def _alias_as_other(weights: DataFrame) -> DataFrame:
    return weights.select("row_no", "word", "weight").toDF(
        "other", "word", "other_weight"
    )


def _dot_products(weight_pairs: DataFrame, *extra_keys: str) -> DataFrame:
    product = F.sum(col("weight") * col("other_weight"))
    return weight_pairs.groupBy("row_no", "other", *extra_keys).agg(
        product.alias("product")
    )


def _top_match_per_role(products: DataFrame) -> DataFrame:
    """Return each role's match with the highest dot product; ties go to the most frequent role."""
    sort_key = struct(F.round("product", 9), -col("other"))
    return products.groupBy("row_no").agg(max_by("other", sort_key).alias("other"))
