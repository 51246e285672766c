"""Operators that deduplicate and merge posting versions.

Each operator uses a single shuffle with a map-side reduction, so even a key with many versions
shuffles only one or two rows per task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.operators.joins import union_all
from hirelake.schemas import POSTING_KEY


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_cols` descending, nulls last. Null keys are kept."""
    window = Window.partitionBy(*key_cols).orderBy(*map(desc_nulls_last, order_cols))
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") == 1).drop("_place")


def deduplicate_records(df: DataFrame, record_id_col: str) -> DataFrame:
    """Return one row per `record_id_col` value, assuming rows that share it are duplicates."""
    return latest_per_key(df, [record_id_col], [record_id_col])


def latest_versions(
    postings_df: DataFrame, rules: CurationRules = CURATION_RULES
) -> DataFrame:
    """Return the most recently ingested version of each posting."""
    return latest_per_key(postings_df, POSTING_KEY, rules.version_order)


def merge_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    previous_cols: Sequence[str],
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Upsert incoming rows into existing postings, ignoring late-arriving older versions.

    Returns one row per posting: the latest version as the struct `current`, the existing version's
    `previous_cols` as `previous` (null for new postings), and the `action`: 'inserted', 'updated'
    or 'kept'.
    """
    is_existing = col("_is_stored")
    combined_df = union_all(
        df.withColumn("_is_stored", lit(flag))
        for df, flag in ((incoming_df, False), (existing_df, True))
    )
    sort_key = struct(*rules.version_order, is_existing)
    action = when(max_by(is_existing, sort_key), "kept").when(
        F.max(is_existing), "updated"
    )
    merged_df = combined_df.groupBy(*POSTING_KEY).agg(
        max_by(struct(*incoming_df.columns), sort_key).alias("current"),
        max_by(struct(*previous_cols), when(is_existing, sort_key)).alias("previous"),
        action.otherwise("inserted").alias("action"),
    )
    return merged_df.select("current", "previous", "action")


def changed_versions(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    previous_cols: Sequence[str],
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Return only the inserted and updated rows from `merge_versions`."""
    required_cols = dict.fromkeys((*POSTING_KEY, *rules.version_order, *previous_cols))
    merged_df = merge_versions(
        existing_df.select(*required_cols), incoming_df, previous_cols, rules
    )
    return merged_df.filter(col("action") != "kept")
