"""Maintenance jobs that repair or update the raw and trusted layers without a full daily run."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_last,
    greatest,
    length,
    lit,
    split,
    substring_index,
    try_element_at,
    when,
)

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.functions.parsing import parse_leading_date
from hirelake.operators.curation import (
    REASON_COLUMN,
    accepted,
    enrich,
    select_rejected,
    normalize_and_validate,
    validate,
)
from hirelake.operators.joins import null_safe_join
from hirelake.operators.versions import latest_per_key, latest_versions, merge_versions
from hirelake.schemas import (
    CORRUPT_COLUMN,
    INT,
    POSTING_KEY,
    RAW_RECORD,
    TEXT,
    build_schema,
)
from hirelake.session import run_concurrently
from hirelake.sources.publishing import publish_json
from hirelake.sources.raw_layer import read_feed_days, write_feed_days
from hirelake.sources.scratch import materialize, release
from hirelake.sources.snapshots import (
    is_published,
    read_snapshot,
    write_quarantine,
    write_trusted,
)
from hirelake.sources.tables import empty_table

COMPACTED_RECORD = build_schema(RAW_RECORD, file_path=TEXT, item=INT)


def merge_increment(
    increment_df: DataFrame,
    trusted_folder: str,
    quarantine_folder: str,
    stored_date: date,
    run_date: date,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Upsert new raw rows into the `stored_date` snapshot and publish the result for `run_date`.

    Returns the new snapshot with audit columns: `action` ('inserted', 'updated' or 'kept') and,
    for each tiebreak column, the existing row's value as `previous_<column>`.
    """
    if run_date <= stored_date:
        raise ValueError(
            f"The run date {run_date} must be after the stored date {stored_date}"
        )
    spark = increment_df.sparkSession
    validated_df = normalize_and_validate(increment_df, rules, run_date)
    incoming_df = enrich(accepted(validated_df), rules)
    existing_df = read_snapshot(spark, trusted_folder, stored_date, incoming_df.schema)
    previous_cols = [
        col("previous")[name].alias(f"previous_{name}") for name in rules.tiebreak
    ]
    versions_df = merge_versions(existing_df, incoming_df, rules.tiebreak, rules)
    merged_df = versions_df.select("current.*", "action", *previous_cols)
    write_quarantine(
        select_rejected(validated_df, run_time), quarantine_folder, run_date
    )
    write_trusted(merged_df, trusted_folder, run_date)
    return read_snapshot(spark, trusted_folder, run_date, merged_df.schema).select(
        *merged_df.columns
    )


def backfill(
    raw_df: DataFrame,
    trusted_folder: str,
    quarantine_folder: str,
    first_date: date,
    last_date: date,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
    replace_published: bool = False,
) -> list[date]:
    """Backfill the quarantine and snapshot as of each date, based on the raw rows' `run_date`.

    History is deduplicated once for all dates. Published dates are skipped unless
    `replace_published` is set, so an interrupted backfill can resume. Returns the dates in the
    range that have a snapshot; no snapshot is written for a date without valid rows.
    """
    spark = raw_df.sparkSession
    dates = [
        first_date + timedelta(offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    has_snapshot = partial(is_published, spark, trusted_folder)
    pending_dates = [day for day in dates if replace_published or not has_snapshot(day)]
    if not pending_dates:
        return dates

    rules = replace(rules, extra_columns=(*rules.extra_columns, "run_date"))
    validated_df = normalize_and_validate(
        raw_df.filter(col("run_date") <= pending_dates[-1]), rules
    )
    invalid_df, intervals_df = run_concurrently(
        spark,
        [
            partial(materialize, select_rejected(validated_df, run_time)),
            partial(
                materialize,
                _latest_version_intervals(
                    accepted(validated_df), pending_dates[0], rules
                ),
            ),
        ],
    )
    first_valid_date = intervals_df.agg(F.min("term_start")).first()[0]

    def backfill_date(day: date) -> None:
        write_quarantine(
            invalid_df.filter(col("run_date") <= day), quarantine_folder, day
        )
        if first_valid_date and first_valid_date <= day:
            is_expired = coalesce(col("term_end") <= day, lit(False))
            current_df = intervals_df.filter((col("term_start") <= day) & ~is_expired)
            write_trusted(
                current_df.drop("term_start", "term_end"), trusted_folder, day
            )

    run_concurrently(spark, [partial(backfill_date, day) for day in pending_dates])
    return [day for day in dates if has_snapshot(day)]


def replay_quarantine(
    spark: SparkSession,
    trusted_folder: str,
    quarantine_folder: str,
    run_date: date,
    rules: CurationRules,
) -> DataFrame:
    """Revalidate a date's quarantined rows with new rules and move valid rows to its snapshot.

    The quarantine is overwritten last, so an interrupted replay loses no data and can be rerun.
    Returns each distinct record with its `old_reason`, `new_reason` and `outcome`: 'rejected',
    'promoted' to the snapshot or 'superseded' by a later version.
    """
    quarantined_df = read_snapshot(
        spark, quarantine_folder, run_date
    ).withColumnRenamed(REASON_COLUMN, "old_reason")
    revalidated_df = materialize(validate(quarantined_df, rules))
    recovered_df = enrich(
        accepted(revalidated_df).drop("old_reason", "quarantined_at"), rules
    )
    affected_countries = [
        row["country"] for row in recovered_df.select("country").distinct().collect()
    ]

    existing_df = empty_table(spark, recovered_df.schema)
    if is_published(spark, trusted_folder, run_date):
        existing_df = read_snapshot(
            spark, trusted_folder, run_date, recovered_df.schema
        )
    is_affected = col("country").isin(affected_countries)
    merged_df = materialize(
        latest_versions(
            existing_df.filter(is_affected).unionByName(recovered_df), rules
        )
    )
    if affected_countries:
        write_trusted(
            merged_df.unionByName(existing_df.filter(~is_affected)),
            trusted_folder,
            run_date,
        )
    invalid_df = revalidated_df.filter(col(REASON_COLUMN).isNotNull()).drop(
        "old_reason"
    )
    write_quarantine(invalid_df, quarantine_folder, run_date)

    join_keys = [*rules.tiebreak, *POSTING_KEY]
    records_df = revalidated_df.select(
        *join_keys, "title", "old_reason", col(REASON_COLUMN).alias("new_reason")
    )
    latest_df = merged_df.select(*join_keys, lit("promoted").alias("outcome"))
    unmatched_outcome = when(col("new_reason").isNull(), "superseded").otherwise(
        "rejected"
    )
    outcomes_df = null_safe_join(records_df.distinct(), latest_df, join_keys, "left")
    return outcomes_df.withColumn("outcome", coalesce("outcome", unmatched_outcome))


def compact_array_files(array_files_df: DataFrame, target_folder: str) -> DataFrame:
    """Rewrite `read_array_files` output as splittable JSON Lines and read the records back.

    Records are written to `records`, partitioned by feed (the file's parent folder) and run date
    (its name prefix). Corrupt files are listed in `corrupt_files`. Source files are not modified.
    """
    path = col("file_path")
    is_corrupt = col(CORRUPT_COLUMN).isNotNull()
    partition_cols = {
        "feed": try_element_at(split(path, "/"), lit(-2)),
        "run_date": parse_leading_date(substring_index(path, "/", -1)),
    }
    materialized_df = materialize(array_files_df)
    records_df = (
        materialized_df.filter(~is_corrupt)
        .select(*COMPACTED_RECORD.names)
        .withColumns(partition_cols)
    )
    write_feed_days(records_df, f"{target_folder}/records")
    corrupt_df = materialized_df.filter(is_corrupt).select(
        path, length(CORRUPT_COLUMN).alias("length")
    )
    publish_json(corrupt_df.hint("rebalance"), f"{target_folder}/corrupt_files")
    release(materialized_df)
    return read_feed_days(
        array_files_df.sparkSession, f"{target_folder}/records", COMPACTED_RECORD
    )


def _latest_version_intervals(
    valid_df: DataFrame, first_date: date, rules: CurationRules
) -> DataFrame:
    """Return the enriched posting versions that are current on any date from `first_date` onward.

    A version's validity interval runs from the day it landed (or `first_date`, if later) up to,
    but excluding, the day a newer version landed.
    """
    versions_df = valid_df.withColumn(
        "term_start", greatest("run_date", lit(first_date))
    )
    daily_latest_df = latest_per_key(
        versions_df, [*POSTING_KEY, "term_start"], rules.version_order
    )
    newer_versions_window = (
        Window.partitionBy(*POSTING_KEY)
        .orderBy(*map(desc_nulls_last, rules.version_order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals_df = daily_latest_df.withColumn(
        "term_end", F.min("term_start").over(newer_versions_window)
    )
    has_nonempty_interval = col("term_end").isNull() | (
        col("term_start") < col("term_end")
    )
    return enrich(intervals_df.filter(has_nonempty_interval), rules)
