"""Queries that curate raw rows into trusted postings and audit raw data quality."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from hirelake.analytics import raw_quality
from hirelake.config import CURATION_RULES, CurationRules, FeedRules
from hirelake.operators import curation
from hirelake.operators.joins import union_all
from hirelake.plans import curate as daily_curation
from hirelake.plans import maintenance
from hirelake.plans.ingest import ingest_paged_feed
from hirelake.queries.inputs import (
    RUN_DATE,
    RUN_TIME,
    TRUSTED_COLUMNS,
    create_scratch_lake,
    paged_responses,
    raw_postings,
)
from hirelake.schemas import DATE, TRUSTED, schema_from_sql_types, build_schema
from hirelake.session import run_concurrently
from hirelake.sources import snapshots
from hirelake.sources.archive import read_archive, restore_to_scratch
from hirelake.sources.raw_layer import read_landed
from hirelake.sources.tables import literal_table, read_table

WEEK_AGO = RUN_DATE - timedelta(days=7)
# Optional fields outside the raw schema, mapped to their SQL types.
EXTRA_FIELDS = {
    "category": "struct<label: string, rank: bigint>",
    "contract": "struct<hours: bigint, permanent: boolean>",
    "promoted": "string",
    "perks": "array<string>",
}


def normalize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw rows to one typed schema: title, country, salaries, ingestion time and date."""
    return curation.normalize(raw_postings(spark, data_dir), run_date=RUN_DATE)


def validate_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid rows plus rejected rows read back from quarantine with their first failure."""
    quarantine_dir = create_scratch_lake(spark).quarantine
    validated = curation.normalize_and_validate(raw_postings(spark, data_dir))
    snapshots.write_quarantine(
        curation.select_rejected(validated, RUN_TIME), quarantine_dir, RUN_DATE
    )
    quarantine = snapshots.read_snapshot(spark, quarantine_dir, RUN_DATE)
    combined = union_all([curation.accepted(validated), quarantine])
    checked_columns = ("seq", "id", "title", "country", "salary_min", "salary_max")
    return combined.select(*checked_columns, curation.REASON_COLUMN, "quarantined_at")


def enrich_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the seniority, remote flag and USD salaries of every raw row, valid or not."""
    derived_columns = ("seniority", "is_remote", "salary_min_usd", "salary_max_usd")
    enriched = curation.enrich(normalize_postings(spark, data_dir))
    return enriched.select("seq", "title", "country", *derived_columns)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate postings, valid or not, keeping the most recently ingested version."""
    latest = raw_quality.latest_sightings(raw_postings(spark, data_dir))
    output_columns = ("seq", "ingested_at", "title", "company", "url", "versions")
    return latest.select("id", "country", *output_columns)


def curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily curation on the raw table and return the published trusted snapshot."""
    lake = create_scratch_lake(spark)
    raw = raw_postings(spark, data_dir)
    daily_curation.curate(raw, lake.trusted, lake.quarantine, RUN_DATE, RUN_TIME)
    return snapshots.read_snapshot(spark, lake.trusted, RUN_DATE).select(
        *TRUSTED_COLUMNS
    )


def curate_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run daily curation on a directory of JSON files and return the run summary."""
    lake = create_scratch_lake(spark)
    raw_dir = restore_to_scratch(read_table(spark, data_dir, "raw_files"))
    summary = daily_curation.curate_array_files(
        spark, raw_dir, lake.trusted, lake.quarantine, RUN_DATE, RUN_TIME
    )
    return literal_table(
        spark,
        lit(summary.run_date).alias("run_date"),
        *(
            lit(count).cast("long").alias(name)
            for name, count in summary.counts().items()
        ),
    )


def carry_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate extra fields from paged responses and raw files into one trusted snapshot."""
    lake = create_scratch_lake(spark)
    extra_schema = schema_from_sql_types(EXTRA_FIELDS)
    responses = paged_responses(spark, data_dir)
    archive = read_table(spark, data_dir, "raw_files")
    ingest_paged_feed(responses, lake.raw, FeedRules(extra_fields=EXTRA_FIELDS))
    raw_inputs = read_landed(spark, lake.raw, extra_schema), read_archive(
        archive, extra_schema
    )
    rules = CurationRules(extra_fields=EXTRA_FIELDS)
    daily_curation.curate_combined(
        *raw_inputs, lake.trusted, lake.quarantine, RUN_DATE, RUN_TIME, rules
    )
    nested_paths = (
        "category.label",
        "category.rank",
        "contract.hours",
        "contract.permanent",
    )
    return snapshots.read_snapshot(spark, lake.trusted, RUN_DATE).select(
        *("id", "country", "title", "ingested_at"),
        *(col(path).alias(path.replace(".", "_")) for path in nested_paths),
        *("promoted", "perks"),
    )


def merge_trusted_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last week's raw rows into the week-old snapshot and flag the changes."""
    lake = create_scratch_lake(spark)
    raw = raw_postings(spark, data_dir)
    is_history = col("run_date") <= WEEK_AGO
    base_snapshot = curation.build_trusted_postings(
        curation.normalize_and_validate(raw.filter(is_history))
    )
    snapshots.write_trusted(base_snapshot, lake.trusted, WEEK_AGO)
    return maintenance.merge_increment(
        raw.filter(~is_history),
        lake.trusted,
        lake.quarantine,
        WEEK_AGO,
        RUN_DATE,
        RUN_TIME,
    )


def backfill_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last seven days of snapshots and summarize each by country."""
    lake = create_scratch_lake(spark)
    raw = raw_postings(spark, data_dir)
    first_date = WEEK_AGO + timedelta(days=1)
    dates = maintenance.backfill(
        raw, lake.trusted, lake.quarantine, first_date, RUN_DATE, RUN_TIME
    )
    schema = build_schema(TRUSTED, run_date=DATE)
    backfilled = snapshots.read_snapshots(spark, lake.trusted, dates, schema)
    return backfilled.groupBy("snapshot_date", "country").agg(
        F.count("*").alias("postings"),
        count_if(col("seniority") == "senior").alias("senior_postings"),
        F.count("salary_min").alias("salaried"),
        count_if(col("run_date") == col("snapshot_date")).alias("landed_that_day"),
        F.max("ingested_at").alias("newest_ingested_at"),
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the quarantine with Germany and France also allowed; return each record's outcome."""
    lake = create_scratch_lake(spark)
    validated = curation.normalize_and_validate(raw_postings(spark, data_dir))
    postings = curation.build_trusted_postings(validated)
    rejected = curation.select_rejected(validated, RUN_TIME)
    run_concurrently(
        spark,
        [
            lambda: snapshots.write_trusted(postings, lake.trusted, RUN_DATE),
            lambda: snapshots.write_quarantine(rejected, lake.quarantine, RUN_DATE),
        ],
    )
    relaxed_rules = replace(
        CURATION_RULES, countries=(*CURATION_RULES.countries, "de", "fr")
    )
    return maintenance.replay_quarantine(
        spark, lake.trusted, lake.quarantine, RUN_DATE, relaxed_rules
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and quality gate result of every daily run to date."""
    return raw_quality.run_summaries(raw_postings(spark, data_dir))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows by run date, source and reason."""
    return raw_quality.rejection_report(raw_postings(spark, data_dir))


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field by source: null, blank, distinct and unparseable values."""
    return raw_quality.field_profile(raw_postings(spark, data_dir))


def unread_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return salary strings that fail normalization, such as '50k', with their intended amounts."""
    return raw_quality.unread_salaries(raw_postings(spark, data_dir))


def id_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and reused ids that cause deduplication to merge different vacancies."""
    return raw_quality.id_collisions(raw_postings(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days between fetching and landing records, by source."""
    return raw_quality.arrival_lags(raw_postings(spark, data_dir))


def feed_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume per feed, flagging zeros and large deviations from the previous week."""
    return raw_quality.volume_alerts(raw_postings(spark, data_dir))
