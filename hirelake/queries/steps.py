"""Queries that run individual pipeline steps and return their inputs alongside their outputs.

Use these to trace a value's lineage without running a whole job.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower, when

from hirelake.config import FEED_RULES, PAGED_FIELDS, CurationRules
from hirelake.functions import parsing
from hirelake.functions.json_text import as_written
from hirelake.operators import curation, feed_records, paged_feed, serving
from hirelake.operators.board_feed import extract_candidate_records
from hirelake.operators.dimensions import MEMBER_KEY, extract_members
from hirelake.operators.joins import union_all
from hirelake.operators.keys import assign_surrogate_keys
from hirelake.operators.star import DIMENSIONS, LISTING_COLUMNS
from hirelake.plans import ingest
from hirelake.plans.warehouse import LOADED_COLUMNS, build_warehouse
from hirelake.queries import inputs
from hirelake.queries.inputs import (
    RUN_DATE,
    RUN_TIME,
    create_scratch_lake,
    raw_postings,
    trusted,
)
from hirelake.schemas import LONG, RAW_POSTINGS, RAW_RECORD, build_schema
from hirelake.sources import raw_layer, snapshots
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import read_warehouse

_FEED_POSITION_COLUMNS = ("run_date", "crawl_id", "_country", "page", "item")


def paged_feed_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest each crawl's retained pages into full JSON records, including unmapped keys."""
    records = paged_feed.unnest_pages(inputs.paged_responses(spark, data_dir))
    return records.withColumn("record", as_written(col("record")))


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paged record's provenance columns: ingestion time, country and source."""
    records = paged_feed_unnest(spark, data_dir)
    with_provenance = feed_records.add_provenance(
        records, col("country"), paged_feed.SOURCE
    )
    return with_provenance.select(*_FEED_POSITION_COLUMNS, "_ingested_at", "_source")


def map_feed_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each paged record to the raw fields using the configured JSON paths."""
    records = paged_feed.paged_records(inputs.paged_responses(spark, data_dir))
    return records.select(*_FEED_POSITION_COLUMNS, *PAGED_FIELDS)


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds' records in the raw schema, ready to be written to the raw layer."""
    paged = paged_feed.paged_records(inputs.paged_responses(spark, data_dir))
    board = extract_candidate_records(inputs.board_responses(spark, data_dir)).filter(
        "wanted"
    )
    return ingest.union_feeds([paged, board])


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records seen and landed per feed across all run dates, including zero counts."""
    responses = inputs.paged_responses(spark, data_dir), inputs.board_responses(
        spark, data_dir
    )
    report = ingest.ingest_feeds(*responses, create_scratch_lake(spark).raw).report
    totals = [F.sum(name).alias(name) for name in ("seen", "landed", "failed_runs")]
    return report.groupBy("feed").agg(*totals)


def raw_json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as JSON Lines partitioned by feed and run date, and read it back."""
    raw_dir = create_scratch_lake(spark).raw
    country = lower("_country")
    feed = when(country.isin(*FEED_RULES.feeds), country).otherwise("other")
    raw_layer.write_feed_days(
        raw_postings(spark, data_dir).withColumn("feed", feed), raw_dir
    )
    landed = raw_layer.read_feed_days(
        spark, raw_dir, build_schema(RAW_RECORD, seq=LONG)
    )
    return landed.select(*RAW_POSTINGS.names)


def unify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw text fields under their canonical names, merging `position` into `title`."""
    text_columns = (
        "id",
        "title",
        "company",
        "location",
        "description",
        "tags",
        "url",
        "source",
    )
    return curation.normalize(raw_postings(spark, data_dir)).select(
        "seq", *text_columns
    )


def cast_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's salary strings and their parsed numeric values."""
    salary_columns = ("salary_min", "salary_max")
    return raw_postings(spark, data_dir).select(
        "seq",
        *(col(name).alias(f"{name}_text") for name in salary_columns),
        *(parsing.parse_salary(col(name)).alias(name) for name in salary_columns),
    )


def normalize_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's payload country, requested country and normalized country."""
    raw = raw_postings(spark, data_dir).withColumnRenamed("country", "payload_country")
    rules = CurationRules(extra_columns=("payload_country", "_country"))
    return curation.normalize(raw, rules).select(*rules.carried_columns, "country")


def parse_ingested_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's ingestion time as a string and as a parsed timestamp."""
    ingested_at = parsing.parse_instant(col("_ingested_at")).alias("ingested_at")
    return raw_postings(spark, data_dir).select("seq", "_ingested_at", ingested_at)


def parse_posted_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's posted date as a string and as a parsed date."""
    raw = raw_postings(spark, data_dir).select(
        "seq", col("posted_date").alias("posted_text")
    )
    return raw.withColumn("posted_date", parsing.parse_posted_date(col("posted_text")))


def quarantine_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected row's first validation failure and the values that were checked."""
    rejected = curation.select_rejected(
        curation.normalize_and_validate(raw_postings(spark, data_dir)), RUN_TIME
    )
    checked_columns = ("seq", "title", "country", "salary_min", "salary_max")
    return rejected.select(*checked_columns, curation.REASON_COLUMN, "quarantined_at")


def quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily quarantine snapshot and read it back with all columns."""
    quarantine_dir = create_scratch_lake(spark).quarantine
    rejected = curation.select_rejected(
        curation.normalize_and_validate(raw_postings(spark, data_dir)), RUN_TIME
    )
    snapshots.write_quarantine(rejected, quarantine_dir, RUN_DATE)
    return snapshots.read_snapshot(spark, quarantine_dir, RUN_DATE)


def nonempty_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate, which requires at least one valid raw row to publish."""
    valid_count = count_if(col(curation.REASON_COLUMN).isNull())
    return curation.normalize_and_validate(raw_postings(spark, data_dir)).agg(
        count("*").alias("raw_count"),
        valid_count.alias("accepted"),
        curation.passes_quality_gate(valid_count).alias("passed"),
    )


def classify_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct title with its pattern-matched seniority and raw row count."""
    return (
        _enriched_postings(spark, data_dir)
        .groupBy("title", "seniority")
        .agg(_row_count())
    )


def flag_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct country and location with its remote flag and raw row count."""
    return (
        _enriched_postings(spark, data_dir)
        .groupBy("country", "location", "is_remote")
        .agg(_row_count())
    )


def salary_to_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's salaries in local currency and in USD."""
    salary_columns = ("salary_min", "salary_max", "salary_min_usd", "salary_max_usd")
    return _enriched_postings(spark, data_dir).select("seq", "country", *salary_columns)


def trusted_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily trusted snapshot partitioned by country and summarize each partition."""
    trusted_dir = create_scratch_lake(spark).trusted
    postings = trusted(spark, data_dir)
    snapshots.write_trusted(postings, trusted_dir, RUN_DATE)
    snapshot = snapshots.read_snapshots(spark, trusted_dir, [RUN_DATE], postings.schema)
    return snapshot.groupBy("snapshot_date", "country").agg(
        _row_count(), F.max("ingested_at").alias("newest_ingested_at")
    )


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to the companies, locations and dates of the trusted postings."""
    return assign_surrogate_keys(
        materialize(extract_members(trusted(spark, data_dir))), MEMBER_KEY, "id"
    )


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table of trusted postings, with the surrogate keys of `build_dimensions`."""
    postings = materialize(trusted(spark, data_dir).select("seq", *LOADED_COLUMNS))
    return build_warehouse(postings, id_column="seq").facts


def warehouse_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and id range of each warehouse table."""
    id_bounds = F.min("id").alias("min_id"), F.max("id").alias("max_id")
    return union_all(
        table.select(lit(name).alias("table_name"), _row_count(), *id_bounds)
        for name, table in read_warehouse(spark, data_dir).tables().items()
    )


def optional_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all on-site GB postings with a salary, at any seniority, without pagination."""
    filters = serving.Filters(country="GB", seniority="", salary_min=0, is_remote=False)
    return filters.postings(read_warehouse(spark, data_dir), *DIMENSIONS).select(
        *LISTING_COLUMNS
    )


def lookback_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all postings in the default lookback window, including future-dated ones."""
    return (
        read_warehouse(spark, data_dir)
        .listing()
        .filter(serving.within_lookback(RUN_DATE))
    )


def _enriched_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return curation.enrich(curation.normalize(raw_postings(spark, data_dir)))


def _row_count() -> Column:
    return count("*").alias("row_count")
