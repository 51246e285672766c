"""Queries on captured responses and raw files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
)

from hirelake.analytics import feed_health
from hirelake.config import DATA_KEYWORDS, PAGED_FIELDS
from hirelake.functions.common import sum_or_zero
from hirelake.functions.parsing import parse_instant
from hirelake.functions.postings import title_or_position, find_keywords, title_and_tags
from hirelake.functions.text import contains_any
from hirelake.operators import board_feed
from hirelake.plans import ingest
from hirelake.plans.maintenance import compact_array_files
from hirelake.queries.inputs import (
    board_responses,
    create_scratch_lake,
    paged_responses,
    raw_postings,
)
from hirelake.schemas import CORRUPT_COLUMN, RAW_RECORD
from hirelake.sources.archive import read_archive
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.tables import read_table


def ingest_paged_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the paged feed into a raw layer, stopping each crawl at its first bad page."""
    result = ingest.ingest_paged_feed(
        paged_responses(spark, data_dir), create_scratch_lake(spark).raw
    )
    position_columns = ("run_date", "crawl_id", "_country", "page", "item")
    records = result.records.select(
        *position_columns, *PAGED_FIELDS, "_ingested_at", "_source"
    )
    return records.withColumn("_ingested_at", parse_instant(col("_ingested_at")))


def ingest_board_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the board's data jobs into a raw layer from its JSON feed, falling back to HTML."""
    result = ingest.ingest_board_feed(
        board_responses(spark, data_dir), create_scratch_lake(spark).raw
    )
    records = result.records.select(
        "run_date", "crawl_id", "item", "route", *RAW_RECORD.names
    )
    return records.drop("position").withColumn(
        "_ingested_at", parse_instant(col("_ingested_at"))
    )


def ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest both feeds into one raw layer and report record counts by feed and run date."""
    responses = paged_responses(spark, data_dir), board_responses(spark, data_dir)
    return ingest.ingest_feeds(*responses, create_scratch_lake(spark).raw).report.drop(
        "failed_runs"
    )


def feed_array_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnest the board's archived JSON responses into job records mapped to the raw fields."""
    return board_feed.unnest_feeds(board_responses(spark, data_dir))


def html_listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data jobs from the board's archived HTML pages."""
    jobs = board_feed.scrape_pages(board_responses(spark, data_dir))
    return jobs.select("response_id", "item", "id", "title", "company", "tags", "url")


def source_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route each board run used and the reason for any failover from the JSON feed."""
    return feed_health.board_routes(board_responses(spark, data_dir))


def paged_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress, stop reason and resulting data loss of each paged feed crawl."""
    return feed_health.crawl_health(paged_responses(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paged feed's keys and types, and when each was first and last seen."""
    return feed_health.schema_drift(paged_responses(spark, data_dir))


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a data keyword in their title or tags, and the matched keywords."""
    title = coalesce(title_or_position(col("title"), col("position")), lit(""))
    postings = raw_postings(spark, data_dir).select(
        "seq", "id", title.alias("title"), "tags"
    )
    text = title_and_tags(col("title"), col("tags"))
    return postings.filter(contains_any(text, DATA_KEYWORDS)).withColumns(
        {
            "keywords": find_keywords(text, DATA_KEYWORDS),
            "title_match": contains_any(col("title"), DATA_KEYWORDS),
        }
    )


def raw_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of raw JSON files into one schema, with one row per corrupt file."""
    records = read_archive(read_table(spark, data_dir, "raw_files"))
    is_corrupt = col(CORRUPT_COLUMN).isNotNull().alias("corrupt")
    return records.select("file_path", is_corrupt, *RAW_RECORD.names)


def compact_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw files into JSON Lines and summarize the output by feed and run date."""
    records = read_archive(read_table(spark, data_dir, "raw_files"))
    compacted = compact_array_files(records, scratch_folder(spark, "compacted"))
    return compacted.groupBy("feed", "run_date").agg(
        count("*").alias("records"),
        count_distinct("file_path").alias("source_files"),
        count_if(col("id").isNull()).alias("null_ids"),
        count_if(col("id") == "").alias("empty_ids"),
        sum_or_zero(array_size("tags")).alias("tag_count"),
        sum_or_zero(length("description")).alias("description_chars"),
    )
