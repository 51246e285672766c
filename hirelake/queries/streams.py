"""Queries that replay a table through a streaming job, restarting it after each input batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.functions.parsing import parse_instant
from hirelake.operators.star import LISTING_COLUMNS
from hirelake.queries.inputs import (
    RUN_DATE,
    RUN_TIME,
    TRUSTED_COLUMNS,
    board_responses,
    create_scratch_lake,
    paged_responses,
    raw_postings,
)
from hirelake.schemas import TRUSTED
from hirelake.sources.archive import archived_path
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import read_warehouse
from hirelake.streaming import monitors, reports
from hirelake.streaming.curation import (
    curate_stream,
    stream_array_files_to_trusted,
    trusted_stream,
)
from hirelake.streaming.ingest import feeds_to_trusted, ingest_stream
from hirelake.streaming.job import FolderReplay, TableReplay, run_with_replays
from hirelake.streaming.warehouse import warehouse_stream


def stream_ingest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses into the raw layer, handling late, duplicate and out-of-order arrivals."""
    paged_replay = TableReplay(paged_responses(spark, data_dir))
    board_replay = TableReplay(board_responses(spark, data_dir))
    job = ingest_stream(
        paged_replay.stream,
        board_replay.stream,
        create_scratch_lake(spark).raw,
        _job_folder(spark),
    )
    return run_with_replays(job, paged_replay, board_replay).select(
        *("run_date", "crawl_id", "_country", "page", "item", "route"),
        *("id", "title", "company", "url"),
        parse_instant(col("_ingested_at")).alias("_ingested_at"),
    )


def stream_feeds_to_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream responses through ingestion and curation, and return each landed record's outcome."""
    paged_replay = TableReplay(paged_responses(spark, data_dir))
    board_replay = TableReplay(board_responses(spark, data_dir))
    dirs = create_scratch_lake(spark).raw, _job_folder(spark)
    pipeline = feeds_to_trusted(
        paged_replay.stream, board_replay.stream, *dirs, RUN_TIME
    )
    return run_with_replays(pipeline, paged_replay, board_replay).select(
        *("run_date", "crawl_id", "country", "page", "item"),
        *("id", "title", "ingested_at", "outcome"),
    )


def stream_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trusted table as JSON array files arrive in a landing directory."""
    replay = FolderReplay(read_table(spark, data_dir, "raw_files"))
    dirs = replay.folder, _job_folder(spark)
    pipeline = stream_array_files_to_trusted(
        spark, *dirs, RUN_TIME, known_as=archived_path
    )
    columns = dict.fromkeys(("id", "country", "file_path", *TRUSTED.names))
    return run_with_replays(pipeline, replay).select(*columns)


def incremental_curate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally enrich all valid raw rows, reading only new JSON files on each run."""
    replay = TableReplay(raw_postings(spark, data_dir), as_json=True)
    job = curate_stream(replay.stream, _job_folder(spark), RUN_TIME)
    return run_with_replays(job, replay).select(*TRUSTED_COLUMNS)


def incremental_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each batch of new JSON files into the trusted table and return the table."""
    replay = TableReplay(raw_postings(spark, data_dir), as_json=True)
    job = trusted_stream(replay.stream, _job_folder(spark), RUN_TIME)
    return run_with_replays(job, replay).select(*TRUSTED_COLUMNS)


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse in micro-batches and return its facts joined to their dimensions."""
    replay = _raw_without_long_text(spark, data_dir)
    postings = run_with_replays(
        warehouse_stream(replay.stream, _job_folder(spark)), replay
    )
    return postings.select("seq", "posting_id", *LISTING_COLUMNS)


def stream_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain mean salaries by country and seniority as postings are updated."""
    replay = _raw_without_long_text(spark, data_dir)
    return run_with_replays(
        reports.salary_stats_stream(replay.stream, _job_folder(spark)), replay
    )


def stream_top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 companies per country as postings are updated."""
    replay = _raw_without_long_text(spark, data_dir)
    return run_with_replays(
        reports.top_companies_stream(replay.stream, _job_folder(spark)), replay
    )


def stream_posting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a year of daily posting counts per country as postings are updated."""
    replay = _raw_without_long_text(spark, data_dir)
    job = reports.posting_trends_stream(replay.stream, _job_folder(spark), RUN_DATE)
    return run_with_replays(job, replay)


def stream_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and rejections per source in ten-minute windows of ingestion time."""
    replay = _raw_without_long_text(spark, data_dir)
    return run_with_replays(
        monitors.reject_rates_stream(replay.stream, _job_folder(spark)), replay
    )


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each posting into listing periods, splitting on gaps longer than a week."""
    replay = _raw_without_long_text(spark, data_dir)
    return run_with_replays(
        monitors.listing_spells_stream(replay.stream, _job_folder(spark)), replay
    )


def stream_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain total and current-month match counts for each saved search as facts arrive."""
    warehouse = read_warehouse(spark, data_dir)
    fact_replay = TableReplay(warehouse.facts)
    requests = read_table(spark, data_dir, "listing_requests")
    job = monitors.search_counts_stream(
        fact_replay.stream,
        warehouse,
        requests,
        _job_folder(spark),
        recent_from=RUN_DATE.replace(day=1),
    )
    return run_with_replays(job, fact_replay)


def _raw_without_long_text(spark: SparkSession, data_dir: str) -> TableReplay:
    """Create a raw table replay without the widest columns, to avoid copying unused data."""
    return TableReplay(raw_postings(spark, data_dir).drop("description", "tags", "url"))


def _job_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")
