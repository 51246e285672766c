"""Queries that load, maintain and serve the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import warehouse_quality
from hirelake.operators import serving
from hirelake.operators.star import DIMENSIONS, LISTING_COLUMNS
from hirelake.plans import daily
from hirelake.plans import warehouse as jobs
from hirelake.plans.database_sync import sync_database
from hirelake.queries.inputs import (
    RUN_DATE,
    RUN_TIME,
    board_responses,
    create_scratch_lake,
    paged_responses,
    trusted,
)
from hirelake.sources.database import configured_database
from hirelake.sources.scratch import materialize, scratch_folder
from hirelake.sources.tables import read_table
from hirelake.sources.warehouse import check_schemas, read_warehouse


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline from captured responses to warehouse and return its market report."""
    responses = paged_responses(spark, data_dir), board_responses(spark, data_dir)
    return daily.daily_run(*responses, create_scratch_lake(spark), RUN_DATE, RUN_TIME)


def load_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trusted postings into a new warehouse and return facts joined to their dimensions."""
    postings = materialize(trusted(spark, data_dir).select("seq", *jobs.LOADED_COLUMNS))
    warehouse = jobs.load_warehouse(
        postings, create_scratch_lake(spark).warehouse, id_column="seq"
    )
    foreign_keys = [f"{name}_id" for name in DIMENSIONS]
    return warehouse.postings(*DIMENSIONS).select(*LISTING_COLUMNS, *foreign_keys)


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new members from the trusted postings into a copy of the warehouse dimensions."""
    return jobs.merge_dimensions(
        trusted(spark, data_dir), data_dir, create_scratch_lake(spark).warehouse
    )


def relabel_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify seniority by title in a copy of the fact table and return the changed rows."""
    return jobs.relabel_seniority(spark, data_dir, create_scratch_lake(spark).warehouse)


def warehouse_database_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the warehouse into the serving database and reconcile each table."""
    with configured_database(spark) as database:
        return sync_database(read_warehouse(spark, data_dir), database)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per fact, and register the result and its tables as SQL views."""
    warehouse = read_warehouse(spark, data_dir)
    warehouse.register_views()
    return warehouse.listing()


def list_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a page of senior on-site US postings that pay at least 100,000, newest first."""
    filters = serving.Filters("US", "Senior", salary_min=100_000, is_remote=False)
    return serving.list_jobs(
        read_warehouse(spark, data_dir), filters, limit=100, offset=5
    )


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean advertised salaries by country and seniority."""
    return serving.salary_stats(read_warehouse(spark, data_dir))


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 companies by US posting count."""
    return serving.top_companies(
        read_warehouse(spark, data_dir), country="us", top_n=20
    )


def posting_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per day in Great Britain over the last 30 days."""
    return serving.posting_trends(
        read_warehouse(spark, data_dir), RUN_DATE, days=30, country="GB"
    )


def answer_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved listing request's result page; report rejected requests separately."""
    requests = read_table(spark, data_dir, "listing_requests")
    output_dir = scratch_folder(spark, "requests")
    return jobs.serve_saved_requests(
        read_warehouse(spark, data_dir), requests, output_dir
    )


def export_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full listing as paginated JSON and return the export."""
    return jobs.export_listing(
        read_warehouse(spark, data_dir), scratch_folder(spark, "export")
    )


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the warehouse schemas and count key violations and unused or duplicate rows."""
    check_schemas(spark, data_dir)
    return warehouse_quality.key_integrity(read_warehouse(spark, data_dir))


def salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find salaries that are zero, have swapped bounds, or are 3x off their peer group median."""
    return warehouse_quality.salary_outliers(read_warehouse(spark, data_dir))


def salary_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest annual salaries for outliers that are hourly, monthly, off by 10x or swapped."""
    return warehouse_quality.salary_corrections(salary_outliers(spark, data_dir))


def reloaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate facts loaded under a different id, each paired with its original."""
    return warehouse_quality.reloaded_facts(read_warehouse(spark, data_dir).facts)
