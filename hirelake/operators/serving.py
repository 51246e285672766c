"""Serving queries over the warehouse: job listing, salaries, top companies and trends."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_first,
    isnan,
    lit,
    lower,
)

from hirelake import config
from hirelake.functions.common import all_of
from hirelake.operators.salary_means import salary_means, salary_totals
from hirelake.operators.searches import serve_requests
from hirelake.operators.star import LISTING_COLUMNS, Warehouse
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import literal_table

# Maximum offset + limit served by a top-k query. Deeper pages are located using row counts.
MAX_TOP_K = 10_000


@dataclass(frozen=True)
class Filters:
    """Optional posting filters. None and '' disable a filter; 0 and False are valid values."""

    country: str | None = None
    seniority: str | None = None
    salary_min: float | None = None
    is_remote: bool | None = None

    def condition(self) -> Column:
        """Combine the active filters with AND. Null values never match an active filter."""
        predicates = []
        if self.country:
            predicates.append(lower("country") == self.country.lower())
        if self.seniority:
            predicates.append(col("seniority") == self.seniority.lower())
        if self.salary_min is not None:
            # NaN compares greater than any number, but Parquet statistics omit it, so predicate
            # pushdown would skip those rows without the explicit check.
            predicates.append(
                (col("salary_min") >= float(self.salary_min)) | isnan("salary_min")
            )
        if self.is_remote is not None:
            predicates.append(col("is_remote") == self.is_remote)
        return all_of(predicates)

    def postings(self, warehouse: Warehouse, *dimensions: str) -> DataFrame:
        """Return matching postings joined to `dimensions`, plus location if a filter needs it."""
        required_dims = ("location", *dimensions) if self.country else dimensions
        return warehouse.postings(*dict.fromkeys(required_dims)).filter(
            self.condition()
        )


def listing_order() -> list[Column]:
    """Return the listing sort order: posted date descending, nulls first, ties broken by id."""
    return [desc_nulls_first("posted_date"), asc("job_id")]


def within_lookback(as_of: date, days: int = config.DEFAULT_LOOKBACK_DAYS) -> Column:
    """Check whether `posted_date` is at most `days` before `as_of`. Later dates also match."""
    _check_range("days", days, config.MAX_LOOKBACK_DAYS)
    return col("posted_date") >= as_of - timedelta(days=days)


def list_jobs(
    warehouse: Warehouse,
    filters: Filters = Filters(),
    limit: int = config.DEFAULT_PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of matching postings, newest first. `row_no` starts at `offset + 1`."""
    _check_range("limit", limit, config.MAX_PAGE_SIZE)
    if offset < 0:
        raise ValueError(f"offset must not be negative, but is {offset}")
    if offset + limit > MAX_TOP_K:
        return _fetch_deep_page(warehouse, filters, limit, offset)
    sorted_df = filters.postings(warehouse, "location", "date").orderBy(
        *listing_order()
    )
    page_df = _with_row_number(
        sorted_df.offset(offset).limit(limit), listing_order(), offset
    )
    listing_df = warehouse.attach(page_df, "company").select("row_no", *LISTING_COLUMNS)
    return listing_df.orderBy("row_no").limit(limit)


def salary_stats(warehouse: Warehouse, country: str | None = None) -> DataFrame:
    """Return mean advertised salaries in local currency, by country and seniority as stored."""
    group_cols = ["country", "seniority"]
    totals_df = salary_totals(
        Filters(country).postings(warehouse, "location"), group_cols
    )
    return salary_means(totals_df, group_cols).orderBy(*map(asc_nulls_last, group_cols))


def top_companies(
    warehouse: Warehouse, country: str | None = None, top_n: int = config.DEFAULT_TOP_N
) -> DataFrame:
    """Return the companies with the most postings, grouped by exact name."""
    _check_range("top_n", top_n, config.MAX_TOP_N)
    counts_df = company_counts(warehouse, Filters(country).postings(warehouse))
    top_df = counts_df.orderBy(*leaderboard_order()).limit(top_n)
    return _with_row_number(top_df, leaderboard_order()).orderBy("row_no")


def posting_trends(
    warehouse: Warehouse,
    as_of: date,
    days: int = config.DEFAULT_LOOKBACK_DAYS,
    country: str | None = None,
) -> DataFrame:
    """Count postings per day in the lookback window, oldest first. Empty days are omitted."""
    recent_df = (
        Filters(country)
        .postings(warehouse, "date")
        .filter(within_lookback(as_of, days))
    )
    return (
        recent_df.groupBy("posted_date")
        .agg(count("*").alias("job_count"))
        .orderBy("posted_date")
    )


def company_counts(
    warehouse: Warehouse, postings_df: DataFrame, *group_cols: str
) -> DataFrame:
    """Compute `job_count` per group and company name, excluding postings with no company name.

    Aggregates by key before joining the names, so a dominant employer cannot skew the join.
    """
    counts_df = warehouse.with_names(
        postings_df.groupBy(*group_cols, "company_id").count()
    )
    return counts_df.groupBy(*group_cols, "company").agg(
        F.sum("count").alias("job_count")
    )


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: posting count descending, then company name."""
    return [desc("job_count"), asc("company")]


def top_companies_per_country(counts_df: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` companies per country. Each task applies the limit before the shuffle."""
    _check_range("top_n", top_n, config.MAX_TOP_N)
    row_number = F.row_number().over(
        Window.partitionBy("country").orderBy(*leaderboard_order())
    )
    top_df = counts_df.withColumn("row_no", row_number).filter(col("row_no") <= top_n)
    return top_df.select("country", col("row_no").cast("long"), "company", "job_count")


def _with_row_number(
    df: DataFrame, order_cols: list[Column], offset: int = 0
) -> DataFrame:
    """Add `row_no` using an unpartitioned window. The input must already be limited in size."""
    row_number = F.row_number().over(Window.orderBy(*order_cols)).cast("long")
    return df.select((row_number + offset).alias("row_no"), "*")


def _fetch_deep_page(
    warehouse: Warehouse, filters: Filters, limit: int, offset: int
) -> DataFrame:
    request_df = literal_table(
        warehouse.facts.sparkSession,
        lit(0).alias("request_id"),
        lit(filters.country).cast("string").alias("country"),
        lit(filters.seniority).cast("string").alias("seniority"),
        lit(filters.salary_min).cast("double").alias("salary_min"),
        lit(filters.is_remote).cast("boolean").alias("is_remote"),
        lit(limit).alias("page_limit"),
        lit(offset).alias("page_offset"),
    )
    # Materialize the request, or Spark's constant folding would eliminate the join key.
    page_df = serve_requests(warehouse, materialize(request_df))
    return page_df.drop("request_id").orderBy("row_no").limit(limit)


def _check_range(name: str, value: int, max_value: int) -> None:
    if not 0 <= value <= max_value:
        raise ValueError(f"{name} must be between 0 and {max_value}, but is {value}")
