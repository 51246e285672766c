"""Ingest captured responses into the raw layer.

Each (feed, date) partition with at least one response is fully overwritten, so reruns create no
duplicates, leave no stale pages and do not affect other dates.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.types import StructType

from hirelake.config import BOARD_COUNTRY, FEED_RULES, FeedRules
from hirelake.functions.common import sum_or_zero
from hirelake.operators.board_feed import extract_candidate_records
from hirelake.operators.joins import union_all
from hirelake.operators.paged_feed import paged_records
from hirelake.schemas import LANDED_RECORD, TEXT, schema_from_sql_types, build_schema
from hirelake.sources.raw_layer import read_feed_days, write_feed_days
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import literal_table, empty_table


@dataclass(frozen=True)
class IngestionResult:
    """The records and report produced by an ingestion run.

    `records` holds the records for the ingested feeds and dates, read back from the raw layer.
    `report` has one row per date and feed, including zero counts: records `seen` before the keyword
    filter, records `landed`, `crawls` that landed at least one record, and the board's
    `failed_runs`, where both routes failed.
    """

    records: DataFrame
    report: DataFrame


def ingest_paged_feed(
    responses: DataFrame, raw_folder: str, rules: FeedRules = FEED_RULES
) -> IngestionResult:
    """Ingest the paged feed using the countries and page limit in `rules`."""
    records_df = _union_with_feed_column([paged_records(responses, rules)], rules)
    dates = _overwrite_feed_days(
        records_df, [_paged_days(responses, rules)], raw_folder
    )
    return _read_ingestion_result(
        responses.sparkSession, raw_folder, rules, rules.countries, dates
    )


def ingest_board_feed(
    responses: DataFrame, raw_folder: str, rules: FeedRules = FEED_RULES
) -> IngestionResult:
    """Ingest the board's jobs that match a keyword in `rules`."""
    # Materialize because the report reuses these rows and HTML parsing is expensive.
    candidates_df = materialize(extract_candidate_records(responses, rules))
    dates = _overwrite_feed_days(
        _union_with_feed_column([candidates_df.filter("wanted")], rules),
        [_board_days(responses)],
        raw_folder,
    )
    return _read_ingestion_result(
        responses.sparkSession, raw_folder, rules, [BOARD_COUNTRY], dates, candidates_df
    )


def ingest_feeds(
    paged: DataFrame, board: DataFrame, raw_folder: str, rules: FeedRules = FEED_RULES
) -> IngestionResult:
    """Ingest both feeds in a single write, so the job cannot be interrupted between them."""
    candidates_df = materialize(extract_candidate_records(board, rules))
    records_df = _union_with_feed_column(
        [paged_records(paged, rules), candidates_df.filter("wanted")], rules
    )
    dates = _overwrite_feed_days(
        records_df, [_paged_days(paged, rules), _board_days(board)], raw_folder
    )
    return _read_ingestion_result(
        paged.sparkSession, raw_folder, rules, rules.feeds, dates, candidates_df
    )


def land_feeds(
    paged: DataFrame, board: DataFrame, raw_folder: str, rules: FeedRules = FEED_RULES
) -> None:
    """Ingest both feeds like `ingest_feeds`, without building the report."""
    partition_dfs = [_paged_days(paged, rules), _board_days(board)]
    _overwrite_feed_days(feed_records(paged, board, rules), partition_dfs, raw_folder)


def feed_records(
    paged: DataFrame, board: DataFrame, rules: FeedRules = FEED_RULES
) -> DataFrame:
    """Extract the records to ingest from the responses, with `feed` and `run_date` columns."""
    candidates_df = extract_candidate_records(board, rules)
    return _union_with_feed_column(
        [paged_records(paged, rules), candidates_df.filter("wanted")], rules
    )


def landed_schema(rules: FeedRules = FEED_RULES) -> StructType:
    """Return the raw schema extended with the fields defined in `rules`."""
    mapped_fields = (*rules.paged_fields, *rules.board_fields)
    added_fields = {
        name: TEXT for name in mapped_fields if name not in LANDED_RECORD.names
    }
    return build_schema(
        LANDED_RECORD, schema_from_sql_types(rules.extra_fields), **added_fields
    )


def union_feeds(
    feed_dfs: Sequence[DataFrame], rules: FeedRules = FEED_RULES
) -> DataFrame:
    """Union feed records into the raw schema plus `run_date`, filling missing columns with null."""
    schema = landed_schema(rules)
    combined_df = union_all([*feed_dfs, empty_table(feed_dfs[0].sparkSession, schema)])
    return combined_df.select("run_date", *schema.names)


def _union_with_feed_column(
    feed_dfs: Sequence[DataFrame], rules: FeedRules
) -> DataFrame:
    return union_feeds(feed_dfs, rules).withColumn("feed", col("_country"))


def _overwrite_feed_days(
    records_df: DataFrame, partition_dfs: Sequence[DataFrame], raw_folder: str
) -> list[str]:
    """Overwrite the (feed, date) partitions listed in `partition_dfs` and return their dates."""
    partitions = union_all(partition_dfs).distinct().collect()
    write_feed_days(
        records_df, raw_folder, {(feed, day) for feed, day in partitions if feed}
    )
    return sorted({day.isoformat() for _, day in partitions})


def _paged_days(responses: DataFrame, rules: FeedRules) -> DataFrame:
    """Return each response's feed and date. The feed is null for countries not in `rules`."""
    feed = when(col("country").isin(*rules.countries), col("country"))
    return responses.select(feed.alias("feed"), "run_date")


def _board_days(responses: DataFrame) -> DataFrame:
    return responses.select(lit(BOARD_COUNTRY).alias("feed"), "run_date")


def _read_ingestion_result(
    spark: SparkSession,
    raw_folder: str,
    rules: FeedRules,
    feeds: Sequence[str],
    dates: list[str],
    candidates_df: DataFrame | None = None,
) -> IngestionResult:
    partition_filter = col("feed").isin(*feeds) & col("run_date").isin(dates)
    landed_df = read_feed_days(spark, raw_folder, landed_schema(rules)).filter(
        partition_filter
    )
    return IngestionResult(
        landed_df, _build_report(landed_df, candidates_df, list(feeds), dates)
    )


def _build_report(
    landed_df: DataFrame,
    candidates_df: DataFrame | None,
    feeds: list[str],
    dates: list[str],
) -> DataFrame:
    date_spine_df = (
        literal_table(landed_df.sparkSession, explode(lit(feeds)).alias("feed"))
        .withColumn("run_date", explode(lit(dates).cast("array<date>")))
        .withColumns({"unwanted": lit(0), "failed_runs": lit(0)})
    )
    count_dfs = [
        date_spine_df,
        landed_df.groupBy("run_date", col("_country").alias("feed")).agg(
            count("*").alias("landed"), count_distinct("crawl_id").alias("crawls")
        ),
    ]
    if candidates_df is not None:
        count_dfs.append(
            candidates_df.groupBy("run_date", col("_country").alias("feed")).agg(
                (count("item") - count_if("wanted")).alias("unwanted"),
                count_if(col("route") == "failed").alias("failed_runs"),
            )
        )
    return (
        union_all(count_dfs)
        .groupBy("run_date", "feed")
        .agg(
            (sum_or_zero("landed") + sum_or_zero("unwanted")).alias("seen"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("landed", "crawls", "failed_runs")
            ),
        )
    )
