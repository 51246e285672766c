"""Incrementally update the raw layer and downstream layers as responses arrive."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, desc, lit, rank

from hirelake.config import (
    BOARD_COUNTRY,
    CURATION_RULES,
    FEED_RULES,
    CurationRules,
    FeedRules,
)
from hirelake.operators.joins import union_all
from hirelake.plans.ingest import feed_records
from hirelake.sources.raw_layer import FEED_DAY, read_feed_days, write_feed_days
from hirelake.sources.scratch import cached
from hirelake.sources.tables import read_partitions, write_partitions
from hirelake.streaming.job import JobChain, StreamJob
from hirelake.streaming.landings import CuratedLayers

_CRAWL_KEY = [*FEED_DAY.names, "crawl_id"]


def ingest_stream(
    paged: DataFrame,
    board: DataFrame,
    raw_folder: str,
    folder: str,
    rules: FeedRules = FEED_RULES,
) -> StreamJob:
    """Ingest two response streams into the raw layer, with the same result as batch ingestion.

    Responses within a crawl depend on each other: a late page unblocks the pages after it, a
    failed retry retracts them, and a late JSON feed replaces the HTML fallback. Both responses
    and their parsed records are therefore archived. Each batch parses only the affected crawls
    and rewrites their feed days from the archived records. A replayed batch archives its rows
    twice, which is safe because they are deduplicated.
    """
    spark = paged.sparkSession
    filtered_pages = paged.filter(col("country").isin(*rules.countries))
    responses = filtered_pages.withColumn("feed", col("country")).unionByName(
        board.withColumn("feed", lit(BOARD_COUNTRY)), allowMissingColumns=True
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        crawls = batch.select(*_CRAWL_KEY).distinct()
        is_board = col("feed") == BOARD_COUNTRY
        with cached(
            _append_to_archive(batch, f"{folder}/responses").join(
                crawls, _CRAWL_KEY, "semi"
            )
        ) as affected:
            records = feed_records(
                affected.filter(~is_board), affected.filter(is_board), rules
            )
            # Add a null-item marker row per crawl, so an empty parse still supersedes earlier ones.
            parsed = union_all([records, crawls]).withColumn("parsed_by", lit(batch_id))
            archived = _append_to_archive(parsed, f"{folder}/records")
        # Safe to broadcast and collect: at most one row per configured feed and calendar day.
        feed_days = batch.select(*FEED_DAY.names).distinct()
        current = _latest_parsed_records(
            archived.join(broadcast(feed_days), FEED_DAY.names, "semi")
        )
        write_feed_days(current, raw_folder, set(map(tuple, feed_days.collect())))

    return StreamJob(
        responses, folder, apply_batch, lambda: read_feed_days(spark, raw_folder)
    )


def feeds_to_trusted(
    paged: DataFrame,
    board: DataFrame,
    raw_folder: str,
    folder: str,
    run_time: datetime,
    feed_rules: FeedRules = FEED_RULES,
    curation_rules: CurationRules = CURATION_RULES,
) -> JobChain:
    """Ingest new responses, then curate the raw records they added, replaced or retracted.

    The job's result contains every raw record with its outcome.
    """
    ingestion = ingest_stream(
        paged, board, raw_folder, f"{folder}/ingestion", feed_rules
    )
    layers = CuratedLayers(
        paged.sparkSession, raw_folder, folder, run_time, curation_rules
    )
    return JobChain([ingestion.catch_up, layers.job.catch_up], layers.outcomes)


def _append_to_archive(df: DataFrame, folder: str) -> DataFrame:
    """Append `df` to an archive partitioned by run date, and read back the affected partitions."""
    partitions = write_partitions(df, folder, ["run_date"], mode="append")
    paths = [f"{folder}/run_date={run_date}" for (run_date,) in partitions]
    return read_partitions(df.sparkSession, folder, df.schema, paths)


def _latest_parsed_records(records: DataFrame) -> DataFrame:
    recency_rank = rank().over(
        Window.partitionBy(*_CRAWL_KEY).orderBy(desc("parsed_by"))
    )
    latest = (
        records.withColumn("parsed_by", recency_rank)
        .filter(col("parsed_by") == 1)
        .drop("parsed_by")
    )
    return latest.filter(col("item").isNotNull()).dropDuplicates(
        [*_CRAWL_KEY, "page", "item"]
    )
