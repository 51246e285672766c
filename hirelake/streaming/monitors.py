"""Streaming monitors for reject rates per source, listing spells and saved searches."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from hirelake.analytics.lifecycle import (
    SPELL_GAP,
    has_posting_key,
    merge_spells,
    sightings_to_spells,
)
from hirelake.config import CURATION_RULES, CurationRules
from hirelake.functions.common import sum_or_zero
from hirelake.operators.curation import REASON_COLUMN, normalize, normalize_and_validate
from hirelake.operators.joins import null_safe_join, union_all
from hirelake.operators.searches import (
    CELL_KEY,
    cell_columns,
    match_cells,
    normalize_search_filters,
)
from hirelake.operators.star import Warehouse
from hirelake.schemas import DATE, LONG, POSTING_KEY, build_schema
from hirelake.sources.batch_tables import UpsertTable, OverwriteTable, write_batch
from hirelake.sources.scratch import cached
from hirelake.streaming.job import StreamJob

REJECT_WINDOW = "10 minutes"
SEARCH_COUNTS = build_schema(
    request_id=LONG,
    matches=LONG,
    recent_matches=LONG,
    newest_job_id=LONG,
    newest_date=DATE,
)


def reject_counts(validated: DataFrame, window: str, *group_cols: str) -> DataFrame:
    """Count total and rejected rows by `window_start`, `source` and `group_cols`."""
    return (
        validated.groupBy(
            F.window("ingested_at", window).alias("window_start"), "source", *group_cols
        )
        .agg(count("*").alias("row_count"), count(REASON_COLUMN).alias("rejected"))
        .withColumn("window_start", col("window_start.start"))
    )


def with_reject_rate(counts: DataFrame) -> DataFrame:
    """Add `reject_rate`, the fraction of rows that were rejected."""
    return counts.withColumn("reject_rate", try_divide("rejected", "row_count"))


def reject_rates_stream(
    raw: DataFrame,
    folder: str,
    window: str = REJECT_WINDOW,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Track row and reject counts per source and ingestion time window to detect bad feeds early.

    Spark's state store holds the counts, and each batch upserts the windows that changed.
    """
    rates = with_reject_rate(reject_counts(normalize_and_validate(raw, rules), window))
    keys = ("window_start", "source")
    result = UpsertTable(raw.sparkSession, f"{folder}/result", rates.schema, keys)
    # The state has one row per window and source, so a few partitions suffice on any cluster.
    shuffle_settings = {"spark.sql.shuffle.partitions": "8"}
    return StreamJob(
        rates, folder, result.write, result.read, "update", shuffle_settings
    )


def select_posting_observations(postings: DataFrame) -> DataFrame:
    """Return the normalized rows that have both a posting key and an ingestion time."""
    return postings.filter(has_posting_key() & col("ingested_at").isNotNull())


def listing_spells_stream(
    raw: DataFrame,
    folder: str,
    gap: timedelta = SPELL_GAP,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Maintain each posting's spells (continuous listing periods), based on ingestion time.

    Each batch merges new observations into their postings' stored spells, so a late observation
    can bridge two spells. Records are deduplicated across batches using the `seen` table.
    """
    spark = raw.sparkSession
    observations = select_posting_observations(normalize(raw, rules)).select(
        *POSTING_KEY, *rules.version_order
    )
    record_key = ["country", *rules.tiebreak]
    seen = UpsertTable(
        spark, f"{folder}/seen", observations.select(*record_key).schema, record_key
    )
    spells = UpsertTable(
        spark, f"{folder}/result", sightings_to_spells(observations).schema, POSTING_KEY
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        duplicates = seen.lookup(batch, batch_id)
        with cached(
            null_safe_join(batch.distinct(), duplicates, record_key, "anti")
        ) as new_records:
            stored = spells.lookup(batch, batch_id)
            merged = merge_spells(
                sightings_to_spells(new_records).unionByName(stored), gap
            )
            write_batch({seen: new_records, spells: merged}, batch_id, batch.count())

    return StreamJob(observations, folder, apply_batch, spells.read)


def search_counts_stream(
    facts: DataFrame,
    warehouse: Warehouse,
    requests: DataFrame,
    folder: str,
    recent_from: date,
) -> StreamJob:
    """Track each saved search's match count and latest match over a stream of new facts.

    `warehouse` supplies the dimensions. Batches are pre-aggregated by cell before the search join.
    """
    searches = normalize_search_filters(requests)
    postings = replace(warehouse, facts=facts).postings("location", "date")
    counts = postings.select(
        *cell_columns(searches),
        lit(1).alias("matches"),
        (col("posted_date") >= recent_from).cast("int").alias("recent_matches"),
        col("job_id").alias("newest_job_id"),
        col("posted_date").alias("newest_date"),
    )
    result = OverwriteTable(facts.sparkSession, f"{folder}/result", SEARCH_COUNTS)

    def aggregate_by_request(*dfs: DataFrame) -> DataFrame:
        return _aggregate_match_counts(
            union_all([*dfs, requests.select("request_id")]), "request_id"
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        matched = match_cells(_aggregate_match_counts(batch, *CELL_KEY), searches)
        result.write(aggregate_by_request(matched, result.read(batch_id)), batch_id)

    def read_result() -> DataFrame:
        return (
            result.read()
            if result.live_batches()
            else aggregate_by_request(result.read())
        )

    return StreamJob(counts, folder, apply_batch, read_result)


def _aggregate_match_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    latest_date_lowest_id = struct("newest_date", bitwise_not("newest_job_id"))
    sort_key = when(col("newest_date").isNotNull(), latest_date_lowest_id)
    return counts.groupBy(*group_cols).agg(
        sum_or_zero("matches").alias("matches"),
        sum_or_zero("recent_matches").alias("recent_matches"),
        max_by("newest_job_id", sort_key).alias("newest_job_id"),
        F.max("newest_date").alias("newest_date"),
    )
