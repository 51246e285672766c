"""The raw layer: postings as received from the feeds, stored as JSON.

Ingestion writes splittable UTF-8 JSON Lines under `feed=<feed>/run_date=<date>`. Each completed
write then records the partitions it replaced in a landing log, which streaming jobs can consume.
"""

import json
import uuid
from collections.abc import Iterable, Set
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.schemas import (
    CORRUPT_COLUMN,
    DATE,
    LANDED_RECORD,
    EMPTY_SCHEMA,
    RAW_RECORD,
    TEXT,
    build_schema,
)
from hirelake.sources import files
from hirelake.sources.tables import empty_table, read_partitions, write_partitions

FEED_DAY = build_schema(feed=TEXT, run_date=DATE)
# Columns that uniquely identify a record within a feed.
LANDED_ORDER = ("run_date", "crawl_id", "page", "item")
# The default `maxFileAge` would silently skip files over a week older than the newest one.
STREAM_OPTIONS = {"pathGlobFilter": "*.json", "maxFileAge": "36500d"}

_LANDING_LOG = "_landings"


def write_feed_days(
    df: DataFrame, folder: str, target_partitions: Set[tuple[str, date]] = frozenset()
) -> None:
    """Overwrite each (feed, run_date) partition in `df`, leaving other partitions unchanged.

    `target_partitions` holds the (feed, run_date) pairs that this load covers. Any that already
    exist but have no rows in `df` are truncated, so that no stale data remains.
    """
    spark = df.sparkSession
    existing_partitions = _existing_days(spark, folder, target_partitions)
    written_partitions = write_partitions(df, folder, FEED_DAY.names, "json")
    for partition in existing_partitions - written_partitions:
        empty_table(spark, RAW_RECORD).write.json(
            _day_path(folder, *partition), mode="overwrite"
        )
    if replaced := written_partitions | existing_partitions:
        lines = (
            json.dumps(dict(zip(FEED_DAY.names, partition))) for partition in replaced
        )
        files.write_text(
            spark, f"{folder}/{_LANDING_LOG}/{uuid.uuid4().hex}.json", "\n".join(lines)
        )


def read_feed_days(
    spark: SparkSession,
    folder: str,
    schema: StructType = LANDED_RECORD,
    partitions: Iterable[tuple[str, date]] | None = None,
) -> DataFrame:
    """Read all partitions, or only the given existing ones, including `feed` and `run_date`."""
    if partitions is None:
        paths = [folder] if files.exists(spark, folder) else []
    else:
        paths = [_day_path(folder, *partition) for partition in partitions]
    return read_partitions(spark, folder, build_schema(schema, FEED_DAY), paths, "json")


def read_landed(
    spark: SparkSession,
    folder: str,
    extra_fields: StructType = EMPTY_SCHEMA,
    partitions: Iterable[tuple[str, date]] | None = None,
) -> DataFrame:
    """Read the records and their `extra_fields` for curation.

    A malformed line yields a row with its text in the corrupt record column.
    """
    return read_feed_days(
        spark,
        folder,
        _with_corrupt_record_column(LANDED_RECORD, extra_fields),
        partitions,
    )


def stream_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the `feed` and `run_date` of each created, overwritten or truncated partition."""
    return spark.readStream.options(**STREAM_OPTIONS).json(
        f"{folder}/{_LANDING_LOG}/*.json", FEED_DAY
    )


def stream_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream JSON Lines from the `.json` files arriving at `path`, including malformed lines."""
    return spark.readStream.options(**STREAM_OPTIONS).json(
        path, schema=_with_corrupt_record_column(schema)
    )


def _with_corrupt_record_column(*schemas: StructType) -> StructType:
    return build_schema(*schemas, **{CORRUPT_COLUMN: TEXT})


def _day_path(folder: str, feed: str, run_date: date | str) -> str:
    return f"{folder}/feed={feed}/run_date={run_date}"


def _existing_days(
    spark: SparkSession, folder: str, partitions: Set[tuple[str, date]]
) -> set[tuple[str, str]]:
    """Return the subset of `partitions` that already exist, with dates as ISO strings."""
    existing_partitions = {
        (feed, run_date)
        for feed in {feed for feed, _ in partitions}
        for run_date in files.partition_values(
            spark, f"{folder}/feed={feed}", "run_date"
        )
    }
    return existing_partitions & {
        (feed, run_date.isoformat()) for feed, run_date in partitions
    }
