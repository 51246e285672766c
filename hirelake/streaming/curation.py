"""Incrementally curate a stream of raw rows without rescanning the raw history.

These jobs assume append-only input. See `landings` for a raw layer whose days can be re-ingested.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.operators.curation import (
    accepted,
    enrich,
    select_rejected,
    normalize_and_validate,
)
from hirelake.operators.versions import changed_versions
from hirelake.schemas import POSTING_KEY, schema_from_sql_types
from hirelake.sources import array_files
from hirelake.sources.batch_tables import BatchTable, UpsertTable, write_batch
from hirelake.streaming.job import JobChain, StreamJob


def curate_stream(
    raw: DataFrame,
    folder: str,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Append each raw row exactly once: to `accepted` (enriched) if valid, else to `quarantine`."""
    spark = raw.sparkSession
    validated = normalize_and_validate(raw, rules)
    schema = enrich(accepted(validated), rules).schema
    accepted_table = BatchTable(spark, f"{folder}/accepted", schema)
    quarantine = quarantine_table(validated, folder, run_time)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        writes = {
            accepted_table: enrich(accepted(batch), rules),
            quarantine: select_rejected(batch, run_time),
        }
        write_batch(writes, batch_id)

    return StreamJob(validated, folder, apply_batch, accepted_table.read)


def trusted_stream(
    raw: DataFrame,
    folder: str,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Upsert each posting's latest valid version into `trusted`, and quarantine invalid rows.

    Each batch looks up ingestion times only for its own postings, and writes only changed versions.
    """
    spark = raw.sparkSession
    validated = normalize_and_validate(raw, rules)
    schema = enrich(accepted(validated), rules).schema
    trusted = UpsertTable(spark, f"{folder}/trusted", schema, POSTING_KEY)
    quarantine = quarantine_table(validated, folder, run_time)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = accepted(batch)
        stored = trusted.lookup(incoming, batch_id)
        upserts = changed_versions(stored, incoming, rules.tiebreak, rules).select(
            "current.*"
        )
        writes = {
            trusted: enrich(upserts, rules),
            quarantine: select_rejected(batch, run_time),
        }
        write_batch(writes, batch_id, batch.count())

    return StreamJob(validated, folder, apply_batch, trusted.read)


def stream_array_files_to_trusted(
    spark: SparkSession,
    raw_folder: str,
    folder: str,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
    known_as: Callable[[Column], Column] = lambda path: path,
) -> JobChain:
    """Build a job that runs `trusted_stream` on the JSON array files arriving under `raw_folder`.

    Corrupt files are quarantined with their contents. `known_as` maps a file's relative path to
    the `file_path` value that is stored and used as a tiebreaker.
    """
    source_args = spark, raw_folder, f"{folder}/hidden_files"
    raw = array_files.stream_array_files(
        *source_args, schema_from_sql_types(rules.extra_fields)
    )
    with_paths = raw.withColumn("file_path", known_as(col("file_path")))
    rules = replace(rules, tiebreak=array_files.ARRAY_FILE_ORDER)
    job = trusted_stream(with_paths, folder, run_time, rules)
    return JobChain(
        [partial(array_files.register_hidden_files, *source_args), job.catch_up],
        job.result,
    )


def quarantine_table(
    validated: DataFrame, folder: str, run_time: datetime
) -> BatchTable:
    """Return the quarantine table for the job in `folder`."""
    schema = select_rejected(validated, run_time).schema
    return BatchTable(validated.sparkSession, f"{folder}/quarantine", schema)


def valid_versions(
    raw: DataFrame, columns: tuple[str, ...], rules: CurationRules
) -> DataFrame:
    """Return the valid rows, projected to the posting key, version order columns and `columns`."""
    required_cols = dict.fromkeys((*POSTING_KEY, *rules.version_order, *columns))
    return enrich(accepted(normalize_and_validate(raw, rules)), rules).select(
        *required_cols
    )
