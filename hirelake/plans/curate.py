"""Daily curation: build the run date's trusted snapshot and quarantine from all raw rows."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.operators.curation import (
    CORRUPT_REASON,
    REASON_COLUMN,
    QUARANTINE_REASONS,
    passes_quality_gate,
    select_rejected,
    normalize_and_validate,
    build_trusted_postings,
)
from hirelake.operators.joins import union_all
from hirelake.schemas import schema_from_sql_types
from hirelake.sources import raw_layer
from hirelake.sources.array_files import ARRAY_FILE_ORDER, read_array_files
from hirelake.sources.scratch import materialize, release
from hirelake.sources.snapshots import read_snapshot, write_quarantine, write_trusted

log = logging.getLogger(__name__)


class NoValidPostings(RuntimeError):
    """Raised when a run has no valid postings, which suggests bad input, not an empty market."""


@dataclass(frozen=True)
class RunSummary:
    """Row counts for one run. `accepted` is counted before deduplication and `valid` after it."""

    run_date: date
    raw_count: int
    accepted: int
    valid: int
    quarantined: int
    reasons: Mapping[str, int]

    def counts(self) -> dict[str, int]:
        """Return all counts by name. Built-in quarantine reasons default to 0."""
        total_fields = ("raw_count", "accepted", "valid", "quarantined")
        default_counts = dict.fromkeys((CORRUPT_REASON, *QUARANTINE_REASONS), 0)
        return {
            **{name: getattr(self, name) for name in total_fields},
            **default_counts,
            **self.reasons,
        }


def curate(
    raw_df: DataFrame,
    trusted_folder: str,
    quarantine_folder: str,
    run_date: date,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> RunSummary:
    """Overwrite the run date's quarantine, then its trusted snapshot.

    Raw rows are read and validated once, into a scratch table partitioned by rejection reason.
    If no rows are valid, the run fails before the second write, so the quarantine shows what went
    wrong and the trusted layer is unchanged. Counts come from the written files because
    accumulators can double-count retried tasks.
    """
    validated_df = materialize(
        normalize_and_validate(raw_df, rules, run_date), split_by=REASON_COLUMN
    )
    try:
        write_quarantine(
            select_rejected(validated_df, run_time), quarantine_folder, run_date
        )
        reason_counts = dict(validated_df.groupBy(REASON_COLUMN).count().collect())
        raw_count = sum(reason_counts.values())
        accepted_count = reason_counts.pop(None, 0)
        if not passes_quality_gate(accepted_count):
            raise NoValidPostings(
                f"None of {raw_count} raw rows is valid on {run_date}: {reason_counts}"
            )
        postings_df = build_trusted_postings(validated_df, rules)
        write_trusted(postings_df, trusted_folder, run_date)
    finally:
        release(validated_df)
    valid_count = read_snapshot(
        raw_df.sparkSession, trusted_folder, run_date, postings_df.schema
    ).count()
    summary = RunSummary(
        run_date,
        raw_count,
        accepted_count,
        valid_count,
        raw_count - accepted_count,
        reason_counts,
    )
    log.info("Curated %s", summary)
    return summary


def curate_raw_layer(
    spark: SparkSession,
    raw_folder: str,
    trusted_folder: str,
    quarantine_folder: str,
    run_date: date,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> RunSummary:
    """Run `curate` on all records in the raw layer."""
    rules = replace(rules, tiebreak=raw_layer.LANDED_ORDER)
    raw_df = raw_layer.read_landed(
        spark, raw_folder, schema_from_sql_types(rules.extra_fields)
    )
    return curate(raw_df, trusted_folder, quarantine_folder, run_date, run_time, rules)


def curate_array_files(
    spark: SparkSession,
    raw_folder: str,
    trusted_folder: str,
    quarantine_folder: str,
    run_date: date,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> RunSummary:
    """Run `curate` on a folder of JSON array files, quarantining corrupt files with their text."""
    rules = replace(rules, tiebreak=ARRAY_FILE_ORDER)
    raw_df = read_array_files(
        spark, raw_folder, schema_from_sql_types(rules.extra_fields)
    )
    return curate(raw_df, trusted_folder, quarantine_folder, run_date, run_time, rules)


def curate_combined(
    landed_df: DataFrame,
    array_files_df: DataFrame,
    trusted_folder: str,
    quarantine_folder: str,
    run_date: date,
    run_time: datetime,
    rules: CurationRules = CURATION_RULES,
) -> RunSummary:
    """Run `curate` on the union of `read_landed` and `read_array_files`. Landed rows win ties."""
    rules = replace(rules, tiebreak=("run_date", "crawl_id", "page", *ARRAY_FILE_ORDER))
    raw_df = union_all([landed_df, array_files_df])
    return curate(raw_df, trusted_folder, quarantine_folder, run_date, run_time, rules)
