"""SCD Type 2 history of postings, preserving the edits that deduplication discards.

A reused id can have too many observations to sort in one task. Observations are therefore bucketed
by hour and merged into runs of identical values. Only an hour's first and last run can extend into
another hour, so only these boundary runs go through the per-posting window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from hirelake.analytics.lifecycle import has_posting_key
from hirelake.config import CURATION_RULES, CurationRules
from hirelake.functions.parsing import MICROS_PER_HOUR, period_number
from hirelake.operators.curation import accepted, normalize_and_validate
from hirelake.operators.versions import latest_per_key
from hirelake.schemas import POSTING_KEY
from hirelake.sources.publishing import new_version
from hirelake.sources.scratch import materialize
from hirelake.sources.tables import table_path

# A change in any of these fields starts a new version.
TRACKED_FIELDS = ("title", "company", "location", "salary_min", "salary_max")

_POSTING_HOUR_KEY = [*POSTING_KEY, "hour"]


def posting_history(
    raw: DataFrame,
    fields: Sequence[str] = TRACKED_FIELDS,
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Return one row per version with `fields`, `valid_from`, `valid_to` and `sightings` count."""
    valid = accepted(normalize_and_validate(raw, rules)).filter(
        has_posting_key() & col("ingested_at").isNotNull()
    )
    observations = latest_per_key(
        valid, [*POSTING_KEY, "ingested_at"], rules.tiebreak
    ).select(
        *POSTING_KEY,
        period_number(col("ingested_at"), MICROS_PER_HOUR).alias("hour"),
        col("ingested_at").alias("valid_from"),
        struct(*fields).alias("content"),
    )
    runs = materialize(_hourly_runs(observations))
    is_boundary = (col("run_no") == 1) | col("valid_to").isNull()
    boundary_runs = _number_boundary_runs(runs.filter(is_boundary))
    merged_runs = boundary_runs.groupBy(*POSTING_KEY, "version_no").agg(
        *_run_merge_aggregates()
    )

    hour_starts = boundary_runs.filter(col("run_no") == 1).select(
        *_POSTING_HOUR_KEY, "version_no"
    )
    inner_runs = runs.filter(~is_boundary).join(hour_starts, _POSTING_HOUR_KEY)
    inner_runs = inner_runs.withColumn(
        "version_no", col("version_no") + col("run_no") - 1
    )
    columns = [
        *POSTING_KEY,
        "version_no",
        "content.*",
        "valid_from",
        "valid_to",
        "sightings",
    ]
    return merged_runs.select(*columns).union(inner_runs.select(*columns))


def write_history(history: DataFrame, output_dir: str) -> DataFrame:
    """Publish the `posting_history` table to `output_dir` and read back the published version."""
    with new_version(
        history.sparkSession, table_path(output_dir, "posting_history")
    ) as path:
        history.write.parquet(path, mode="append")
    return history.sparkSession.read.schema(history.schema).parquet(path)


def _hourly_runs(observations: DataFrame) -> DataFrame:
    """Return runs of identical content, numbered per hour. An hour's last run has no `valid_to`."""
    hour_window = Window.partitionBy(*_POSTING_HOUR_KEY).orderBy("valid_from")
    flagged = observations.withColumns(
        {
            "changed": _content_changed(hour_window),
            "valid_to": lead("valid_from").over(hour_window),
            "sightings": lit(1),
        }
    )
    numbered = flagged.withColumn("run_no", count_if("changed").over(hour_window))
    return numbered.groupBy(*_POSTING_HOUR_KEY, "run_no").agg(*_run_merge_aggregates())


def _number_boundary_runs(runs: DataFrame) -> DataFrame:
    """Add `version_no`. An hour's first run may extend a version; its last counts inner runs."""
    posting_window = Window.partitionBy(*POSTING_KEY).orderBy("valid_from")
    version_increment = when(col("run_no") > 1, col("run_no") - 1)
    with_increments = runs.withColumns(
        {
            "started": version_increment.otherwise(
                _content_changed(posting_window).cast("long")
            ),
            "valid_to": coalesce("valid_to", lead("valid_from").over(posting_window)),
        }
    )
    return with_increments.withColumn(
        "version_no", F.sum("started").over(posting_window)
    )


def _content_changed(window: WindowSpec) -> Column:
    return ~col("content").eqNullSafe(lag("content").over(window))


def _run_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge consecutive intervals with identical content."""
    return [
        min_by("content", "valid_from").alias("content"),
        F.min("valid_from").alias("valid_from"),
        max_by("valid_to", "valid_from").alias("valid_to"),
        F.sum("sightings").alias("sightings"),
    ]
