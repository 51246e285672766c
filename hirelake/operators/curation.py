"""Normalize, validate, deduplicate and enrich raw rows into trusted postings.

All transformations except `build_trusted_postings` are row-level, so they also work on streams.
"""

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    least,
    length,
    lit,
    lower,
    struct,
    to_json,
    trim,
    xxhash64,
)

from hirelake.config import CONTENT_HASH, CURATION_RULES, CurationRules
from hirelake.functions.common import first_matching_label
from hirelake.functions.parsing import parse_instant, parse_posted_date, parse_salary
from hirelake.functions.postings import (
    title_or_position,
    to_usd,
    is_remote,
    seniority_of,
)
from hirelake.operators.versions import latest_versions
from hirelake.schemas import CORRUPT_COLUMN, NORMALIZED, RAW_RECORD

REASON_COLUMN = "quarantine_reason"
# Built-in rejection reasons for parseable rows, in the order they are checked.
QUARANTINE_REASONS = ("missing_title", "invalid_country", "negative_salary")
CORRUPT_REASON = "corrupt_record"


def normalize(
    raw: DataFrame, rules: CurationRules = CURATION_RULES, run_date: date | None = None
) -> DataFrame:
    """Convert raw rows to the normalized schema. Unparseable values become null.

    Missing columns are filled with null, except `posted_date`, which defaults to `run_date`.
    `country` comes from the feed request, since the value in the payload is unreliable.
    """
    raw_columns = set(raw.columns)
    if CONTENT_HASH in rules.tiebreak:
        raw = raw.withColumn(
            CONTENT_HASH, xxhash64(to_json(struct(*sorted(raw_columns))))
        )

    def get_field(name: str) -> Column:
        return (col(name) if name in raw_columns else lit(None)).cast(
            RAW_RECORD[name].dataType
        )

    has_date = "posted_date" in raw_columns
    derived = {
        "title": title_or_position(get_field("title"), get_field("position")),
        "country": lower(get_field("_country")),
        "salary_min": parse_salary(get_field("salary_min")),
        "salary_max": parse_salary(get_field("salary_max")),
        "posted_date": (
            parse_posted_date(get_field("posted_date"))
            if has_date
            else lit(run_date).cast("date")
        ),
        "ingested_at": parse_instant(get_field("_ingested_at")),
        "source": get_field("_source"),
    }
    passthrough = {
        name: get_field(name) for name in NORMALIZED.names if name not in derived
    }
    return raw.select(
        *rules.carried_columns,
        *((derived | passthrough)[name].alias(name) for name in NORMALIZED.names),
        *(raw_columns & {CORRUPT_COLUMN}),
    )


def validate(normalized: DataFrame, rules: CurationRules = CURATION_RULES) -> DataFrame:
    """Label each row with the first check that it fails, or with null if it is valid.

    A check that evaluates to null counts as failed, so every row is either valid or has a reason.
    """
    lowest_salary = least("salary_min", "salary_max", lit(0.0))
    checks = [
        ("missing_title", length(trim("title")) >= rules.min_title_length),
        ("invalid_country", col("country").isin(*rules.countries)),
        ("negative_salary", lowest_salary >= 0),
        *((reason, expr(condition)) for reason, condition in rules.extra_checks),
    ]
    if CORRUPT_COLUMN in normalized.columns:
        checks.insert(0, (CORRUPT_REASON, col(CORRUPT_COLUMN).isNull()))
    failures = [(reason, ~passed.eqNullSafe(True)) for reason, passed in checks]
    return normalized.withColumn(REASON_COLUMN, first_matching_label(failures))


def normalize_and_validate(
    raw: DataFrame, rules: CurationRules = CURATION_RULES, run_date: date | None = None
) -> DataFrame:
    """Normalize and validate raw rows, ready to be split by `accepted` and `select_rejected`."""
    return validate(normalize(raw, rules, run_date), rules)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col(REASON_COLUMN).isNull()).drop(
        REASON_COLUMN, CORRUPT_COLUMN
    )


def select_rejected(validated: DataFrame, run_time: datetime) -> DataFrame:
    """Return invalid rows with their reason and the run timestamp (treated as UTC if naive)."""
    run_ts = run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
    return validated.filter(col(REASON_COLUMN).isNotNull()).withColumn(
        "quarantined_at", lit(run_ts)
    )


def passes_quality_gate(accepted_count: Column | int) -> Column | bool:
    """Return whether a run has enough valid rows to publish."""
    return accepted_count >= 1


def reason_counts(rules: CurationRules = CURATION_RULES) -> list[Column]:
    """Build aggregate expressions that count rejected rows per reason, aliased by reason."""
    reasons = [*QUARANTINE_REASONS, *(reason for reason, _ in rules.extra_checks)]
    return [count_if(col(REASON_COLUMN) == reason).alias(reason) for reason in reasons]


def enrich(postings: DataFrame, rules: CurationRules = CURATION_RULES) -> DataFrame:
    """Add the seniority, the remote flag and the salaries in US dollars."""
    country = col("country")
    return postings.withColumns(
        {
            "seniority": seniority_of(col("title"), rules),
            "is_remote": is_remote(country, col("location"), rules),
            "salary_min_usd": to_usd(col("salary_min"), country, rules),
            "salary_max_usd": to_usd(col("salary_max"), country, rules),
        }
    )


def build_trusted_postings(
    validated: DataFrame, rules: CurationRules = CURATION_RULES
) -> DataFrame:
    """Select and enrich the latest valid version of each posting.

    Invalid rows are dropped first, so a newer invalid version never replaces an older valid one.
    Enrichment runs last to process as few rows as possible.
    """
    return enrich(latest_versions(accepted(validated), rules), rules)
