"""Data quality reports for the raw layer: volume, timeliness and validity.

The reports take raw rows with a record number (`seq`) and the `run_date` on which they landed.
Window functions run over daily totals, so partition size is bounded by the number of days.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    grouping,
    inline,
    length,
    lit,
    lower,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from hirelake.config import CURATION_RULES, FEED_RULES, CurationRules
from hirelake.functions.common import first_matching_label, sum_or_zero
from hirelake.functions.parsing import (
    parse_informal_salary,
    parse_instant,
    parse_posted_date,
    parse_salary,
    utc_date,
)
from hirelake.functions.text import compact_key
from hirelake.operators.curation import (
    REASON_COLUMN,
    passes_quality_gate,
    reason_counts,
    normalize_and_validate,
)
from hirelake.schemas import POSTING_KEY

# Raw fields to profile, mapped to the parser applied during normalization, if any.
PROFILED_FIELDS = {
    "id": None,
    "title": None,
    "company": None,
    "location": None,
    "salary_min": parse_salary,
    "salary_max": parse_salary,
    "description": None,
    "url": None,
    "posted_date": parse_posted_date,
    "_ingested_at": parse_instant,
}


def run_summaries(raw: DataFrame, rules: CurationRules = CURATION_RULES) -> DataFrame:
    """Return each daily run's counts and quality gate result (at least one valid row).

    Each run reads the full history, but all runs can be summarized in one pass: a posting counts
    toward the snapshot size from the first day it landed as a valid row.
    """
    is_valid = col(REASON_COLUMN).isNull()
    is_posting_level = grouping("run_date") == 1
    totals = (
        normalize_and_validate(raw, replace(rules, extra_columns=("run_date",)))
        .withColumn("valid_on", when(is_valid, col("run_date")))
        .groupingSets([["run_date"], list(POSTING_KEY)], "run_date", *POSTING_KEY)
        .agg(
            when(is_posting_level, F.min("valid_on"))
            .otherwise(col("run_date"))
            .alias("day"),
            when(~is_posting_level, count("*")).alias("landed"),
            when(~is_posting_level, count("valid_on")).alias("accepted"),
            when(is_posting_level, 1).alias("new"),
        )
    )
    daily = (
        totals.dropna(subset="day")
        .groupBy(col("day").alias("run_date"))
        .agg(*(sum_or_zero(name).alias(name) for name in ("landed", "accepted", "new")))
    )
    raw_count, accepted_count, valid_count = (
        F.sum(name).over(Window.orderBy("run_date"))
        for name in ("landed", "accepted", "new")
    )
    return daily.select(
        "run_date",
        "landed",
        raw_count.alias("raw_count"),
        accepted_count.alias("accepted"),
        (raw_count - accepted_count).alias("quarantined"),
        valid_count.alias("valid"),
        passes_quality_gate(valid_count).alias("passed"),
    )


def rejection_report(
    raw: DataFrame, rules: CurationRules = CURATION_RULES
) -> DataFrame:
    """Count rejections by reason for each run date and source, to identify degrading feeds."""
    return (
        normalize_and_validate(raw, replace(rules, extra_columns=("run_date",)))
        .groupBy("run_date", "source")
        .agg(
            count("*").alias("row_count"),
            *reason_counts(rules),
            (count(REASON_COLUMN) / count("*")).alias("reject_rate"),
        )
    )


def field_profile(raw: DataFrame) -> DataFrame:
    """Count null, blank, distinct and unparseable values per source and field."""

    def build_field_struct(name: str) -> Column:
        value, parse = col(name), PROFILED_FIELDS[name]
        is_blank = trim(value) == ""
        return struct(
            lit(name).alias("field"),
            compact_key(value).alias("value"),
            length(value).cast("long").alias("length"),
            is_blank.alias("blank"),
            (~is_blank & parse(value).isNull() if parse else lit(False)).alias(
                "unparsed"
            ),
        )

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    values = raw.select(
        col("_source").alias("source"),
        inline(array(*map(build_field_struct, PROFILED_FIELDS))),
    )
    return (
        values.groupBy(*values.columns)
        .count()
        .groupBy("source", "field")
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(col("value").isNull()).alias("nulls"),
            count_rows_where(col("blank")).alias("blanks"),
            count("value").alias("distinct_values"),
            F.max("length").alias("max_length"),
            count_rows_where(col("unparsed")).alias("unparsed"),
        )
    )


def unread_salaries(raw: DataFrame) -> DataFrame:
    """List salary strings that normalization cannot parse, per source, with any inferred `amount`."""
    text = col("text")
    counts = (
        raw.select(col("_source").alias("source"), "salary_min", "salary_max")
        .unpivot("source", None, "field", "text")
        .groupBy("source", "text")
        .agg(count("*").alias("occurrences"))
    )
    unparsed = counts.filter((trim(text) != "") & parse_salary(text).isNull())
    return unparsed.withColumn("amount", parse_informal_salary(text))


def latest_sightings(raw: DataFrame) -> DataFrame:
    """Return each posting's most recently ingested raw row, valid or not, and `versions` count."""
    order_cols = [parse_instant(col("_ingested_at")).alias("ingested_at"), "seq"]
    return (
        _with_feed_country(raw)
        .withColumn("latest", struct(*order_cols, "title", "company", "url"))
        .groupBy(*POSTING_KEY)
        .agg(F.max("latest").alias("latest"), count_distinct("seq").alias("versions"))
        .select(*POSTING_KEY, "latest.*", "versions")
    )


def id_collisions(raw: DataFrame) -> DataFrame:
    """Find deduplication keys that merge different jobs, i.e. span multiple URLs or companies."""

    def count_distinct_non_empty(name: str) -> Column:
        return count_distinct(nullif(col(name), lit("")))

    cause = when(col("id") != "", "reused_id").otherwise("missing_id")
    return (
        _with_feed_country(raw)
        .groupBy(*POSTING_KEY)
        .agg(
            cause.alias("cause"),
            count_distinct("seq").alias("records"),
            count_distinct_non_empty("url").alias("urls"),
            count_distinct_non_empty("company").alias("companies"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
        .filter((col("urls") > 1) | (col("companies") > 1))
    )


def arrival_lags(raw: DataFrame) -> DataFrame:
    """Return the distribution of days between fetching and landing a record, per source."""
    lag = datediff("run_date", utc_date(parse_instant(col("_ingested_at"))))
    counts = raw.groupBy(col("_source").alias("source"), lag.alias("lag_days")).agg(
        count_distinct("seq").alias("records")
    )
    source_window = Window.partitionBy("source")
    known_lag_count = F.sum(when(col("lag_days").isNotNull(), col("records")))
    cumulative_count = known_lag_count.over(
        source_window.orderBy(asc_nulls_first("lag_days"))
    )
    return counts.withColumn(
        "share_within", cumulative_count / known_lag_count.over(source_window)
    )


def volume_alerts(
    raw: DataFrame, feeds: Sequence[str] = FEED_RULES.feeds, baseline_days: int = 7
) -> DataFrame:
    """Flag each feed's daily volume if it is zero, under half or over twice its baseline.

    The baseline is the median of the preceding `baseline_days` days. The daily quality gate cannot
    detect these anomalies because it evaluates the full history.
    """
    days = raw.select(
        explode(sequence(F.min("run_date"), F.max("run_date"))).alias("run_date")
    )
    counts = (
        raw.select(lower("_country").alias("feed"), "run_date", "seq")
        .filter(col("feed").isin(*feeds))
        .groupBy("feed", "run_date")
        .agg(count_distinct("seq").alias("landed"))
    )
    daily = (
        days.select(explode(lit(list(feeds))).alias("feed"), "run_date")
        .join(counts, ["feed", "run_date"], "left")
        .fillna(0, "landed")
    )
    baseline_window = (
        Window.partitionBy("feed").orderBy("run_date").rowsBetween(-baseline_days, -1)
    )
    prior_counts = sort_array(collect_list("landed").over(baseline_window))
    median = when(size(prior_counts) == baseline_days, prior_counts[baseline_days // 2])
    landed = col("landed")
    baseline = col("baseline")
    alerts = [
        ("silent", landed == 0),
        ("low", 2 * landed < baseline),
        ("high", landed > 2 * baseline),
    ]
    return daily.withColumn("baseline", median).withColumn(
        "alert", first_matching_label(alerts, "ok")
    )


def _with_feed_country(raw: DataFrame) -> DataFrame:
    return raw.withColumn("country", lower("_country"))
