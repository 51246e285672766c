"""Posting lifecycle reports: listing duration and changes over time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    lit,
    lower,
    posexplode,
    product,
    sequence,
    size,
    unix_micros,
    when,
)

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.functions.parsing import period_number
from hirelake.functions.text import compact_key
from hirelake.operators.versions import changed_versions
from hirelake.schemas import POSTING_KEY

# Fields compared for change detection.
CONTENT_FIELDS = (
    "title",
    "company",
    "location",
    "salary_min",
    "salary_max",
    "description",
    "tags",
    "url",
    "posted_date",
)
# A posting that is not seen for longer than this is considered delisted.
SPELL_GAP = timedelta(days=7)


def has_posting_key() -> Column:
    """Return whether a row has the id and country needed to track a posting over time."""
    return (col("id") != "") & col("country").isNotNull()


def snapshot_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    fields: Sequence[str] = CONTENT_FIELDS,
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Return postings 'added', or 'changed' in any of `fields`, by the valid rows in `new_df`.

    Either input may be a stored snapshot or rows not yet deduplicated, and `new_df` may be an
    incremental batch. Descriptions are compared by digest to avoid shuffling the full text.
    """
    digest = {"description": compact_key(col("description"))}
    required_cols = (*POSTING_KEY, *rules.version_order, *fields)
    old_df, new_df = (
        df.withColumns(digest).select(*required_cols) for df in (old_df, new_df)
    )
    pairs = changed_versions(old_df, new_df, (*rules.tiebreak, *fields), rules)
    old, new = col("previous"), col("current")
    changed_fields = [
        when(old.isNotNull() & ~old[name].eqNullSafe(new[name]), name)
        for name in sorted(fields)
    ]
    changes = pairs.select(
        *(new[name].alias(name) for name in POSTING_KEY),
        when(old.isNull(), "added").otherwise("changed").alias("change_type"),
        array_compact(array(*changed_fields)).alias("changed_fields"),
        *(old[name].alias(f"old_{name}") for name in rules.tiebreak),
        *(new[name].alias(f"new_{name}") for name in rules.tiebreak),
    )
    return changes.filter(
        (col("change_type") == "added") | (size("changed_fields") > 0)
    )


def listing_spans(raw: DataFrame) -> DataFrame:
    """Return the first and last run date of each posting, including invalid rows."""
    keyed = raw.withColumn("country", lower("_country")).filter(has_posting_key())
    return keyed.groupBy(*POSTING_KEY).agg(
        F.min("run_date").alias("first_run"), F.max("run_date").alias("last_run")
    )


def open_postings(raw: DataFrame) -> DataFrame:
    """Count open, first-seen and last-seen postings per country and date.

    The open count is a running total of open and close events, to avoid exploding postings by day.
    """
    is_close = col("end") == 1
    events = (
        listing_spans(raw)
        .select(
            "country", posexplode(array("first_run", "last_run")).alias("end", "day")
        )
        .groupBy("country", "day")
        .agg(count_if(~is_close).alias("opened"), count_if(is_close).alias("closed"))
    )
    country_window = Window.partitionBy("country").orderBy("day")
    intervals = events.withColumns(
        {
            "remaining": F.sum(col("opened") - col("closed")).over(country_window),
            "until": coalesce(date_sub(lead("day").over(country_window), 1), "day"),
        }
    )
    daily = intervals.withColumn("open_date", explode(sequence("day", "until")))
    opened, closed = (
        when(col("open_date") == col("day"), col(name)).otherwise(0)
        for name in ("opened", "closed")
    )
    return daily.select(
        "country",
        "open_date",
        (col("remaining") + closed).alias("open_count"),
        opened.alias("first_seen"),
        closed.alias("last_seen"),
    ).filter(col("open_count") > 0)


def listing_survival(
    raw: DataFrame, as_of: date, gap: timedelta = SPELL_GAP
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of listing duration in days, per country.

    A posting seen within `gap` of `as_of` may still be open, so it is right-censored.
    """
    has_ended = col("last_run") < as_of - gap
    durations = (
        listing_spans(raw)
        .groupBy(
            "country", (datediff("last_run", "first_run") + 1).alias("duration_days")
        )
        .agg(count_if(has_ended).alias("ended"), count_if(~has_ended).alias("censored"))
    )
    desc_window = Window.partitionBy("country").orderBy(desc("duration_days"))
    asc_window = Window.partitionBy("country").orderBy("duration_days")
    at_risk = F.sum(col("ended") + col("censored")).over(desc_window).alias("at_risk")
    survival = product(1 - col("ended") / col("at_risk")).over(asc_window)
    risk_table = durations.select(
        "country", "duration_days", at_risk, "ended", "censored"
    )
    return risk_table.withColumn("survival", survival)


def sightings_to_spells(observations: DataFrame) -> DataFrame:
    """Convert each observation to a zero-length spell (listing interval) for `merge_spells`."""
    bounds = [col("ingested_at").alias(name) for name in ("first_seen", "last_seen")]
    return observations.select(
        *POSTING_KEY, *bounds, lit(1).cast("long").alias("sightings")
    )


def merge_spells(spells: DataFrame, gap: timedelta = SPELL_GAP) -> DataFrame:
    """Sessionize each posting by merging spells (listing intervals) at most `gap` apart.

    Spells that start in the same `gap`-sized time bucket always merge. Pre-aggregating them limits
    the window to one row per bucket, regardless of how often a posting was seen.
    """

    def merge_by(df: DataFrame, group_key: Column) -> DataFrame:
        groups = df.withColumn("label", group_key).groupBy(*POSTING_KEY, "label")
        return groups.agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("sightings").alias("sightings"),
        ).drop("label")

    gap_micros = gap // timedelta(microseconds=1)
    bucketed = merge_by(spells, period_number(col("first_seen"), gap_micros))
    posting_window = Window.partitionBy(*POSTING_KEY).orderBy("first_seen")
    prev_end = F.max("last_seen").over(
        posting_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_spell = unix_micros("first_seen") - unix_micros(prev_end) > gap_micros
    flagged = bucketed.withColumn("returned", is_new_spell)
    return merge_by(flagged, count_if("returned").over(posting_window))
