"""Incrementally maintain serving reports as postings are inserted and updated.

An update must retract the previous version's contribution, which Spark's streaming aggregations
do not support. Each job therefore stores the required columns of every posting's current version,
and updates its totals with a weight of +1 for a new version and -1 for the one it replaces. Each
batch reads and writes only the affected versions and totals.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from hirelake.config import (
    CURATION_RULES,
    DEFAULT_TOP_N,
    MAX_LOOKBACK_DAYS,
    CurationRules,
)
from hirelake.operators.salary_means import MEASURES, salary_means, salary_totals
from hirelake.operators.serving import top_companies_per_country, within_lookback
from hirelake.operators.versions import changed_versions
from hirelake.schemas import POSTING_KEY
from hirelake.session import run_concurrently
from hirelake.sources.batch_tables import UpsertTable, OverwriteTable
from hirelake.sources.scratch import cached
from hirelake.streaming.curation import valid_versions
from hirelake.streaming.job import StreamJob


@dataclass(frozen=True)
class Report:
    """Definition of an incrementally maintained report.

    `add_up` aggregates the `columns` of weighted postings into additive totals, and `present`
    builds the report from them. The optional `relevant` selects which totals to present, given
    the totals table, the updated totals and the previous report.
    """

    columns: tuple[str, ...]
    add_up: Callable[[DataFrame, Column], DataFrame]
    present: Callable[[DataFrame], DataFrame]
    measures: Sequence[str] = ("job_count",)
    relevant: Callable[[UpsertTable, DataFrame, DataFrame], DataFrame] | None = None


class ReportTables:
    """A report's `totals` and `result` tables, with schemas derived from `postings`."""

    def __init__(self, report: Report, postings: DataFrame, folder: str):
        spark = postings.sparkSession
        totals_df = report.add_up(postings, lit(1))
        group_cols = [name for name in totals_df.columns if name not in report.measures]
        self.report = report
        self.totals = UpsertTable(
            spark, f"{folder}/totals", totals_df.schema, group_cols
        )
        self.result = OverwriteTable(
            spark, f"{folder}/result", report.present(totals_df).schema
        )

    def revise(self, previous: DataFrame, current: DataFrame, batch_id: int) -> None:
        """Update the report by retracting `previous` posting versions and adding `current` ones."""
        report, totals = self.report, self.totals
        weighted = current.withColumn("weight", lit(1)).unionByName(
            previous.withColumn("weight", lit(-1))
        )
        sum_exprs = [F.sum(name).alias(name) for name in report.measures]
        with cached(report.add_up(weighted, col("weight"))) as deltas:
            partial_totals = deltas.unionByName(totals.lookup(deltas, batch_id))
            with cached(
                partial_totals.groupBy(*totals.keys).agg(*sum_exprs)
            ) as updated_totals:
                totals.write(updated_totals, batch_id, updated_totals.count())
                if report.relevant:
                    report_totals = report.relevant(
                        totals, updated_totals, self.result.read(batch_id)
                    )
                else:
                    report_totals = totals.read()
                self.result.write(
                    report.present(report_totals.filter(col("job_count") != 0)),
                    batch_id,
                )


def salary_stats() -> Report:
    """Define a report of mean salaries for trusted postings by country and seniority."""
    group_cols = ["country", "seniority"]
    return Report(
        ("seniority", "salary_min", "salary_max"),
        add_up=lambda postings, weight: salary_totals(postings, group_cols, weight),
        present=lambda totals: salary_means(totals, group_cols),
        measures=MEASURES,
    )


def top_companies(top_n: int = DEFAULT_TOP_N) -> Report:
    """Define a report of the `top_n` companies by posting count in each country.

    Counts are kept for all companies, so one that drops out of the top N can re-enter.
    """
    return Report(
        ("company",),
        add_up=partial(_weighted_count_by, "company"),
        present=lambda totals: top_companies_per_country(totals, top_n),
        relevant=partial(_leaderboard_candidates, top_n),
    )


def posting_trends(as_of: date, days: int = MAX_LOOKBACK_DAYS) -> Report:
    """Define a report of daily posting counts per country.

    Counts are kept for all dates, so a later run can use a different lookback window.
    """
    return Report(
        ("posted_date",),
        add_up=partial(_weighted_count_by, "posted_date"),
        present=lambda totals: totals.filter(within_lookback(as_of, days)),
    )


def report_stream(
    raw: DataFrame, folder: str, report: Report, rules: CurationRules = CURATION_RULES
) -> StreamJob:
    """Maintain `report` from an append-only stream of raw rows."""
    spark = raw.sparkSession
    postings = valid_versions(raw, report.columns, rules)
    versions = UpsertTable(spark, f"{folder}/versions", postings.schema, POSTING_KEY)
    tables = ReportTables(report, postings, folder)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        stored = versions.lookup(batch, batch_id)
        with cached(changed_versions(stored, batch, batch.columns, rules)) as changes:
            current = changes.select("current.*")
            previous = changes.filter(col("previous").isNotNull()).select("previous.*")
            write_versions = partial(versions.write, current, batch_id, changes.count())
            run_concurrently(
                spark,
                [write_versions, partial(tables.revise, previous, current, batch_id)],
            )

    return StreamJob(postings, folder, apply_batch, tables.result.read)


def salary_stats_stream(
    raw: DataFrame, folder: str, rules: CurationRules = CURATION_RULES
) -> StreamJob:
    """Maintain the `salary_stats` report from a stream of raw rows."""
    return report_stream(raw, folder, salary_stats(), rules)


def top_companies_stream(
    raw: DataFrame,
    folder: str,
    top_n: int = DEFAULT_TOP_N,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Maintain the `top_companies` report from a stream of raw rows."""
    return report_stream(raw, folder, top_companies(top_n), rules)


def posting_trends_stream(
    raw: DataFrame,
    folder: str,
    as_of: date,
    days: int = MAX_LOOKBACK_DAYS,
    rules: CurationRules = CURATION_RULES,
) -> StreamJob:
    """Maintain the `posting_trends` report from a stream of raw rows."""
    return report_stream(raw, folder, posting_trends(as_of, days), rules)


def _weighted_count_by(column: str, postings: DataFrame, weight: Column) -> DataFrame:
    non_null = postings.filter(col(column).isNotNull())
    return non_null.groupBy("country", column).agg(F.sum(weight).alias("job_count"))


def _leaderboard_candidates(
    top_n: int, totals: UpsertTable, changed: DataFrame, board: DataFrame
) -> DataFrame:
    """Return the totals that could rank in the top N, given the previous leaderboard `board`.

    An unchanged company can enter only if a ranked company's count decreased or the leaderboard
    was not full. All of a country's totals are read only in those cases.
    """
    join_keys = ["country", "company"]
    job_count = col("job_count")
    leaders = board.select(*join_keys, job_count.alias("before")).join(
        changed, join_keys, "left"
    )
    leaders = leaders.withColumn("job_count", coalesce(job_count, "before"))
    non_decreasing = leaders.groupBy("country").agg(
        count_if(job_count >= col("before")).alias("places")
    )
    rescan_countries = [
        row["country"] for row in non_decreasing.filter(col("places") < top_n).collect()
    ]
    candidates = changed.unionByName(leaders.drop("before"))
    if rescan_countries:
        candidates = candidates.unionByName(
            totals.read().filter(col("country").isin(rescan_countries))
        )
    return candidates.distinct()
