"""Tests that compare sketch estimates with exact counts."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from hirelake.analytics import sketches
from hirelake.queries import market
from tests.support import TODAY, rows, sql_rows, read_table_rows


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_frequent_titles(results: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    estimates = {row["title"]: row["job_count"] for row in results}
    assert {row["total"] for row in results} == {total}
    assert {
        title for title, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for title, estimate in estimates.items():
        assert exact_counts[title] >= 0.004 * total
        assert abs(estimate - exact_counts[title]) <= 0.001 * total


def test_approx_distinct_postings(spark, data_dir):
    ids_by_group = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_postings"):
        if row["id"] and row["_country"] is not None:
            for week_start in (
                row["run_date"] - timedelta(row["run_date"].weekday()),
                None,
            ):
                ids_by_group[row["_country"].lower(), week_start].append(row["id"])
    results = rows(market.approx_distinct_postings(spark, data_dir))
    assert {
        (r["country"], r["week_start"]): (r["row_count"], r["postings"])
        for r in results
    } == {
        key: (len(ids), approx_count(len(set(ids))))
        for key, ids in ids_by_group.items()
    }


def test_daily_sketches_of_large_inputs_are_compact_and_mergeable(spark, tmp_path):
    for day, first_id in (
        (TODAY - timedelta(1), 0),
        (TODAY, 100_000),
        (TODAY, 100_000),
    ):
        raw_df = spark.range(first_id, first_id + 300_000).select(
            col("id").cast("string"),
            lit("us").alias("_country"),
            lit(day).alias("run_date"),
        )
        sketches.write_daily_sketches(raw_df, str(tmp_path))
    for row in rows(sketches.distinct_postings(spark, str(tmp_path))):
        assert (row["row_count"], row["postings"]) == (600_000, approx_count(400_000))
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 50_000


def test_approx_hiring_companies(spark, data_dir):
    required_cols = ("company", "country", "posted_date")
    postings = [
        p
        for p in sql_rows(data_dir, "market_postings")
        if None not in map(p.get, required_cols)
    ]
    results = rows(market.approx_hiring_companies(spark, data_dir))
    assert len(results) == len({(p["country"], p["posted_date"]) for p in postings})
    for row in results:
        companies = [
            p["company"]
            for p in postings
            if p["country"] == row["country"]
            and 0 <= (row["posted_date"] - p["posted_date"]).days <= 30
        ]
        assert (row["job_count"], row["companies"]) == (
            len(companies),
            approx_count(len(set(companies))),
        )


def test_salary_quantile_rank_error_is_within_one_percent(spark, data_dir):
    salaries = defaultdict(list)
    for posting in sql_rows(data_dir, "market_postings"):
        if posting["salary_min"] is not None and abs(posting["salary_min"]) < float(
            "inf"
        ):
            salaries[posting["country"], posting["seniority"]].append(
                posting["salary_min"]
            )
    results = rows(market.approx_salary_quantiles(spark, data_dir))
    assert len(results) == len(salaries)
    for row in results:
        values = salaries[row["country"], row["seniority"]]
        assert row["job_count"] == len(values)
        for quantile, estimate in (
            (0.1, row["p10"]),
            (0.5, row["p50"]),
            (0.9, row["p90"]),
        ):
            assert estimate in values
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_approx_frequent_titles(spark, data_dir):
    titles = [
        (fact["title"] or "").lower()
        for fact in read_table_rows(data_dir, "fact_job_postings")
    ]
    normalized_titles = [" ".join(filter(None, title.split(" "))) for title in titles]
    results = rows(market.approx_frequent_titles(spark, data_dir))
    assert_frequent_titles(results, Counter(filter(None, normalized_titles)))


def test_frequent_titles_when_cardinality_far_exceeds_sketch_size(spark):
    bucket = col("id") % 1000
    title = (
        when(bucket < 5, "just enough")
        .when(bucket < 8, "too few")
        .when(bucket < 341, "a third")
    )
    facts_df = spark.range(400_000, numPartitions=5).select(
        title.otherwise(col("id").cast("string")).alias("title")
    )
    exact_counts = Counter(row["title"] for row in rows(facts_df))
    assert_frequent_titles(rows(sketches.frequent_titles(facts_df)), exact_counts)
