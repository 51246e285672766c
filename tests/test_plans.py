"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from hirelake.operators.joins import skew_join
from hirelake.operators.serving import top_companies
from hirelake.operators.star import Warehouse
from hirelake.queries.catalog import QUERIES
from hirelake.queries.inputs import trusted
from hirelake.sources.warehouse import read_warehouse

# The JVM does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_LIMIT = 8000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    df.collect()
    return get_executed_plan(df)


def make_skewed_df(spark):
    join_key = when(col("id") % 3 == 0, col("id")).otherwise(0).alias("company_id")
    return spark.range(30_000, numPartitions=8).select(
        xxhash64("id").alias("id"), join_key
    )


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_split_when_joined_to_own_aggregate(spark):
    facts_df = make_skewed_df(spark)
    joined_df = skew_join(
        facts_df, facts_df.groupBy("company_id").count(), ["company_id"]
    )
    aggregated_df = joined_df.groupBy("company_id").agg(F.max("id"), F.max("count"))
    assert "skew=true" in get_final_plan(aggregated_df)


@pytest.mark.usefixtures("as_if_large")
def test_skewed_partition_is_split_when_dimension_is_too_large_to_broadcast(spark):
    companies_df = spark.range(30_000).withColumn("name", lit("x")).repartition(3)
    empty_df = spark.range(0)
    warehouse = Warehouse(make_skewed_df(spark), companies_df, empty_df, empty_df)
    plan = get_final_plan(warehouse.postings("company"))
    assert "skew=true" in plan and "Broadcast" not in plan


def test_deduplication_applies_partial_limit_before_single_shuffle(spark, odd_dir):
    plan = get_executed_plan(trusted(spark, odd_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.S)


def test_unused_columns_of_trusted_postings_are_pruned(spark, odd_dir):
    assert "description" not in get_executed_plan(
        trusted(spark, odd_dir).select("seniority", "company")
    )


def test_response_bodies_are_shuffled_and_parsed_once(spark, odd_dir):
    plan = get_executed_plan(QUERIES["map_feed_record"](spark, odd_dir))
    assert plan.count("Exchange") == 1 and "partial_max_by" in plan
    assert plan.count("from_json(StructField(company") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["union_sources", "raw_json_scan", "feed_array_unnest"]
)
def test_explode_does_not_copy_source_document_into_each_row(spark, odd_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, odd_dir))
    child_outputs = re.findall(r", \[([^]\[]*)\], (?:true|false), \[", plan)
    passthrough_cols = set(re.findall(r"(\w+)#", " ".join(child_outputs)))
    metadata_cols = {
        "run_date",
        "crawl_id",
        "country",
        "page",
        "route",
        "fetched_at",
        "response_id",
    }
    assert passthrough_cols and passthrough_cols <= metadata_cols | {"file_path"}


def test_html_is_parsed_once(spark, odd_dir):
    assert (
        get_executed_plan(QUERIES["union_sources"](spark, odd_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_fact_keys_are_derived_without_join_or_shuffle(spark, odd_dir):
    plan = get_executed_plan(QUERIES["build_fact"](spark, odd_dir))
    assert "Exchange" not in plan and "Join" not in plan


def test_pagination_uses_top_k_and_predicate_pushdown(spark, odd_dir):
    plan = get_executed_plan(QUERIES["list_jobs"](spark, odd_dir))
    assert "TakeOrderedAndProject(limit=105" in plan and "rangepartitioning" not in plan
    assert re.search(r"PushedFilters: \[IsNotNull\(seniority\)", plan)


def test_unused_dimensions_are_not_joined(spark, odd_dir):
    input_files = top_companies(read_warehouse(spark, odd_dir)).inputFiles()
    assert sorted(path.rsplit("/", 1)[1] for path in input_files) == [
        "dim_company.parquet",
        "fact_job_postings.parquet",
    ]


@pytest.mark.parametrize(
    "name", ["normalize_postings", "quarantine_reason", "snapshot_diff"]
)
def test_generated_methods_stay_below_jit_limit(spark, odd_dir, capsys, name):
    result_df = QUERIES[name](spark, odd_dir)
    result_df.collect()
    result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_LIMIT
