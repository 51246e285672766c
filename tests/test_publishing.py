"""Tests for atomic publishing: a write that fails midway leaves published data unchanged."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import assert_true, col, lit

from hirelake.config import CURATION_RULES, CurationRules
from hirelake.operators.dimensions import check_keys
from hirelake.plans import maintenance
from hirelake.plans.curate import curate
from hirelake.plans.warehouse import build_warehouse, load_warehouse, relabel_seniority
from hirelake.sources import files
from hirelake.sources.snapshots import (
    Lake,
    read_snapshot,
    write_quarantine,
    write_trusted,
)
from hirelake.sources.warehouse import read_warehouse, write_tables
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    collect_column,
    make_raw_df,
    make_raw_row,
    rows,
)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    lake = Lake.under(str(tmp_path))
    raw_rows = [
        make_raw_row(1, company="A"),
        make_raw_row(2, _country="de"),
        make_raw_row(3, title=""),
    ]
    curate(make_raw_df(spark, *raw_rows), lake.trusted, lake.quarantine, TODAY, NOW)
    return lake


@pytest.fixture(autouse=True)
def as_if_killed(monkeypatch):
    """Disable cleanup to simulate a killed job."""
    monkeypatch.setattr(files, "remove_own_folder", lambda spark, path: None)


def with_failing_task(df):
    """Return the DataFrame with an extra task that fails during the write."""
    failing_df = df.sparkSession.range(1).filter(
        assert_true(col("id") > 0, "disk full").isNull()
    )
    return df.unionByName(failing_df.drop("id"), allowMissingColumns=True)


def test_failed_rerun_preserves_snapshot_and_quarantine(spark, lake):
    for write, output_dir in (
        (write_trusted, lake.trusted),
        (write_quarantine, lake.quarantine),
    ):
        published_df = read_snapshot(spark, output_dir, TODAY)
        original_rows = rows(published_df)
        with pytest.raises(Exception, match="disk full"):
            write(
                with_failing_task(published_df.withColumn("title", lit("new"))),
                output_dir,
                TODAY,
            )
        assert_same_rows(read_snapshot(spark, output_dir, TODAY), original_rows)
        write(published_df.withColumn("title", lit("new")), output_dir, TODAY)
        assert set(
            collect_column(read_snapshot(spark, output_dir, TODAY), "title")
        ) == {"new"}


def test_replay_can_be_retried_after_final_write_fails(spark, lake, monkeypatch):
    rules = replace(CURATION_RULES, countries=("us", "de"))
    replay_args = spark, lake.trusted, lake.quarantine, TODAY, rules

    def write_with_failure(rejected_df, *args):
        write_quarantine(with_failing_task(rejected_df), *args)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(maintenance, "write_quarantine", write_with_failure)
        maintenance.replay_quarantine(*replay_args)
    assert sorted(
        collect_column(read_snapshot(spark, lake.quarantine, TODAY), "seq")
    ) == [2, 3]
    maintenance.replay_quarantine(*replay_args)
    assert sorted(collect_column(read_snapshot(spark, lake.trusted, TODAY), "seq")) == [
        1,
        2,
    ]
    assert collect_column(read_snapshot(spark, lake.quarantine, TODAY), "seq") == [3]


def test_warehouse_load_and_relabel_are_atomic(spark, lake):
    postings_df = read_snapshot(spark, lake.trusted, TODAY)
    original_rows = rows(load_warehouse(postings_df, lake.warehouse).listing())

    tables = build_warehouse(postings_df.withColumn("company", lit("B"))).tables()
    with pytest.raises(Exception, match="disk full"):
        write_tables(
            tables | {"dim_company": with_failing_task(tables["dim_company"])},
            lake.warehouse,
        )
    invalid_rules = CurationRules(seniority_patterns=(("senior", "(lead"),))
    with pytest.raises(Exception, match="lead"):
        relabel_seniority(spark, lake.warehouse, lake.warehouse, invalid_rules)

    published = read_warehouse(spark, lake.warehouse)
    check_keys(published.tables())
    write_tables(tables, lake.warehouse)
    assert rows(published.listing()) == original_rows
    assert collect_column(
        read_warehouse(spark, lake.warehouse).listing(), "company"
    ) == ["B"]
