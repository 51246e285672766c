"""Test that incremental merges, backfills and quarantine replays match a full run."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from hirelake.config import CURATION_RULES
from hirelake.operators.curation import (
    select_rejected,
    normalize_and_validate,
    build_trusted_postings,
)
from hirelake.plans import maintenance
from hirelake.plans.curate import NoValidPostings, curate
from hirelake.sources.snapshots import Lake, is_published, read_snapshot, snapshot_path
from hirelake.sources.tables import read_table
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    collect_column,
    make_raw_df,
    make_raw_row,
    get_file_mtimes,
)

RELAXED_RULES = replace(
    CURATION_RULES, countries=(*CURATION_RULES.countries, "de"), min_title_length=2
)


@pytest.fixture
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "raw_postings")


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path))


def days_ago(days: int):
    return TODAY - timedelta(days)


def assert_matches_full_run(lake, snapshot_date, raw_df, rules=CURATION_RULES) -> None:
    validated_df = normalize_and_validate(raw_df, rules)
    expected_by_layer = {
        lake.trusted: build_trusted_postings(validated_df, rules),
        lake.quarantine: select_rejected(validated_df, NOW),
    }
    for layer_dir, expected_df in expected_by_layer.items():
        snapshot_df = read_snapshot(raw_df.sparkSession, layer_dir, snapshot_date)
        assert_same_rows(snapshot_df.select(expected_df.columns), expected_df)


def test_merge_increment_is_idempotent(spark, raw, lake):
    is_old = col("run_date") <= days_ago(7)
    layer_dirs = lake.trusted, lake.quarantine
    curate(raw.filter(is_old), *layer_dirs, days_ago(7), NOW)
    base_mtimes = get_file_mtimes(snapshot_path(lake.trusted, days_ago(7)))

    first_merge_df = maintenance.merge_increment(
        raw.filter(~is_old), *layer_dirs, days_ago(7), days_ago(1), NOW
    )
    second_merge_df = maintenance.merge_increment(
        raw.filter(~is_old), *layer_dirs, days_ago(1), TODAY, NOW
    )
    assert set(collect_column(first_merge_df, "action")) == {
        "inserted",
        "updated",
        "kept",
    }
    assert set(collect_column(second_merge_df, "action")) == {"kept"}
    assert_same_rows(
        second_merge_df.drop("action", "previous_seq"),
        build_trusted_postings(normalize_and_validate(raw)),
    )
    quarantine_df = read_snapshot(spark, lake.quarantine, TODAY)
    assert_same_rows(
        quarantine_df, select_rejected(normalize_and_validate(raw.filter(~is_old)), NOW)
    )
    assert get_file_mtimes(snapshot_path(lake.trusted, days_ago(7))) == base_mtimes


def test_merge_rejects_overwriting_base_snapshot(raw, lake):
    with pytest.raises(ValueError):
        maintenance.merge_increment(
            raw, lake.trusted, lake.quarantine, TODAY, TODAY, NOW
        )


def test_backfill_matches_full_run_for_each_date(raw, lake):
    dates = maintenance.backfill(
        raw, lake.trusted, lake.quarantine, days_ago(4), days_ago(1), NOW
    )
    assert dates == [days_ago(4), days_ago(3), days_ago(2), days_ago(1)]
    for snapshot_date in dates:
        assert_matches_full_run(
            lake, snapshot_date, raw.filter(col("run_date") <= snapshot_date)
        )


def test_backfill_skips_trusted_snapshots_before_first_valid_row(spark, lake):
    raw_df = make_raw_df(
        spark,
        make_raw_row(1, run_date=days_ago(2), title=""),
        make_raw_row(2, run_date=days_ago(1)),
    )
    dates = maintenance.backfill(
        raw_df, lake.trusted, lake.quarantine, days_ago(2), TODAY, NOW
    )
    assert dates == [days_ago(1), TODAY]
    assert not is_published(spark, lake.trusted, days_ago(2))
    assert read_snapshot(spark, lake.quarantine, days_ago(2)).count() == 1


def test_interrupted_backfill_resumes_without_rewriting_completed_dates(
    raw, lake, monkeypatch
):
    write_trusted = maintenance.write_trusted

    def fail_on_last_date(postings_df, trusted_dir, snapshot_date):
        if snapshot_date == TODAY:
            raise InterruptedError
        write_trusted(postings_df, trusted_dir, snapshot_date)

    curate(raw, lake.trusted, lake.quarantine, days_ago(9), NOW)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(maintenance, "write_trusted", fail_on_last_date)
        maintenance.backfill(
            raw, lake.trusted, lake.quarantine, days_ago(2), TODAY, NOW
        )
    completed_mtimes = get_file_mtimes(lake.trusted)
    maintenance.backfill(raw, lake.trusted, lake.quarantine, days_ago(2), TODAY, NOW)
    assert completed_mtimes.items() < get_file_mtimes(lake.trusted).items()
    assert_matches_full_run(lake, TODAY, raw.filter(col("run_date") <= TODAY))


def test_replay_matches_full_run_with_new_rules(spark, raw, lake):
    curate(raw, lake.trusted, lake.quarantine, TODAY, NOW)
    for expected_outcomes in ({"promoted", "superseded", "rejected"}, {"rejected"}):
        replayed_df = maintenance.replay_quarantine(
            spark, lake.trusted, lake.quarantine, TODAY, RELAXED_RULES
        )
        assert set(collect_column(replayed_df, "outcome")) == expected_outcomes
        assert_matches_full_run(lake, TODAY, raw, RELAXED_RULES)


def test_replay_recovers_run_with_no_valid_postings(spark, lake):
    raw_df = make_raw_df(spark, make_raw_row(1, _country="de"))
    with pytest.raises(NoValidPostings):
        curate(raw_df, lake.trusted, lake.quarantine, TODAY, NOW)
    maintenance.replay_quarantine(
        spark, lake.trusted, lake.quarantine, TODAY, RELAXED_RULES
    )
    assert_matches_full_run(lake, TODAY, raw_df, RELAXED_RULES)
