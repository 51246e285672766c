"""Tests for the row-level curation rules and the daily job that applies them."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from hirelake.config import CONTENT_HASH, CURATION_RULES, CurationRules
from hirelake.functions.postings import seniority_of
from hirelake.operators.curation import (
    REASON_COLUMN,
    enrich,
    normalize,
    select_rejected,
    normalize_and_validate,
    build_trusted_postings,
)
from hirelake.plans.curate import NoValidPostings, curate
from hirelake.sources.snapshots import Lake, read_snapshot, snapshot_path
from tests.support import (
    NOW,
    TODAY,
    collect_column,
    evaluate,
    make_raw_df,
    make_raw_row,
    rows,
    get_file_mtimes,
)

YESTERDAY = TODAY - timedelta(days=1)


def make_sequenced_raw_df(spark, *row_overrides: dict):
    return make_raw_df(
        spark,
        *(make_raw_row(seq, **values) for seq, values in enumerate(row_overrides))
    )


def test_missing_title_falls_back_to_position(spark):
    pairs = [
        ("A", "B"),
        ("", "B"),
        (None, "B"),
        (" ", "B"),
        ("", None),
        (None, ""),
        (None, None),
    ]
    raw_df = make_sequenced_raw_df(
        spark, *({"title": title, "position": position} for title, position in pairs)
    )
    assert collect_column(normalize(raw_df), "title") == [
        "A",
        "B",
        "B",
        " ",
        "",
        "",
        None,
    ]


def test_normalize_fills_missing_columns_and_keeps_declared_extra_columns(spark):
    schema = "id int, position string, _country string, hours int, junk string"
    raw_df = spark.createDataFrame([(7, "Cook", "US", 5, "x")], schema)
    normalized_df = normalize(
        raw_df, CurationRules(tiebreak=(), extra_columns=("hours",)), TODAY
    )
    (row,) = rows(normalized_df)
    assert (row["id"], row["title"], row["country"], row["hours"]) == (
        "7",
        "Cook",
        "us",
        5,
    )
    assert (row["salary_min"], row["posted_date"]) == (None, TODAY)
    assert dict(normalized_df.dtypes)["salary_max"] == "double"
    assert "junk" not in row


def test_rejection_reason_is_first_failed_check(spark):
    cases = [
        ({"title": "Dev", "_country": "US"}, None),
        ({"title": "\tQA"}, None),
        ({"salary_min": "90", "salary_max": "0"}, None),
        ({"salary_min": "NaN", "salary_max": "n/a", "id": None}, None),
        ({"title": " QA "}, "missing_title"),
        ({"title": None, "_country": "de", "salary_min": "-1"}, "missing_title"),
        ({"_country": "de", "salary_min": "-1"}, "invalid_country"),
        ({"_country": None}, "invalid_country"),
        ({"_country": "us "}, "invalid_country"),
        ({"salary_min": "NaN", "salary_max": "-2"}, "negative_salary"),
    ]
    raw_df = make_sequenced_raw_df(spark, *(values for values, _ in cases))
    assert collect_column(normalize_and_validate(raw_df), REASON_COLUMN) == [
        reason for _, reason in cases
    ]


def test_extra_checks_reject_rows_on_false_or_null(spark):
    rules = replace(CURATION_RULES, extra_checks=(("missing_id", "id <> ''"),))
    raw_df = make_sequenced_raw_df(
        spark, {"id": "1"}, {"id": ""}, {"id": None}, {"id": None, "title": ""}
    )
    assert collect_column(normalize_and_validate(raw_df, rules), REASON_COLUMN) == [
        None,
        "missing_id",
        "missing_id",
        "missing_title",
    ]


def test_naive_run_timestamp_is_treated_as_utc(spark):
    rejected_df = select_rejected(
        normalize_and_validate(make_sequenced_raw_df(spark, {"title": ""})),
        datetime(2026, 3, 31, 9),
    )
    assert collect_column(rejected_df, "quarantined_at") == [NOW]


@pytest.mark.parametrize(
    ("level", "titles"),
    [
        ("senior", ["Sr. Analyst", "SRE", "STAFF Accountant"]),
        (
            "junior",
            ["Senior Associate", "International Sales Lead", "Entry_level Analyst"],
        ),
        (
            "mid",
            [
                "Pleno/Senior",
                "Senior Middleware Developer",
                "Sênior",
                "Entry\nlevel",
                None,
            ],
        ),
    ],
)
def test_seniority_uses_first_rule_matching_anywhere_in_title(spark, level, titles):
    assert set(evaluate(spark, seniority_of, titles)) == {level}


def test_enrich_adds_remote_flag_and_usd_salaries(spark):
    locations = [("remote", None), ("br", "Work from ANYWHERE"), ("gb", "Not remote")]
    locations += [("at", "Wien"), ("zz", None), (None, None)]
    row_overrides = (
        {"_country": code, "location": location, "salary_min": "1000"}
        for code, location in locations
    )
    enriched_df = enrich(normalize(make_sequenced_raw_df(spark, *row_overrides)))
    assert collect_column(enriched_df, "is_remote") == [
        True,
        True,
        True,
        False,
        False,
        False,
    ]
    assert collect_column(enriched_df, "salary_min_usd") == [
        1000,
        200,
        1270,
        1090,
        1000,
        1000,
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_keeps_latest_valid_version_per_posting(spark, partitions):
    raw_df = make_raw_df(
        spark,
        make_raw_row(1, id="later", _ingested_at="2026-03-30T23:00:00-03:00"),
        make_raw_row(2, id="later", _ingested_at="2026-03-31T01:00:00Z"),
        make_raw_row(3, id="later", _ingested_at="unknown"),
        make_raw_row(4, id="tie"),
        make_raw_row(5, id="tie", _country="US"),
        make_raw_row(5, id="tie", _country="US"),
        make_raw_row(6, id="tie", _country="gb"),
        make_raw_row(7, id="spoiled", _ingested_at="2026-01-01"),
        make_raw_row(8, id="spoiled", title=""),
        make_raw_row(9, id=None),
        make_raw_row(10, id=None),
        make_raw_row(11, id=""),
    )
    trusted_df = build_trusted_postings(
        normalize_and_validate(raw_df.repartition(partitions))
    )
    assert sorted(collect_column(trusted_df, "seq")) == [1, 5, 6, 7, 10, 11]


def test_content_hash_tiebreak_is_independent_of_input_order(spark):
    rules = CurationRules(tiebreak=(CONTENT_HASH,))
    tied_records = [{"id": "a", "company": name} for name in ("A", "B", None, "")]
    results = [
        rows(
            build_trusted_postings(
                normalize_and_validate(
                    make_sequenced_raw_df(spark, *records).drop("seq"), rules
                ),
                rules,
            )
        )
        for records in (tied_records, tied_records[::-1])
    ]
    assert len(results[0]) == 1 and results[0] == results[1]


def test_curate_reports_counts_and_partitions_by_country(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    raw_df = make_sequenced_raw_df(
        spark, {"id": "a"}, {"id": "a"}, {"_country": "gb"}, {"title": ""}
    )
    summary = curate(raw_df, lake.trusted, lake.quarantine, TODAY, NOW)
    assert (
        summary.raw_count,
        summary.accepted,
        summary.valid,
        summary.quarantined,
    ) == (4, 3, 2, 1)
    assert summary.reasons == {"missing_title": 1}
    partition_dirs = Path(snapshot_path(lake.trusted, TODAY)).glob("*/country=*")
    assert sorted(path.name for path in partition_dirs) == ["country=gb", "country=us"]


def test_curate_scans_input_once_without_caching(spark, tmp_path, monkeypatch):
    lake = Lake.under(str(tmp_path))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = make_sequenced_raw_df(spark, {}, {"title": ""}, {"_country": "gb"})
    monkeypatch.setattr(type(raw_df), "persist", None)
    curate(
        raw_df.mapInArrow(count_rows, raw_df.schema),
        lake.trusted,
        lake.quarantine,
        TODAY,
        NOW,
    )
    assert rows_read.value == 3


def test_clean_rerun_overwrites_only_its_run_date(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    dirty_df = make_sequenced_raw_df(spark, {}, {"_country": "gb"}, {"title": ""})
    for day in (YESTERDAY, TODAY):
        curate(dirty_df, lake.trusted, lake.quarantine, day, NOW)
    curate(make_sequenced_raw_df(spark, {}), lake.trusted, lake.quarantine, TODAY, NOW)

    def count_snapshot_rows(table_dir: str) -> list[int]:
        return [
            read_snapshot(spark, table_dir, day).count() for day in (YESTERDAY, TODAY)
        ]

    assert count_snapshot_rows(lake.trusted) == [2, 1]
    assert count_snapshot_rows(lake.quarantine) == [1, 0]


def test_curate_without_valid_rows_writes_quarantine_and_publishes_nothing(
    spark, tmp_path
):
    lake = Lake.under(str(tmp_path))
    curate(make_sequenced_raw_df(spark, {}), lake.trusted, lake.quarantine, TODAY, NOW)
    mtimes_before = get_file_mtimes(lake.trusted)
    with pytest.raises(NoValidPostings):
        curate(
            make_sequenced_raw_df(spark, {"title": ""}),
            lake.trusted,
            lake.quarantine,
            TODAY,
            NOW,
        )
    assert get_file_mtimes(lake.trusted) == mtimes_before
    assert collect_column(
        read_snapshot(spark, lake.quarantine, TODAY), REASON_COLUMN
    ) == ["missing_title"]


def test_uncommitted_snapshot_is_not_read(spark, tmp_path):
    uncommitted_dir = Path(
        snapshot_path(str(tmp_path), TODAY), "published_version=1-a", "country=us"
    )
    uncommitted_dir.mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        read_snapshot(spark, str(tmp_path), TODAY)
