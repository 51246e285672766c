"""Test that streaming jobs on the raw layer match a batch run after repeated partition overwrites."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest

from hirelake.config import CURATION_RULES, PAGED_FIELDS, CurationRules, FeedRules
from hirelake.operators.curation import (
    accepted,
    enrich,
    select_rejected,
    normalize_and_validate,
    build_trusted_postings,
)
from hirelake.plans.curate import curate_raw_layer
from hirelake.plans.ingest import ingest_feeds, ingest_paged_feed
from hirelake.queries import curation, streams
from hirelake.sources.raw_layer import LANDED_ORDER, read_landed
from hirelake.sources.snapshots import Lake, read_snapshot
from hirelake.streaming.landings import CuratedLayers, landed_reject_rates
from hirelake.streaming.monitors import REJECT_WINDOW, reject_counts, with_reject_rate
from tests import brute_force
from tests.responses import (
    make_board_df,
    make_board_html_response,
    make_paged_response,
    make_paged_df,
)
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    collect_column,
    project,
    rows,
    sql_rows,
    read_table_rows,
    write_tables,
)

PREVIOUS_DAY_FIELDS = {
    "run_date": TODAY - timedelta(days=1),
    "fetched_at": NOW - timedelta(days=1),
}


def make_results_response(*records: dict, **overrides) -> dict:
    return make_paged_response(1, 1, body=json.dumps({"results": records}), **overrides)


def test_streaming_matches_batch_after_each_ingest(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    layers = CuratedLayers(spark, raw_dir, str(tmp_path / "curated"), NOW)
    reject_rate_job = landed_reject_rates(spark, raw_dir, str(tmp_path / "rates"))
    today_response = make_results_response(
        *({"id": posting_id, "title": "Cook"} for posting_id in "ab"),
        {"id": "untitled"}
    )
    batches = [
        (
            [
                make_paged_response(1, 1, "a", "c", **PREVIOUS_DAY_FIELDS),
                today_response,
            ],
            {"a": TODAY, "b": TODAY},
        ),
        ([today_response], {"a": TODAY, "b": TODAY}),
        ([today_response | {"status": 500}], {"a": PREVIOUS_DAY_FIELDS["run_date"]}),
    ]
    for responses, expected_run_dates in batches:
        ingest_paged_feed(make_paged_df(spark, *responses), raw_dir)
        layers.job.catch_up()
        reject_rate_job.catch_up()

        rules = replace(CURATION_RULES, tiebreak=LANDED_ORDER, extra_columns=("feed",))
        validated_df, trusted_rows = normalize_and_validate(
            read_landed(spark, raw_dir), rules
        ), rows(layers.job.result())
        assert {
            row["id"]: row["run_date"] for row in trusted_rows if row["id"] != "c"
        } == expected_run_dates
        assert_same_rows(trusted_rows, build_trusted_postings(validated_df, rules))
        assert_same_rows(layers.by_day.read("accepted"), enrich(accepted(validated_df)))
        assert_same_rows(
            layers.by_day.read("quarantine"), select_rejected(validated_df, NOW)
        )
        assert_same_rows(
            reject_rate_job.result(),
            with_reject_rate(reject_counts(validated_df, REJECT_WINDOW)),
        )


@pytest.mark.parametrize("table", ["days", "trusted"])
def test_restart_processes_partition_overwritten_while_stopped(
    spark, tmp_path, stop_once, table
):
    raw_dir = str(tmp_path / "raw")
    make_layers = partial(CuratedLayers, spark, raw_dir, str(tmp_path / "curated"), NOW)
    ingest_paged_feed(make_paged_df(spark, make_paged_response(1, 1, "a")), raw_dir)
    make_layers().job.catch_up()
    ingest_paged_feed(make_paged_df(spark, make_paged_response(2, 1, "b")), raw_dir)
    stop_once(make_layers().job, table, after_writing=False)
    assert collect_column(make_layers().trusted.read(), "id") == ["a"]

    ingest_paged_feed(make_paged_df(spark, make_paged_response(3, 1, "c")), raw_dir)
    make_layers().job.catch_up()
    assert (
        collect_column(make_layers().trusted.read(), "id")
        == collect_column(make_layers().outcomes(), "id")
        == ["c"]
    )


def test_chained_stream_outcomes_match_batch(spark, odd_dir, tmp_path):
    landed_records = brute_force.paged_records(
        read_table_rows(odd_dir, "paged_responses")
    )
    landed_records += brute_force.board_records(
        read_table_rows(odd_dir, "board_responses")
    )
    landed_records.sort(key=lambda row: [row[name] for name in LANDED_ORDER])
    raw_rows = [
        row | {"seq": seq, "_ingested_at": row["_ingested_at"].isoformat()}
        for seq, row in enumerate(landed_records)
    ]
    landed_dir = write_tables(tmp_path, raw_postings=raw_rows)
    outcomes = {row["seq"]: "trusted" for row in sql_rows(landed_dir, "curate")}
    for row in sql_rows(landed_dir, "quarantine_reason"):
        outcomes[row["seq"]] = row["quarantine_reason"]
    expected = [
        landed_records[row["seq"]]
        | row
        | {"outcome": outcomes.get(row["seq"], "superseded")}
        for row in sql_rows(landed_dir, "normalize_postings")
    ]
    result_df = streams.stream_feeds_to_trusted(spark, odd_dir)
    assert_same_rows(result_df, project(expected, result_df.columns))


def test_raw_folder_stream_matches_batch(spark, sample_dir, tmp_path):
    records = brute_force.file_records(read_table_rows(sample_dir, "raw_files"))
    raw_rows = [row | {"seq": seq} for seq, row in enumerate(records)]
    trusted_rows = sql_rows(write_tables(tmp_path, raw_postings=raw_rows), "curate")
    expected = [
        row | {"file_path": raw_rows[row["seq"]]["file_path"]} for row in trusted_rows
    ]
    result_df = streams.stream_raw_folder(spark, sample_dir)
    assert_same_rows(result_df, project(expected, result_df.columns))


def test_extra_fields_come_from_record_retained_by_deduplication(spark, tmp_path):
    def make_file_record(posting_id: str, **extra_fields) -> dict:
        return {
            "id": posting_id,
            "title": "Cook",
            "_country": "us",
            "_ingested_at": str(NOW),
        } | extra_fields

    api_record = {
        "id": "tie",
        "title": "Cook",
        "category": {"label": 5, "rank": 2},
        "perks": ["a", 1],
    }
    file_records = [
        make_file_record("tie", promoted=True),
        make_file_record(
            "file",
            category="x",
            contract={"hours": 38.5, "permanent": True},
            promoted=False,
        ),
    ]
    input_dir = write_tables(
        tmp_path,
        paged_responses=[make_results_response(api_record)],
        raw_files=[
            {
                "file_path": "a.json",
                "body": json.dumps(file_records).replace(" 09:", "T09:"),
            }
        ],
    )
    result_df = curation.carry_extra_fields(spark, input_dir)
    expected = [
        {"id": "tie", "category_label": "5", "category_rank": 2, "perks": ["a", "1"]},
        {"id": "file", "contract_permanent": True, "promoted": "false"},
    ]
    common_fields = {"country": "us", "title": "Cook", "ingested_at": NOW}
    assert_same_rows(
        result_df, project([row | common_fields for row in expected], result_df.columns)
    )


def test_only_declared_fields_propagate_to_trusted_and_quarantine(spark, tmp_path):
    lake = Lake.under(str(tmp_path))
    field_types = {"hours": "int"}
    record = {"location": {"area": "North"}, "hours": 40, "undeclared": 1}
    paged_df = make_paged_df(
        spark, make_results_response(record | {"id": "a", "title": "Cook"}, record)
    )
    rules = FeedRules(
        paged_fields=PAGED_FIELDS | {"area": ("location.area",)},
        extra_fields=field_types,
    )
    ingest_feeds(
        paged_df,
        make_board_df(spark, make_board_html_response(1, "Data")),
        lake.raw,
        rules,
    )
    rules = CurationRules(
        extra_fields=field_types | {"area": "string", "undeclared": "int"}
    )
    curate_raw_layer(spark, lake.raw, lake.trusted, lake.quarantine, TODAY, NOW, rules)

    expected_fields = {"hours": 40, "area": "North"}
    columns = list(rules.extra_fields)
    for layer_dir, expected in (
        (lake.trusted, [expected_fields, {}]),
        (lake.quarantine, [expected_fields]),
    ):
        snapshot_df = read_snapshot(spark, layer_dir, TODAY)
        assert_same_rows(snapshot_df.select(columns), project(expected, columns))
