"""End-to-end CLI tests that run the data lake pipeline over several run dates."""

import json
from datetime import timedelta

import pytest

from hirelake.cli import parse_arguments
from hirelake.schemas import LANDED_RECORD, build_schema
from hirelake.sources.raw_layer import FEED_DAY, write_feed_days
from tests.responses import make_board_json_response, make_paged_response
from tests.support import TODAY, make_df, make_raw_row, write_tables

YESTERDAY = TODAY - timedelta(days=1)


@pytest.fixture
def run(spark, capsys):
    def run_command(*argv) -> list[str]:
        args = parse_arguments(list(map(str, argv)))
        args.run(spark, args)
        return capsys.readouterr().out.splitlines()

    return run_command


@pytest.fixture
def tables(tmp_path) -> str:
    paged = [
        make_paged_response(1, 1, "a", run_date=YESTERDAY),
        make_paged_response(2, 1, "a", "b"),
        make_paged_response(3, 1, "c", country="de"),
    ]
    board = [make_board_json_response(1, "Senior Data Engineer")]
    return write_tables(
        tmp_path / "tables", paged_responses=paged, board_responses=board
    )


def json_lines_to_dict(lines: list[str], key_field: str, value_field: str) -> dict:
    return {record[key_field]: record[value_field] for record in map(json.loads, lines)}


def test_serving_commands_read_daily_run_output(run, tables, tmp_path):
    report = run("daily", "--tables", tables, "--lake", tmp_path, "--run-date", TODAY)
    assert json_lines_to_dict(report, "country", "postings") == {"us": 2, "remote": 1}
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    assert json_lines_to_dict(
        run("jobs", *warehouse_args, "--remote"), "row_no", "title"
    ) == {1: "Senior Data Engineer"}
    top_companies = run("companies", *warehouse_args, "--country", "US")
    assert json_lines_to_dict(top_companies, "company", "job_count") == {"Acme": 2}
    assert (
        run("salaries", *warehouse_args)
        == run("trends", *warehouse_args, "--run-date", TODAY)
        == []
    )
    assert run("relabel", *warehouse_args, "--target", tmp_path / "warehouse") == []
    run("export", *warehouse_args, "--target", tmp_path)
    exported_files = tmp_path.glob("listing/*/*.json")
    assert sum(len(path.read_text().splitlines()) for path in exported_files) == 3


def test_stage_and_repair_commands_run_individually(spark, run, tables, tmp_path):
    yesterday_args, today_args = (
        ("--lake", tmp_path, "--run-date", day) for day in (YESTERDAY, TODAY)
    )
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(
        json.dumps(dict.fromkeys(["feeds", "curation"], {"countries": ["us", "de"]}))
    )

    run("ingest", "--tables", tables, *yesterday_args, "--feed", "paged")
    assert json.loads(*run("curate", *yesterday_args))["valid"] == 1
    ingest_output = run(
        "ingest", "--tables", tables, *today_args, "--rules", rules_path
    )
    assert json_lines_to_dict(ingest_output, "feed", "landed") == {
        "us": 2,
        "de": 1,
        "remote": 1,
    }
    merge_output = run("merge", *today_args, "--stored-date", YESTERDAY)
    assert json_lines_to_dict(merge_output, "action", "count") == {
        "inserted": 2,
        "updated": 1,
    }
    assert json_lines_to_dict(
        run("replay", *today_args, "--rules", rules_path), "outcome", "count"
    ) == {"promoted": 1}
    assert run("backfill", *today_args, "--since", TODAY - timedelta(2)) == [
        str(YESTERDAY),
        str(TODAY),
    ]
    run("load", *today_args)
    assert len(run("jobs", "--warehouse", tmp_path / "warehouse")) == 4


@pytest.mark.parametrize(
    ("job", "table", "size"),
    [
        ("trusted", "trusted", 3),
        ("trusted", "accepted", 4),
        ("warehouse", "fact_job_postings", 3),
        ("salaries", "result", 1),
        ("companies", "result", 1),
        ("trends", "result", 1),
        ("rejects", "result", 1),
        ("spells", "result", 3),
    ],
)
def test_each_streaming_job_consumes_raw_layer(spark, run, tmp_path, job, table, size):
    common_fields = {
        "company": "Acme",
        "salary_min": "1",
        "posted_date": str(TODAY),
        "feed": "us",
    }
    records = [
        make_raw_row(0, id=posting_id, item=item, **common_fields)
        for item, posting_id in enumerate("abca")
    ]
    write_feed_days(
        make_df(spark, build_schema(LANDED_RECORD, FEED_DAY), records),
        f"{tmp_path}/raw",
    )
    run(
        "follow",
        job,
        "--lake",
        tmp_path,
        "--target",
        tmp_path / "live",
        "--run-date",
        TODAY,
    )
    assert spark.read.parquet(str(tmp_path / "live" / table)).count() == size


def test_array_files_can_be_curated_compacted_and_watched(spark, run, tmp_path):
    source_dir = tmp_path / "files"
    (source_dir / "us").mkdir(parents=True)
    (source_dir / "us" / f"{TODAY}.json").write_text(
        '[{"title": "Cook", "_country": "us"}]'
    )
    today_args = ("--lake", tmp_path, "--run-date", TODAY)
    assert (
        json.loads(*run("curate", *today_args, "--array-files", source_dir))["valid"]
        == 1
    )
    assert run("replay", *today_args) == []
    run("compact", "--source", source_dir, "--target", tmp_path / "compact")
    assert (
        spark.read.json(str(tmp_path / "compact" / "records")).first()["feed"] == "us"
    )
    run("watch", "--source", source_dir, "--target", tmp_path / "live")
    assert spark.read.parquet(str(tmp_path / "live" / "trusted")).count() == 1


def test_query_command_writes_parquet_output(spark, run, odd_dir, tmp_path):
    run(
        "query",
        "warehouse_integrity",
        "--tables",
        odd_dir,
        "--output",
        tmp_path / "audit",
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 3
