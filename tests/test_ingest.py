import json
from collections import Counter
from datetime import date, datetime, timedelta

from hirelake.config import FEED_RULES, FeedRules
from hirelake.plans.ingest import ingest_board_feed, ingest_feeds, ingest_paged_feed
from hirelake.queries import ingestion, steps, streams
from hirelake.sources.raw_layer import read_feed_days
from tests import brute_force
from tests.responses import (
    make_board_df,
    make_board_html_response,
    make_board_json_response,
    make_paged_response,
    make_paged_df,
)
from tests.support import (
    TODAY,
    assert_same_rows,
    collect_column,
    project,
    rows,
    sql_rows,
    read_table_rows,
)

YESTERDAY = TODAY - timedelta(days=1)


def expected_records(data_dir: str) -> tuple[list[dict], list[dict]]:
    return (
        brute_force.paged_records(read_table_rows(data_dir, "paged_responses")),
        brute_force.board_records(read_table_rows(data_dir, "board_responses")),
    )


def assert_has_records(result_df, expected: list[dict]) -> None:
    assert expected
    assert_same_rows(result_df, project(expected, result_df.columns))


def read_landed_ids(spark, raw_dir) -> list[str]:
    return sorted(collect_column(read_feed_days(spark, str(raw_dir)), "id"))


def test_each_ingested_feed_matches_brute_force(spark, data_dir):
    paged, board = expected_records(data_dir)
    assert_has_records(ingestion.ingest_paged_feed(spark, data_dir), paged)
    assert_has_records(ingestion.ingest_board_feed(spark, data_dir), board)
    assert {record["route"] for record in board} == {"api", "html"}


def test_streaming_ingest_matches_brute_force(spark, data_dir):
    paged, board = expected_records(data_dir)
    assert_has_records(streams.stream_ingest_feeds(spark, data_dir), paged + board)


def test_union_fills_missing_columns_with_nulls(spark, data_dir):
    paged, board = expected_records(data_dir)
    union_df = steps.union_sources(spark, data_dir)
    actual = rows(union_df)
    for row in actual:
        row["_ingested_at"] = datetime.fromisoformat(row["_ingested_at"])
    assert_same_rows(actual, project(paged + board, union_df.columns))


def test_unnest_preserves_all_record_keys(spark, data_dir):
    paged_results = brute_force.iter_paged_results(
        read_table_rows(data_dir, "paged_responses")
    )
    unnested_df = steps.paged_feed_unnest(spark, data_dir)
    expected = [
        response | {"item": item, "record": record}
        for response, item, record in paged_results
    ]
    actual = [row | {"record": json.loads(row["record"])} for row in rows(unnested_df)]
    assert_same_rows(actual, project(expected, unnested_df.columns))


def test_all_archived_pages_are_scraped(spark, data_dir):
    responses = {
        row["response_id"]: row for row in read_table_rows(data_dir, "board_responses")
    }
    expected = [
        job | {"response_id": response_id}
        for response_id, response in responses.items()
        if response["format"] == "html" and brute_force.is_ok(response)
        for job in brute_force.listings(response["body"])
    ]
    assert_has_records(ingestion.html_listing_extract(spark, data_dir), expected)


def test_report_has_counts_for_every_feed_and_date(spark, data_dir):
    paged, board = expected_records(data_dir)
    board_responses = read_table_rows(data_dir, "board_responses")
    unfiltered_records = paged + brute_force.unfiltered_board_records(board_responses)
    dates = {
        row["run_date"]
        for row in read_table_rows(data_dir, "paged_responses") + board_responses
    }

    def get_crawl_ids(records: list[dict], *partition_key) -> list[int]:
        return [
            row["crawl_id"]
            for row in records
            if (row["run_date"], row["_country"]) == partition_key
        ]

    expected = [
        {
            "run_date": day,
            "feed": feed,
            "seen": len(get_crawl_ids(unfiltered_records, day, feed)),
            "landed": len(get_crawl_ids(paged + board, day, feed)),
            "crawls": len(set(get_crawl_ids(paged + board, day, feed))),
        }
        for day in dates
        for feed in FEED_RULES.feeds
    ]
    assert_same_rows(ingestion.ingest_feeds(spark, data_dir), expected)

    route_counts = Counter(
        run["route"] for run in sql_rows(data_dir, "source_failover")
    )
    totals = [
        {
            "feed": feed,
            "seen": sum(row["seen"] for row in expected if row["feed"] == feed),
            "landed": sum(row["landed"] for row in expected if row["feed"] == feed),
            "failed_runs": route_counts["failed"] if feed == "remote" else 0,
        }
        for feed in FEED_RULES.feeds
    ]
    assert_same_rows(steps.ingest_counts(spark, data_dir), totals)


def test_raw_rows_round_trip_through_json_layer(spark, data_dir):
    assert_same_rows(
        steps.raw_json_sink(spark, data_dir), read_table_rows(data_dir, "raw_postings")
    )


def test_countries_and_page_cap_are_configurable(spark, tmp_path):
    pages = [
        make_paged_response(page, page, f"de{page}", country="de")
        for page in range(1, 7)
    ]
    rules = FeedRules(countries=("de", "fr"), page_cap=5)
    result = ingest_paged_feed(
        make_paged_df(spark, *pages, make_paged_response(9, 1, "us")),
        str(tmp_path),
        rules,
    )
    assert read_landed_ids(spark, tmp_path) == ["de1", "de2", "de3", "de4", "de5"]
    assert {row["feed"]: row["landed"] for row in rows(result.report)} == {
        "de": 5,
        "fr": 0,
    }


def test_keywords_are_configurable_and_failed_runs_are_reported(spark, tmp_path):
    responses_df = make_board_df(
        spark,
        make_board_json_response(1, "Cook", "Data Analyst"),
        make_board_json_response(2, status=500, crawl_id=2),
        make_board_html_response(3, "Head Cook", crawl_id=2),
        make_board_html_response(4, "Lost Cook", status=None, crawl_id=3),
        make_board_json_response(5, body="[]", crawl_id=4),
        make_board_html_response(6, "Unneeded Cook", crawl_id=4),
    )
    result = ingest_board_feed(
        responses_df, str(tmp_path), FeedRules(keywords=("COOK",))
    )
    assert read_landed_ids(spark, tmp_path) == ["Cook", "Head Cook"]
    (report,) = rows(result.report)
    assert (report["seen"], report["landed"], report["failed_runs"]) == (3, 2, 1)


def test_rerun_overwrites_only_fetched_partitions(spark, tmp_path):
    other_responses = [
        make_paged_response(3, 1, "gb", country="gb"),
        make_paged_response(4, 1, "old", run_date=YESTERDAY),
    ]
    ingest_paged_feed(
        make_paged_df(
            spark,
            make_paged_response(1, 1, "a"),
            make_paged_response(2, 2, "b"),
            *other_responses,
        ),
        str(tmp_path),
    )
    ingest_paged_feed(
        make_paged_df(spark, make_paged_response(5, 1, "c")), str(tmp_path)
    )
    assert read_landed_ids(spark, tmp_path) == ["c", "gb", "old"]
    ingest_paged_feed(
        make_paged_df(spark, make_paged_response(6, 1, "d", status=500)), str(tmp_path)
    )
    assert read_landed_ids(spark, tmp_path) == ["gb", "old"]


def test_min_run_date_partition_is_written_and_overwritten(spark, tmp_path):
    for status, expected in ((200, [1]), (500, [0])):
        responses_df = make_paged_df(
            spark, make_paged_response(1, 1, "a", run_date=date.min, status=status)
        )
        report = ingest_paged_feed(
            responses_df, str(tmp_path), FeedRules(countries=("us",))
        ).report
        assert collect_column(report, "landed") == expected


def test_board_rerun_without_matching_jobs_clears_partition(spark, tmp_path):
    initial_df = make_board_df(
        spark,
        make_board_json_response(1, "Data A"),
        make_board_json_response(2, "Data B", run_date=YESTERDAY),
    )
    ingest_board_feed(initial_df, str(tmp_path))
    ingest_board_feed(
        make_board_df(spark, make_board_json_response(3, "Cook")), str(tmp_path)
    )
    assert read_landed_ids(spark, tmp_path) == ["Data B"]


def test_retry_after_partial_ingest_is_idempotent(spark, tmp_path):
    paged_df = make_paged_df(spark, make_paged_response(1, 1, "é"))
    board_df = make_board_df(spark, make_board_json_response(1, "Data"))
    ingest_paged_feed(paged_df, str(tmp_path))
    for _ in range(2):
        ingest_feeds(paged_df, board_df, str(tmp_path))
    assert read_landed_ids(spark, tmp_path) == ["Data", "é"]
    (output_file,) = (tmp_path / "feed=us" / f"run_date={TODAY}").glob("*.json")
    assert json.loads(output_file.read_text("utf-8"))["id"] == "é"
