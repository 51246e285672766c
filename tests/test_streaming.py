"""Tests for streaming jobs: micro-batch processing and recovery from mid-batch failures."""

import json
import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from hirelake.operators.curation import normalize_and_validate
from hirelake.schemas import (
    BOARD_RESPONSES,
    FACTS,
    LISTING_REQUESTS,
    PAGED_RESPONSES,
    RAW_POSTINGS,
)
from hirelake.sources.raw_layer import stream_json_lines
from hirelake.streaming import ingest, monitors, reports
from hirelake.streaming.curation import (
    curate_stream,
    stream_array_files_to_trusted,
    quarantine_table,
    trusted_stream,
)
from hirelake.streaming.warehouse import warehouse_stream
from tests.responses import (
    make_board_html_response,
    make_board_json_response,
    make_paged_response,
)
from tests.support import (
    NOW,
    TODAY,
    assert_same_rows,
    collect_column,
    make_df,
    make_raw_row,
    rows,
    make_warehouse,
)

RAW_JOBS = {
    "curate": lambda raw, folder: curate_stream(raw, folder, NOW),
    "trusted": lambda raw, folder: trusted_stream(raw, folder, NOW),
    "warehouse": warehouse_stream,
    "salaries": reports.salary_stats_stream,
    "rejects": monitors.reject_rates_stream,
    "spells": monitors.listing_spells_stream,
}


class StreamSource:
    """A Parquet streaming source that tests write to one batch at a time."""

    def __init__(self, spark, folder, schema=RAW_POSTINGS):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def put(self, *records: dict) -> None:
        make_df(self.spark, self.schema, records).write.parquet(
            self.folder, mode="append"
        )

    def feed(self, job, *records: dict):
        self.put(*records)
        job.catch_up()
        return job.result()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_posting_version(seq: int, posting_id: str, day: int, **overrides) -> dict:
    return make_raw_row(
        seq, id=posting_id, _ingested_at=f"2026-03-{day:02}", **overrides
    )


def values(df, *columns: str) -> list[tuple]:
    return sorted(tuple(row[column] for column in columns) for row in rows(df))


# (job name, table at which the failure is injected, whether that table's write completes first)
FAILURE_POINTS = [
    ("curate", "quarantine", False),
    ("trusted", "trusted", False),
    ("trusted", "trusted", True),
    ("warehouse", "dim_company", False),
    ("warehouse", "used_ids", True),
    ("warehouse", "fact_job_postings", False),
    ("salaries", "totals", False),
    ("salaries", "totals", True),
    ("salaries", "versions", False),
    ("rejects", "result", False),
    ("rejects", "result", True),
    ("spells", "result", False),
    ("spells", "seen", False),
]


def check_resumption(
    spark, root, stop_once, name: str, table: str, after_writing: bool
) -> None:
    inbox = StreamSource(spark, root / "inbox")
    build_job = partial(RAW_JOBS[name], inbox.stream, str(root / "job"))
    job = build_job()
    inbox.feed(
        job,
        make_posting_version(1, "a", 1, company="A", salary_min="10"),
        make_posting_version(2, "b", 1, title=""),
    )
    inbox.put(
        make_posting_version(3, "a", 2, company="B", salary_min="20"),
        make_posting_version(4, "c", 1, salary_min="5"),
    )
    stop_once(build_job(), table, after_writing)
    assert job.result().count() > 0

    result = inbox.feed(
        build_job(), make_posting_version(5, "c", 1, company="B", salary_min="7")
    )
    baseline_job = RAW_JOBS[name](inbox.stream, str(root / "at-once"))
    baseline_job.catch_up()
    assert_same_rows(result, baseline_job.result())


@pytest.fixture(scope="module")
def resumptions(spark, tmp_path_factory, stop_once) -> dict:
    """Run the recovery cases concurrently, since each is too small to saturate Spark."""
    with ThreadPoolExecutor(5) as pool:
        submit = partial(pool.submit, check_resumption, spark)
        return {
            case: submit(tmp_path_factory.mktemp("stop"), stop_once, *case)
            for case in FAILURE_POINTS
        }


@pytest.mark.parametrize(("name", "table", "after_writing"), FAILURE_POINTS)
def test_recovers_from_mid_batch_failure_without_loss_or_duplicates(
    resumptions, name, table, after_writing
):
    resumptions[name, table, after_writing].result()


def test_skips_processed_files_and_quarantines_rejects_once(inbox, folder):
    job = curate_stream(inbox.stream, folder, NOW)
    inbox.feed(job, make_raw_row(1), make_raw_row(1), make_raw_row(2, title=""))
    job.catch_up()
    assert values(inbox.feed(job, make_raw_row(3, _ingested_at=None)), "seq") == [
        (1,),
        (1,),
        (3,),
    ]
    quarantine_df = quarantine_table(
        normalize_and_validate(inbox.stream), folder, NOW
    ).read()
    quarantined_rows = values(
        quarantine_df, "seq", "quarantine_reason", "quarantined_at"
    )
    assert quarantined_rows == [(2, "missing_title", NOW)]


def test_reads_old_files_and_ignores_temp_files(spark, tmp_path, folder):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = curate_stream(
        stream_json_lines(spark, str(landing_dir), RAW_POSTINGS), folder, NOW
    )
    for seq, (name, days_old) in enumerate(
        [("a.json", 0), ("b.json", 90), ("c.json.tmp", 0)]
    ):
        (landing_dir / name).write_text(json.dumps(make_raw_row(seq), default=str))
        mtime = time.time() - days_old * 86_400
        os.utime(landing_dir / name, (mtime, mtime))
        job.catch_up()
    assert sorted(collect_column(job.result(), "seq")) == [0, 1]


def test_running_query_processes_batches_as_they_arrive(inbox, folder):
    job = trusted_stream(inbox.stream, folder, NOW)
    query = job.start("100 milliseconds")
    try:
        for seq in (1, 2):
            inbox.put(make_posting_version(seq, "a", seq))
            query.processAllAvailable()
            assert collect_column(job.result(), "seq") == [seq]
    finally:
        query.stop()


def test_trusted_stream_upserts_only_newer_valid_versions(spark, inbox, folder):
    job = trusted_stream(inbox.stream, folder, NOW)
    inbox.feed(
        job,
        make_posting_version(1, "a", 10),
        make_posting_version(2, None, 10),
        make_posting_version(3, "c", 10),
    )
    second_batch = [
        make_posting_version(4, "a", 9),
        make_posting_version(5, "a", 11, title=""),
    ]
    second_batch += [make_posting_version(6, None, 11), make_posting_version(7, "d", 1)]
    assert sorted(collect_column(inbox.feed(job, *second_batch), "seq")) == [1, 3, 6, 7]
    assert sorted(
        collect_column(spark.read.parquet(f"{folder}/trusted/batch=1"), "seq")
    ) == [6, 7]


def test_surrogate_keys_are_stable_across_updates(spark, inbox, folder):
    job = warehouse_stream(inbox.stream, folder)
    (original,) = rows(inbox.feed(job, make_posting_version(1, "a", 1, company="A")))
    result = inbox.feed(
        job,
        make_posting_version(2, "a", 2, company="B"),
        make_posting_version(3, "b", 1, company="A"),
    )
    updated, inserted = rows(result.orderBy("seq"))
    assert (updated["job_id"], updated["company"]) == (original["job_id"], "B")
    assert all(inserted[key] == original[key] for key in ("company_id", "location_id"))
    assert sorted(
        collect_column(spark.read.parquet(f"{folder}/dim_company"), "name")
    ) == ["A", "B"]


def test_update_retracts_previous_salary_without_precision_loss(inbox, folder):
    job = reports.salary_stats_stream(inbox.stream, folder)
    inbox.feed(
        job,
        make_posting_version(1, "a", 1, salary_min="1e300"),
        make_posting_version(2, "b", 1, salary_min="0.07"),
    )
    result = inbox.feed(
        job, make_posting_version(3, "a", 2, title="Senior Cook", salary_min="NaN")
    )
    means = values(result, "seniority", "avg_min", "job_count")
    assert means == [("mid", 0.07, 1), ("senior", None, 1)]
    assert values(inbox.feed(job, make_posting_version(4, "b", 2)), "seniority") == [
        ("senior",)
    ]


def test_company_enters_top_n_with_its_full_count(inbox, folder):
    job = reports.top_companies_stream(inbox.stream, folder, top_n=1)
    first_batch = (
        make_posting_version(seq, str(seq), 1, company=name)
        for seq, name in enumerate("AAABB")
    )
    assert values(inbox.feed(job, *first_batch), "company", "job_count") == [("A", 3)]
    result = inbox.feed(job, make_posting_version(9, "0", 2, company="B"))
    assert values(result, "company", "job_count") == [("B", 3)]


def test_unchanged_company_enters_top_n_when_leader_count_drops(spark, inbox, folder):
    job = reports.top_companies_stream(inbox.stream, folder, top_n=1)
    inbox.feed(
        job,
        *(
            make_posting_version(seq, str(seq), 1, company=name)
            for seq, name in enumerate("AABB")
        ),
    )
    result = inbox.feed(job, make_posting_version(9, "0", 2, company="C"))
    assert values(result, "company", "job_count") == [("B", 2)]
    assert sorted(
        collect_column(spark.read.parquet(f"{folder}/totals/batch=1"), "company")
    ) == ["A", "C"]


def test_posting_trends_drop_dates_with_no_remaining_postings(inbox, folder):
    job = reports.posting_trends_stream(inbox.stream, folder, TODAY)
    inbox.feed(job, make_posting_version(1, "a", 1, posted_date="2026-03-01"))
    result = inbox.feed(job, make_posting_version(2, "a", 2, posted_date="2026-03-31"))
    assert values(result, "posted_date", "job_count") == [(TODAY, 1)]


def test_late_observation_merges_spells_and_duplicate_is_ignored(inbox, folder):
    job = monitors.listing_spells_stream(inbox.stream, folder)
    assert collect_column(
        inbox.feed(
            job, make_posting_version(1, "a", 1), make_posting_version(2, "a", 13)
        ),
        "sightings",
    ) == [1, 1]
    assert collect_column(
        inbox.feed(
            job, make_posting_version(3, "a", 7), make_posting_version(1, "a", 1)
        ),
        "sightings",
    ) == [3]


def test_search_counts_accumulate_across_restart(spark, tmp_path, folder, stop_once):
    facts = StreamSource(spark, tmp_path / "facts", FACTS)
    dimensions = make_warehouse(spark, dim_date=[{"id": 1, "date": TODAY}])
    saved_searches = [{"request_id": 1}, {"request_id": 2, "country": "zz"}]
    requests = make_df(spark, LISTING_REQUESTS, saved_searches)
    job_args = facts.stream, dimensions, requests, folder, TODAY
    build_job = partial(monitors.search_counts_stream, *job_args)
    job = build_job()
    facts.feed(job, {"id": 5, "date_id": 1}, {"id": 1})
    facts.put({"id": 3, "date_id": 1})
    stop_once(build_job(), "result", after_writing=True)
    result = facts.feed(job, {"id": 4, "date_id": 1})
    assert values(result, *result.columns) == [
        (1, 4, 3, 3, TODAY),
        (2, 0, 0, None, None),
    ]


def test_ingest_handles_late_pages_retries_and_fallbacks(
    spark, tmp_path, folder, monkeypatch
):
    paged = StreamSource(spark, tmp_path / "paged", PAGED_RESPONSES)
    board = StreamSource(spark, tmp_path / "board", BOARD_RESPONSES)
    job = ingest.ingest_stream(
        paged.stream, board.stream, str(tmp_path / "raw"), folder
    )

    def ingest_and_get_ids(source: StreamSource, *responses: dict) -> list[str]:
        return sorted(collect_column(source.feed(job, *responses), "id"))

    assert ingest_and_get_ids(paged, make_paged_response(2, 2, "second")) == []
    assert ingest_and_get_ids(paged, make_paged_response(5, 1, "first")) == [
        "first",
        "second",
    ]
    paged.put(make_paged_response(1, 1, "older"), make_paged_response(2, 2, "second"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(ingest, "write_feed_days")
        job.catch_up()
    assert ingest_and_get_ids(paged, make_paged_response(6, 1, "newer")) == [
        "newer",
        "second",
    ]
    assert (
        ingest_and_get_ids(paged, make_paged_response(7, 1, "failed", status=500)) == []
    )
    assert ingest_and_get_ids(board, make_board_html_response(1, "Data page")) == [
        "Data page"
    ]
    assert ingest_and_get_ids(board, make_board_json_response(2, "Data feed")) == [
        "Data feed"
    ]


def test_batch_parses_only_affected_crawls(spark, tmp_path, folder):
    paged = StreamSource(spark, tmp_path / "paged", PAGED_RESPONSES)
    board = StreamSource(spark, tmp_path / "board", BOARD_RESPONSES)
    job = ingest.ingest_stream(
        paged.stream, board.stream, str(tmp_path / "raw"), folder
    )
    paged.feed(
        job, make_paged_response(1, 1, "a"), make_paged_response(2, 1, "b", crawl_id=2)
    )
    assert sorted(
        collect_column(
            paged.feed(job, make_paged_response(3, 1, "c", crawl_id=2)), "id"
        )
    ) == ["a", "c"]
    parsed_df = spark.read.parquet(f"{folder}/records").filter("parsed_by = 1")
    assert set(collect_column(parsed_df, "crawl_id")) == {2}


def test_streams_json_array_files_including_hidden_and_nested_paths(
    spark, tmp_path, folder
):
    (landing_dir := tmp_path / "landing").mkdir()
    pipeline = stream_array_files_to_trusted(spark, str(landing_dir), folder, NOW)

    def ingest_file(name: str, text: str) -> list[tuple]:
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_text(text)
        pipeline.catch_up()
        return values(pipeline.result(), "id", "file_path")

    def to_json_array(*records: dict) -> str:
        return json.dumps(records, default=str, indent=2)

    assert ingest_file(
        "us/_a.json", to_json_array(make_posting_version(1, "a", 2))
    ) == [("a", "us/_a.json")]
    expected = [("a", "us/_a.json"), ("b", "old/us/z.json")]
    assert (
        ingest_file(
            "old/us/z.json",
            to_json_array(
                make_posting_version(2, "a", 1), make_posting_version(3, "b", 1)
            ),
        )
        == expected
    )
    # Synthetic case: a truncated file.
    assert (
        ingest_file(".cut/c.json", '[{"id": ')
        == ingest_file("ignored.log", "text")
        == expected
    )
    quarantine_df = spark.read.parquet(f"{folder}/quarantine")
    assert values(quarantine_df, "file_path", "_corrupt_record") == [
        (".cut/c.json", '[{"id": ')
    ]
