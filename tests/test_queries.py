"""Tests that queries match their reference SQL and handle empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from hirelake.analytics import skills
from hirelake.operators import joins
from hirelake.plans.curate import NoValidPostings
from hirelake.queries import load_sql
from hirelake.queries.catalog import QUERIES
from hirelake.sources import batch_tables, buckets
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("hirelake.queries") / "sql" / f"{name}.sql").is_file()
]
CASES = [
    *(
        (tables, name)
        for tables in ("odd_dir", "sample_dir")
        for name in QUERIES_WITH_SQL
    ),
    *(("empty_dir", name) for name in QUERIES),
]
EMPTY_INPUT_ERRORS = {
    "curate": NoValidPostings,
    "daily_run": NoValidPostings,
    "predict_salary": ValueError,
    "curate_raw_folder": FileNotFoundError,
    "carry_extra_fields": FileNotFoundError,
    "raw_json_scan": FileNotFoundError,
    "compact_raw_files": FileNotFoundError,
}


def check(spark, folder: str, tables: str, name: str) -> None:
    if tables == "empty_dir" and name in EMPTY_INPUT_ERRORS:
        with pytest.raises(EMPTY_INPUT_ERRORS[name]):
            QUERIES[name](spark, folder)
    elif name in QUERIES_WITH_SQL:
        assert_matches_sql(QUERIES[name](spark, folder), folder, load_sql(name))
    else:
        expected_count = 4 if name == "warehouse_database_sync" else 0
        assert len(QUERIES[name](spark, folder).collect()) == expected_count


@pytest.fixture(scope="module")
def outcomes(request, spark) -> dict:
    """Run the selected cases concurrently, since each is too small to saturate Spark."""
    selected = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            (tables, name): pool.submit(
                check, spark, request.getfixturevalue(tables), tables, name
            )
            for tables, name in cases
        }


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_result(outcomes, tables, name):
    outcomes[tables, name].result()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "skill_mentions",
        "export_listing_pages",
        "company_profiles",
        "stream_listing_spells",
    ],
)
def test_large_table_plans_match_reference_sql(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr(skills, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HASHES", 0)
    monkeypatch.setattr(batch_tables, "MERGE_FACTOR", 2)
    monkeypatch.setattr(batch_tables, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 50)
    assert_matches_sql(QUERIES[name](spark, odd_dir), odd_dir, load_sql(name))
