"""Tests for report queries on small inputs with hand-calculated expected results."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from math import nan
from typing import NamedTuple

import pytest

from hirelake.queries.catalog import QUERIES
from tests.responses import make_paged_response
from tests.support import TODAY, assert_same_rows, make_raw_row, write_tables

US, UPPER_US, BR, NOWHERE = 1, 2, 3, 99
A, ALSO_A, B, BLANK, NAMELESS = 1, 2, 3, 4, 5
DIMENSIONS = {
    "dim_company": [
        {"id": n, "name": name} for n, name in enumerate(["A", "A", "B", "", None], 1)
    ],
    "dim_location": [
        {"id": US, "city": "Reno", "country": "us"},
        {"id": UPPER_US, "city": "Reno", "country": "US"},
        {"id": BR, "city": "Natal", "country": "br"},
    ],
    "dim_date": [{"id": n, "date": TODAY - timedelta(n)} for n in range(-40, 500)],
}


class Example(NamedTuple):
    """Input tables and the expected rows after filtering by `where` and selecting `columns`."""

    tables: dict
    columns: str
    expected: list[tuple]
    where: str = "true"


def march_date(day: int) -> date:
    return date(2026, 3, day)


def raw(*records: dict) -> dict:
    """Build the `raw_postings` input table, defaulting `seq` to the 1-based row position."""
    return {
        "raw_postings": [
            make_raw_row(seq) | record for seq, record in enumerate(records, 1)
        ]
    }


def make_observation(posting_id: str | None, day: int, **overrides) -> dict:
    return {"id": posting_id, "run_date": march_date(day)} | overrides


def make_fact(company_id=A, place=US, day=TODAY, pay=None, **overrides) -> dict:
    foreign_keys = {
        "company_id": company_id,
        "location_id": place,
        "date_id": day and (TODAY - day).days,
    }
    return foreign_keys | {"salary_min": pay} | overrides


def facts(*records: dict) -> dict:
    return DIMENSIONS | {
        "fact_job_postings": [r | {"id": n} for n, r in enumerate(records, 1)]
    }


def make_results_response(response_id: int, *records, **overrides) -> dict:
    return make_paged_response(
        response_id, 1, body=json.dumps({"results": records}), **overrides
    )


def make_vacancy(company: str, country: str, day: int) -> dict:
    return {
        "company": company,
        "_country": country,
        "posted_date": str(march_date(day)),
    }


JANUARY, FEBRUARY, MARCH, LAST_MARCH = *(date(2026, n, 1) for n in (1, 2, 3)), date(
    2025, 3, 1
)

RAW_EXAMPLES = {
    "dedup_latest": Example(
        raw(
            {"id": "a", "_ingested_at": "2026-03-30T23:00:00-03:00", "title": ""},
            {"id": "a", "_ingested_at": "2026-03-31T01:00:00Z", "_country": "US"},
            {"id": "a", "_ingested_at": "junk"},
            {"id": None},
            {"id": None},
            {"id": None, "seq": 5},
            {"id": ""},
            {"id": "a", "_country": None},
        ),
        "id country seq versions",
        [("a", "us", 1, 3), (None, "us", 5, 2), ("", "us", 7, 1), ("a", None, 8, 1)],
    ),
    "keyword_filter": Example(
        raw(
            {"title": "DATAbase Engineer", "tags": ["data", None]},
            {"title": "", "position": "Analyst"},
            {"title": None, "tags": ["PySpark"]},
            {"title": "Cook", "position": "Analyst", "description": "python"},
            {"title": "Dàta da", "tags": ["ta"]},
        ),
        "seq title keywords title_match",
        [
            (1, "DATAbase Engineer", ["data", "engineer"], True),
            (2, "Analyst", ["analyst"], True),
            (3, "", ["spark"], False),
        ],
    ),
    "run_summary": Example(
        raw(
            make_observation("a", 1, title=""),
            make_observation("a", 3),
            make_observation(None, 3),
            make_observation(None, 4),
            make_observation("", 4),
        ),
        "run_date landed raw_count accepted quarantined valid passed",
        [
            (march_date(1), 1, 1, 0, 1, 0, False),
            (march_date(3), 2, 3, 2, 1, 2, True),
            (march_date(4), 2, 5, 4, 1, 3, True),
        ],
    ),
    "quarantine_report": Example(
        raw(
            {},
            {},
            {"title": "", "_country": "de"},
            {"salary_max": "-1"},
            {"_source": None},
        ),
        "source row_count missing_title invalid_country negative_salary reject_rate",
        [("paged", 4, 1, 0, 1, 0.5), (None, 1, 0, 0, 0, 0.0)],
    ),
    "raw_field_profile": Example(
        raw(
            *(
                {"salary_min": text}
                for text in (None, "", "  ", "\t", "5€k", "5€k", "7")
            )
        ),
        "field row_count nulls blanks distinct_values max_length unparsed",
        [("salary_min", 7, 1, 2, 5, 3, 3), ("url", 7, 7, 0, 0, None, 0)],
        where="field IN ('salary_min', 'url')",
    ),
    "unread_salaries": Example(
        raw(
            {"salary_min": "50k", "salary_max": "50k"},
            {"salary_min": "60,000", "salary_max": "n/a"},
            {"salary_min": " 72000 ", "salary_max": " "},
        ),
        "text occurrences amount",
        [("50k", 2, 50_000.0), ("60,000", 1, 60_000.0), ("n/a", 1, None)],
    ),
    "id_collision_audit": Example(
        raw(
            *(
                make_observation("a", day, url=url)
                for day, url in ((1, "x"), (5, "X"), (2, ""))
            ),
            *(
                make_observation("b", 1, url="x", company=name)
                for name in ("A", "", None)
            ),
            *(make_observation("", 1, company=name) for name in "AB"),
        ),
        "id cause records urls companies first_run last_run",
        [
            ("a", "reused_id", 3, 2, 0, march_date(1), march_date(5)),
            ("", "missing_id", 2, 0, 2, march_date(1), march_date(1)),
        ],
    ),
    "late_arrival_profile": Example(
        raw(
            *(
                {"_ingested_at": timestamp}
                for timestamp in ("2026-03-31T22:00-03:00", "2026-03-28", "junk")
            ),
            *({"id": "a", "seq": seq} for seq in (4, 5, 5)),
        ),
        "lag_days records share_within",
        [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0), (None, 1, None)],
    ),
    "feed_volume_alerts": Example(
        raw(
            *(
                make_observation("a", day)
                for day, row_count in enumerate(
                    [4, 4, 4, 4, 4, 4, 20, 2, 8, 1, 9, 0, 4], 1
                )
                for _ in range(row_count)
            )
        ),
        "landed baseline alert",
        [
            (20, None, "ok"),
            (2, 4, "ok"),
            (8, 4, "ok"),
            (1, 4, "low"),
            (9, 4, "high"),
            (0, 4, "silent"),
        ],
        where="feed = 'us' AND day(run_date) BETWEEN 7 AND 12",
    ),
    "open_postings_daily": Example(
        raw(
            make_observation("a", 1),
            make_observation("a", 3),
            make_observation("b", 2, title=""),
            make_observation("c", 6),
            make_observation("", 4),
        ),
        "open_date open_count first_seen last_seen",
        [
            (march_date(1), 1, 1, 0),
            (march_date(2), 2, 1, 1),
            (march_date(3), 1, 0, 1),
            (march_date(6), 1, 1, 1),
        ],
    ),
    "listing_survival": Example(
        raw(
            make_observation("a", 23),
            make_observation("b", 24),
            make_observation("c", 1),
            make_observation("c", 3),
            make_observation("d", 20),
            make_observation("d", 29),
        ),
        "duration_days at_risk ended censored survival",
        [(1, 4, 1, 1, 0.75), (3, 2, 1, 0, 0.375), (10, 1, 0, 1, 0.375)],
    ),
    "cross_feed_matches": Example(
        raw(
            make_vacancy("Big  Co", "remote", 16),
            *(make_vacancy(" big co", "gb", day) for day in (1, 30, 2, 31)),
            *(make_vacancy("", country, 16) for country in ("remote", "us")),
        ),
        "board_seq matches paged_seq paged_country day_gap",
        [(1, 2, 3, "gb", 14)],
    ),
    "tag_demand_weekly": Example(
        raw(
            {"posted_date": "2026-03-08", "tags": ["SQL ", "sql", "", None]},
            {"posted_date": "2026-03-09", "tags": ["sql", "r"]},
            {"posted_date": "2026-03-15", "tags": ["r"]},
            {"posted_date": "2026-03-10", "tags": [" "]},
            {"posted_date": "2026-03-23", "tags": ["r"]},
        ),
        "week_start tag postings share previous_postings",
        [
            (march_date(2), "sql", 1, 1.0, 0),
            (march_date(9), "sql", 1, 0.5, 1),
            (march_date(9), "r", 2, 1.0, 0),
            (march_date(23), "r", 1, 1.0, 0),
        ],
    ),
    "tag_salaries": Example(
        raw(
            *({"salary_min": pay, "tags": ["R", "r"]} for pay in ("300", "500", "0")),
            *({"salary_min": pay} for pay in ("50", "100")),
        ),
        "tag postings median_usd premium",
        [("r", 2, 400.0, 2.0)],
    ),
    "frequent_tag_sets": Example(
        raw(*({"tags": list(tags)} for tags in ("abc", "CBA", "ad", "e", ""))),
        "tags postings support lift",
        [
            (["a", "b"], 2, 0.5, 4 / 3),
            (["a", "c"], 2, 0.5, 4 / 3),
            (["b", "c"], 2, 0.5, 2.0),
            (["a", "b", "c"], 2, 0.5, 8 / 3),
        ],
    ),
    "skill_mentions": Example(
        raw(
            {"tags": ["C++", "c", "big data"], "description": "<b>C++</b>, c++"},
            {"description": "BIG DATA_in c"},
            {"description": "éc c2 big  data"},
            {},
        ),
        "tag postings untagged share",
        [("c++", 1, 0, 0.25), ("c", 2, 1, 0.5), ("big data", 1, 1, 0.25)],
    ),
}
FEED_EXAMPLES = {
    "paged_feed_health": Example(
        {
            "paged_responses": [
                *(make_paged_response(page, page, "a", "b") for page in (1, 2, 3, 5)),
                make_paged_response(6, 2, "a", status=400),
                make_paged_response(7, 1, crawl_id=2),
                make_paged_response(8, 1, crawl_id=3, body="[]"),
                make_paged_response(9, 1, "a", crawl_id=4, status=None),
                make_paged_response(10, 2, "a", crawl_id=5),
                *(
                    make_paged_response(10 + n, n, "a", crawl_id=6, status=399)
                    for n in (1, 2, 3, 4)
                ),
            ]
        },
        "crawl_id stop_reason pages_kept pages_lost records attempts",
        [
            (1, "http", 1, 1, 2, 5),
            (2, "empty", 0, 0, 0, 1),
            (3, "unparseable", 0, 0, 0, 1),
            (4, "transport", 0, 0, 0, 1),
            (5, "missing", 0, 1, 0, 1),
            (6, "page_cap", 4, 0, 4, 4),
        ],
    ),
    "feed_schema_drift": Example(
        {
            "paged_responses": [
                make_results_response(
                    1, {"id": 1}, {"id": "1", "ID": None}, 7, run_date=march_date(1)
                ),
                *[make_results_response(2, {"id": 1.5}, {})] * 2,
                make_results_response(3, {"lost": True}, status=500),
            ]
        },
        "field json_type records share first_seen last_seen",
        [
            ("id", "number", 2, 0.5, march_date(1), TODAY),
            ("id", "string", 1, 0.25, march_date(1), march_date(1)),
            ("ID", "null", 1, 0.25, march_date(1), march_date(1)),
        ],
    ),
}
WAREHOUSE_EXAMPLES = {
    "salary_outliers": Example(
        facts(
            *(make_fact(pay=pay) for pay in (29.0, 30.0, 270.0, 271.0, nan)),
            make_fact(place=UPPER_US, pay=90.0, salary_max=89.0),
            make_fact(place=BR, pay=0.0),
        ),
        "job_id peer_median issue",
        [
            (1, 90.0, "low"),
            (4, 90.0, "high"),
            (6, 90.0, "swapped"),
            (7, None, "not_positive"),
        ],
    ),
    "salary_corrections": Example(
        facts(
            *(make_fact(pay=pay) for pay in (30.0, 5000.0, 600_000.0, 217_100.0)),
            make_fact(pay=64_300.0, salary_max=50_000.0),
        ),
        "job_id correction yearly_min yearly_max",
        [
            (1, "hourly", 62_400.0, None),
            (2, "monthly", 60_000.0, None),
            (3, "tenfold", 60_000.0, None),
            (5, "swapped", 50_000.0, 64_300.0),
        ],
    ),
    "reloaded_facts": Example(
        facts(
            make_fact(pay=nan),
            make_fact(ALSO_A, pay=nan),
            make_fact(pay=nan),
            make_fact(),
            make_fact(pay=nan),
        ),
        "job_id original_id copies",
        [(3, 1, 3), (5, 1, 3)],
    ),
    "top_companies_by_country": Example(
        facts(
            make_fact(B),
            make_fact(A, UPPER_US),
            make_fact(ALSO_A, NOWHERE),
            make_fact(BLANK, BR),
            make_fact(NAMELESS),
        ),
        "country row_no company job_count share",
        [
            ("us", 1, "A", 1, 0.5),
            ("us", 2, "B", 1, 0.5),
            ("br", 1, "", 1, 1.0),
            (None, 1, "A", 2, 0.5),
            (None, 2, "", 1, 0.25),
            (None, 3, "B", 1, 0.25),
        ],
    ),
    "company_profiles": Example(
        facts(
            make_fact(A, US, march_date(2), 100.0, title="b", is_remote=True),
            make_fact(ALSO_A, BR, march_date(1), 1000.0, title="B"),
            make_fact(A, UPPER_US, date(2026, 1, 31), 0.0),
            make_fact(A, NOWHERE, date(2026, 1, 30)),
            make_fact(BLANK, day=None),
        ),
        "company job_count remote_count countries last_posted recent_count prior_count "
        "median_min_usd top_title",
        [
            ("A", 4, 1, 2, march_date(2), 1, 2, 150.0, "B"),
            ("", 1, 0, 1, None, 0, 0, None, None),
        ],
    ),
    "city_concentration": Example(
        facts(
            make_fact(B),
            make_fact(B),
            make_fact(A),
            make_fact(ALSO_A, UPPER_US),
            make_fact(BLANK),
            make_fact(NAMELESS, BR),
        ),
        "country city job_count companies concentration top_company top_share",
        [("us", "Reno", 5, 3, 0.36, "A", 0.4)],
    ),
    "company_cohorts": Example(
        facts(
            *(make_fact(company_id, day=date(2026, 1, 31)) for company_id in (A, B)),
            *(make_fact(company_id, day=MARCH) for company_id in (A, ALSO_A, BLANK)),
            make_fact(B, day=date(2026, 4, 1)),
        ),
        "cohort_month months_since job_count active_companies cohort_size retention",
        [
            (JANUARY, 0, 2, 2, 2, 1.0),
            (JANUARY, 2, 2, 1, 2, 0.5),
            (MARCH, 0, 1, 1, 1, 1.0),
        ],
    ),
    "posting_trends_rolling": Example(
        facts(*(make_fact(day=date(2025, 3, day)) for day in (17, 18, 25, 31))),
        "posted_date job_count mean_7d week_ratio",
        [
            (date(2025, 3, 31), 1, 2 / 7, 2.0),
            (date(2025, 4, 1), 0, 1 / 7, 1.0),
            (TODAY, 0, 0.0, None),
        ],
        where="posted_date NOT BETWEEN '2025-04-02' AND '2026-03-30'",
    ),
    "salary_cube": Example(
        facts(
            make_fact(place=BR, pay=1000.0, salary_max=2000.0),
            make_fact(place=NOWHERE, pay=100.0),
            make_fact(place=NOWHERE, pay=nan, salary_max=9.0),
        ),
        "any_country country job_count salaried avg_min_usd avg_max_usd",
        [
            (True, None, 3, 2, 150.0, 400.0),
            (False, "br", 1, 1, 200.0, 400.0),
            (False, None, 2, 1, 100.0, None),
        ],
        where="any_seniority AND NOT any_remote",
    ),
    "salary_usd_comparison": Example(
        raw(
            *({"salary_min": pay} for pay in ("100", "200", "600", "0")),
            {"salary_min": "500", "_country": "br"},
        ),
        "country postings mean_usd p25_usd median_usd p75_usd pay_index",
        [
            ("us", 3, 300.0, 150.0, 200.0, 400.0, 4 / 3),
            ("br", 1, 100.0, 100.0, 100.0, 100.0, 2 / 3),
        ],
    ),
    "salary_standing": Example(
        facts(
            *(make_fact(pay=pay) for pay in (5.0, 9.0, 9.0, 0.0)),
            make_fact(pay=1.0, seniority="mid"),
        ),
        "job_id peers paid_less standing",
        [(1, 3, 0, 0.0), (2, 3, 1, 0.5), (3, 3, 1, 0.5), (5, 1, 0, 0.0)],
    ),
    "remote_share_monthly": Example(
        facts(
            *(make_fact(pay=pay, is_remote=True) for pay in (100.0, 200.0, 0.0)),
            make_fact(place=UPPER_US, day=MARCH, pay=50.0, is_remote=False),
            make_fact(place=NOWHERE, pay=7.0),
            make_fact(day=None),
        ),
        "country month_start job_count remote_count onsite_count remote_share pay_ratio",
        [("us", MARCH, 4, 3, 1, 0.75, 3.0), (None, MARCH, 1, 0, 0, None, None)],
    ),
    "pay_growth_monthly": Example(
        facts(
            make_fact(day=LAST_MARCH, pay=50.0, title="Cook"),
            make_fact(day=FEBRUARY, pay=100.0, title="Cook"),
            *(make_fact(pay=pay, title="COOK") for pay in (100.0, 140.0)),
            *(make_fact(day=day, pay=10.0, title="Chef") for day in (FEBRUARY, MARCH)),
            make_fact(pay=9000.0, title="Cook", seniority="senior"),
        ),
        "month_start job_count month_matches month_ratio year_matches year_ratio",
        [
            (LAST_MARCH, 1, 0, None, 0, None),
            (FEBRUARY, 2, 0, None, 0, None),
            (MARCH, 4, 2, 1.1, 1, 2.4),
        ],
    ),
}
EXAMPLES = RAW_EXAMPLES | FEED_EXAMPLES | WAREHOUSE_EXAMPLES


def check(spark, folder, name: str) -> None:
    tables, columns, expected, predicate = EXAMPLES[name]
    actual_df = QUERIES[name](spark, write_tables(folder, **tables)).filter(predicate)
    column_names = columns.split()
    assert_same_rows(
        actual_df.select(column_names),
        [dict(zip(column_names, row, strict=True)) for row in expected],
    )


@pytest.fixture(scope="module")
def checks(spark, tmp_path_factory) -> dict:
    """Run the examples concurrently, since each is too small to saturate Spark."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, tmp_path_factory.mktemp(name), name)
            for name in EXAMPLES
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(checks, name):
    checks[name].result()
