"""Small edge-case tables, skewed so one posting ID and one company cover a third of their rows.

All data is synthetic, including the malformed JSON and HTML.
"""

import json
import random
from datetime import date, timedelta

from tests.support import TODAY, utc

NAN, INF = float("nan"), float("inf")

TITLES = [
    *["Data Engineer", "Senior Data Engineer", " data  ENGINEER ", "Jr Analyst", "SRE"]
    * 3,
    *(
        "Senior Associate",
        "Analista Sênior",
        "Mid\nlevel Intern",
        "Mid-Level Cook",
        "分析師",
    ),
    *(" QA ", "\tQA", "🚀🚀", "", "   ", None),
]
COMPANIES = ["Acme", "Acme", "acme ", "Zeta & Söhne", "Ｚeta", "🚀 Labs", "", " ", None]
LOCATIONS = ["Wien", "Wien", "Work from ANYWHERE", "Not remote", "", None]
COUNTRIES = [
    "us",
    "us",
    "remote",
    "remote",
    "US",
    "gb",
    "br",
    "at",
    "de",
    "FR",
    " us",
    "",
    None,
]
SALARY_TEXTS = [
    *(
        "1.00",
        "1.01",
        "50000",
        "72000.5",
        "90000",
        "123456.78",
        " 72000 ",
        "\t8e4\n",
        "+.5",
        "7.",
    ),
    *(
        "0",
        "-0",
        "-1",
        "NaN",
        "nan",
        "Infinity",
        "-INFINITY",
        "inf",
        "1d",
        "0x10",
        "1_000",
        "50k",
    ),
    *("", None, None, None),
]
DESCRIPTIONS = [
    "We use C++, c# and SQL.",
    "mysql, nosql and c++11 only; machine  learning",
    "Machine Learning with <b>Python</b>\n- data viz\n- ++ bonus",
    "análise de dados, データ and sql2 .net asp.net",
    "filler " * 9000 + "python",
    "",
    None,
]
TAGS = [
    "sql",
    "SQL",
    " python ",
    "c++",
    "c#",
    "machine learning",
    "learning",
    ".net",
    "++",
]
TAGS += ["análise", "データ", "data viz", "", " ", None]
POSTED_DATE_TEXTS = [
    *(
        "2026-03-01",
        "2026-03-02T23:30:00-03:00",
        "2026-03-15",
        "2026-03-16 later",
        "2026-03-30",
    ),
    *(
        "2025-03-30",
        "2025-03-31",
        "2026-04-20",
        "1500-03-01",
        "1772323200",
        "86400",
        "0",
    ),
    *(
        "99999999999",
        "1772323200000",
        "2026-02-30",
        "2026-3-1",
        " 2026-03-01",
        "-5",
        "",
        None,
    ),
]
TIMESTAMP_FORMATS = [
    *["%Y-%m-%dT%H:%M:%S.%f+00:00"] * 4,
    *("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S", " %Y-%m-%dT%H:%M-03:00 ", "%Y-%m-%d"),
    *(
        "%Y-%m-%dT%H:%M:%S+0530",
        "1969-12-31T23:%M:00Z",
        "%Y-13-01",
        "%Y",
        "unknown",
        "",
        None,
    ),
]
SENIORITY_LEVELS = ["junior", "mid", "senior", "senior", "Senior", "", None]
AMOUNTS = [1.0, 1.01, 25.0, 40e3, 60e3, 60e3, 100e3, 123456.78, 150e3, 2e6]
AMOUNTS += [0.0, -5.0, NAN, INF, None]
STATUSES = [200] * 12 + [304, 400, 500, None]
MALFORMED_BODIES = [
    None,
    "",
    "null",
    '"text"',
    "<html>Gone</html>",
    '{"results": [{"id": 1}]} x',
]
MALFORMED_BODIES += [
    '[{"id": 1}] ]',
    '[{"id": 1}, {"id"',
    "{'results': [{'id': 1}]}",
    "[]",
    "{}",
]
INVALID_ELEMENTS = [
    7,
    None,
    "id",
    '{"id": 5, "position": "Data text"}',
    [{"id": 6}],
    True,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    return {
        "raw_postings": _with_duplicates(
            rng, [_random_raw_posting(rng, seq) for seq in range(600)]
        ),
        "raw_files": _random_raw_files(rng),
        "paged_responses": _with_duplicates(
            rng, [_random_paged_response(rng, n) for n in range(150)]
        ),
        "board_responses": _with_duplicates(
            rng, [_random_board_response(rng, n) for n in range(90)]
        ),
        "fact_job_postings": [_random_fact(rng, n) for n in range(-100, 1100)],
        "dim_company": [
            {"id": n, "name": name} for n, name in enumerate([*COMPANIES, "Unused"])
        ],
        "dim_location": [
            {"id": n, "city": rng.choice(LOCATIONS), "country": country}
            for n, country in enumerate(COUNTRIES)
        ],
        "dim_date": [{"id": n, "date": day} for n, day in enumerate(_dates())],
        "listing_requests": [_random_request(rng, n) for n in range(80)],
    }


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    all_records = records + rng.sample(records, len(records) // 10)
    return rng.sample(all_records, len(all_records))


def _random_tags(rng: random.Random) -> list | None:
    return rng.choice([None, rng.choices(TAGS, k=rng.randrange(6))])


def _random_raw_posting(rng: random.Random, seq: int) -> dict:
    ingested_at = utc("2026-03-31T08:00") - timedelta(
        days=rng.choice([0, 1, 3, 7, 14, 22, 40]),
        minutes=rng.choice([0, 0, 5, 10, 20, 70]),
    )
    timestamp_format = rng.choice(TIMESTAMP_FORMATS)
    is_hot_key = seq % 3 == 0
    return {
        "seq": seq - 50,
        "run_date": TODAY
        - timedelta(rng.choice([-2, 0, 1, 2, 4, 6, 7, 8, 12, 30, 31, 32, 45])),
        "id": (
            "hot" if is_hot_key else rng.choice([None, "", " ", *map(str, range(30))])
        ),
        "title": rng.choice(TITLES),
        "position": rng.choice([None, None, "", "Data Analyst"]),
        "company": rng.choice(COMPANIES),
        "location": rng.choice(LOCATIONS),
        "country": rng.choice(COUNTRIES),
        "salary_min": rng.choice(SALARY_TEXTS),
        "salary_max": rng.choice(SALARY_TEXTS),
        "description": rng.choice(DESCRIPTIONS),
        "tags": _random_tags(rng),
        "url": rng.choice([None, "", f"https://jobs.example/{rng.randrange(200)}"]),
        "posted_date": rng.choice(POSTED_DATE_TEXTS),
        "_ingested_at": timestamp_format and ingested_at.strftime(timestamp_format),
        "_country": "us" if is_hot_key else rng.choice(COUNTRIES),
        "_source": rng.choice(["paged", "board", None]),
    }


def _random_feed_record(rng: random.Random, **fields) -> dict:
    record = {
        "id": rng.choice([None, "", 7, "7", rng.randrange(40), 2.5, True]),
        "title": rng.choice(TITLES),
        "salary_min": rng.choice(
            [None, 50000, 72000.0, 12345678.5, "1.5E7", "n/a", -1, "NaN"]
        ),
        "salary_max": rng.choice([None, 90000, 0.25, ""]),
        "description": rng.choice(
            [*DESCRIPTIONS[:4], '{"braces": "{"}', {"html": [1, "é"]}, None]
        ),
        "url": rng.choice([None, "https://jobs.example/1"]),
        "Extra.Key": rng.choice([1, "1", [], {}, False, None]),
        **fields,
    }
    return {key: value for key, value in record.items() if rng.random() < 0.9}


def _random_array(rng: random.Random, make_record) -> list:
    count = rng.choice([1, 3, 6])
    return [
        rng.choice(INVALID_ELEMENTS) if rng.random() < 0.2 else make_record()
        for _ in range(count)
    ]


def _random_body(rng: random.Random, payload, malformed_rate: float) -> str | None:
    if rng.random() < malformed_rate:
        return rng.choice(MALFORMED_BODIES)
    return json.dumps(
        payload, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
    )


def _random_response(rng: random.Random, response_id: int, crawls: int) -> dict:
    return {
        "response_id": response_id,
        "run_date": TODAY - timedelta(rng.randrange(3)),
        "crawl_id": rng.randrange(crawls),
        "status": rng.choice(STATUSES),
        "fetched_at": utc("2026-03-08T06:00")
        + timedelta(seconds=rng.choice([0, 0.25, 60])),
    }


def _random_paged_response(rng: random.Random, response_id: int) -> dict:
    def make_record() -> dict:
        company = rng.choice(
            [{"name": rng.choice(COMPANIES)}] * 4 + ["Acme", [{"name": "A"}], {}]
        )
        location = {"name": rng.choice([*LOCATIONS, 1010]), "area": ["AT"]}
        return _random_feed_record(
            rng,
            company=company,
            location=location,
            created=rng.choice(POSTED_DATE_TEXTS),
        )

    results = rng.choice(
        [_random_array(rng, make_record)] * 20 + [[], None, {"id": 1}, '[{"id": 1}]']
    )
    return {
        **_random_response(rng, response_id, crawls=2),
        "country": rng.choice(["us", "us", "us", "gb", "gb", "br", "US", "de"]),
        "page": rng.choice([1, 1, 2, 2, 3, 3, 4, 4, 5, 0]),
        "body": _random_body(rng, {"count": 9, "results": results}, 0.1),
    }


def _random_board_response(rng: random.Random, response_id: int) -> dict:
    def make_record() -> dict:
        return _random_feed_record(
            rng,
            position=rng.choice(TITLES),
            company=rng.choice(COMPANIES),
            tags=rng.choice(
                [_random_tags(rng), _random_tags(rng), "python", [1, {"a": 1}]]
            ),
            date=rng.choice([*POSTED_DATE_TEXTS, 1772323200]),
        )

    def make_listing_html(listing_id: int) -> str:
        title = rng.choice(
            ["Data <b>Engineer</b>", " Cook ", "BI Analyst&nbsp;", "R&amp;D Data"]
        )
        company = rng.choice(["", '<h3 class="firm" itemprop="name"> A &amp; B</h3>'])
        tags = '<a class="tag small"><span>sql</span></a>' * rng.randrange(3)
        css_class = rng.choice(["job", "job", "hot job", "jobless"])
        return (
            f"<TR class='{css_class}' data-id='{listing_id}' data-url='/j?a=1&amp;b={listing_id}'><td>"
            f'<h2 itemprop="title">{title}</h2><br>{company}{tags}<p>Apply</td></TR>'
        )

    body_format = rng.choice(["json", "json", "json", "html", "html", "JSON"])
    body = _random_body(rng, [{"notice": "x"}, *_random_array(rng, make_record)], 0.3)
    if body_format == "html":
        body = rng.choice(
            [f"<table>{''.join(map(make_listing_html, range(4)))}</table>"] * 6
            + [None, "{}"]
        )
    return {
        **_random_response(rng, response_id, crawls=12),
        "format": body_format,
        "body": body,
    }


def _random_raw_files(rng: random.Random) -> list[dict]:
    def make_record() -> dict:
        return _random_feed_record(
            rng,
            tags=rng.choice([_random_tags(rng), [], "python"]),
            _country=rng.choice(COUNTRIES),
            _ingested_at=rng.choice(["2026-03-30T08:00:00Z", "2026-03-31", None]),
        )

    directories = [
        "",
        "us/",
        "archive/us/",
        "a b+c%20/",
        "_hidden/",
        "007/",
        "x=1/",
        "we:ird [*]~/",
    ]
    name_templates = ["2026-03-30_{}.json"] * 3
    name_templates += ["2026-02-30_{}.json", ".{}.json", "{}.json.tmp", "{}.JSON"]
    bodies = [body for body in MALFORMED_BODIES if body is not None]
    bodies += [" \n", '[{"id": 1}, 2]', "[null]"]
    bodies += [
        json.dumps([make_record() for _ in range(4)], indent=2) for _ in range(25)
    ]
    return [
        {
            "file_path": rng.choice(directories) + rng.choice(name_templates).format(n),
            "body": body,
        }
        for n, body in enumerate(
            [*bodies, json.dumps(make_record(), ensure_ascii=False)]
        )
    ]


def _dates() -> list[date | None]:
    days_ago = [
        -5,
        0,
        0,
        1,
        6,
        7,
        13,
        14,
        29,
        30,
        31,
        59,
        60,
        95,
        120,
        200,
        365,
        366,
        378,
        379,
    ]
    return [*(TODAY - timedelta(days) for days in days_ago), None]


def _random_fact(rng: random.Random, seq: int) -> dict:
    def random_foreign_key(dim_size: int) -> int | None:
        return rng.choice([*range(dim_size), None, 999])

    return {
        "id": seq * 10**15 + seq if seq % 7 == 0 else seq,
        "title": rng.choice(TITLES),
        "seniority": rng.choice(SENIORITY_LEVELS),
        "is_remote": rng.choice([True, False, False, None]),
        "salary_min": rng.choice(AMOUNTS),
        "salary_max": rng.choice(AMOUNTS),
        "company_id": 0 if seq % 3 == 0 else random_foreign_key(len(COMPANIES)),
        "location_id": random_foreign_key(len(COUNTRIES)),
        "date_id": random_foreign_key(len(_dates())),
    }


def _random_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "country": rng.choice([None, None, "", "US", "gb", " us", "zz"]),
        "seniority": rng.choice([None, None, "", "Senior", "mid"]),
        "salary_min": rng.choice([None, None, None, 0.0, 60e3, -INF, INF, NAN]),
        "is_remote": rng.choice([None, None, True, False]),
        "page_limit": rng.choice([None, 0, 1, 25, 25, 500, 501, -1]),
        "page_offset": rng.choice([None, 0, 3, 3, 150, 1150, 2**31 - 1, -1]),
    }
