import math
from datetime import date

from hirelake.functions.parsing import (
    format_instant,
    parse_informal_salary,
    parse_instant,
    parse_posted_date,
    parse_salary,
    utc_date,
)
from tests.support import evaluate, utc


def test_parse_salary_accepts_numeric_strings(spark):
    cases = {
        "72000": 72000.0,
        "\u00a0 72000.50\n": 72000.5,
        "7.5E4": 75000.0,
        "+.5": 0.5,
        "-3.": -3.0,
        "infinity": math.inf,
        "-INFINITY": -math.inf,
        "1e999": math.inf,
    }
    assert evaluate(spark, parse_salary, cases) == list(cases.values())
    assert all(map(math.isnan, evaluate(spark, parse_salary, ["NaN", " nan "])))


def test_parse_salary_returns_null_for_invalid_input(spark):
    texts = [
        "50k",
        "60,000",
        "€48000",
        "1d",
        "2f",
        "0x1p3",
        "inf",
        "1e",
        ".",
        "١٢",
        "",
        None,
    ]
    assert set(evaluate(spark, parse_salary, texts)) == {None}


def test_parse_informal_salary(spark):
    cases = {
        "50k": 50000,
        "72.5 K": 72500,
        "60,000": 60000,
        "€48000": 48000,
        "1 200 €": 1200,
    }
    cases |= {"R$ 1.234.567,89": 1234567.89, "$1,234.5": 1234.5}
    cases |= dict.fromkeys(["50-60k", "k", "€", "1,2345", "competitive", None])
    assert evaluate(spark, parse_informal_salary, cases) == list(cases.values())


def test_parse_instant_assumes_utc_unless_offset_is_given(spark):
    cases = {
        "2026-03-01T08:04:25.816845+00:00": "2026-03-01T08:04:25.816845",
        "2026-03-01T08:04:25.1234567891Z": "2026-03-01T08:04:25.123456",
        "2026-03-01 08:04:25,5": "2026-03-01T08:04:25.500",
        " 2026-03-01T23:30-03:00\n": "2026-03-02T02:30",
        "2026-03-01T08:00:00+0530": "2026-03-01T02:30",
        "2026-03-01T08+01": "2026-03-01T07:00",
        "2026-03-08 02:30:00": "2026-03-08T02:30",
        "2026-03-01": "2026-03-01T00:00",
    }
    assert evaluate(spark, parse_instant, cases) == list(map(utc, cases.values()))


def test_parse_instant_returns_null_for_invalid_input(spark):
    texts = [
        "2026",
        "2026-3-1",
        "08:00:00",
        "2026-02-30",
        "2026-03-01T25:00",
        "now",
        "",
        None,
    ]
    texts += [
        "2026-03-01 08:00:00 Europe/Vienna",
        "2026-03-01T08:00:00+25:00",
        "0000-01-01",
    ]
    assert set(evaluate(spark, parse_instant, texts)) == {None}


def test_format_instant_round_trips(spark):
    texts = [
        "2026-03-08T02:30:00.000001Z",
        "1969-12-31T23:59:59.5Z",
        "2026-11-01T04:00:00Z",
    ]
    round_tripped = evaluate(
        spark, lambda text: parse_instant(format_instant(parse_instant(text))), texts
    )
    assert round_tripped == evaluate(spark, parse_instant, texts)


def test_utc_date_uses_utc_day_boundaries(spark):
    texts = [
        "2026-03-01T00:00:00Z",
        "2026-03-01T23:59:59.999999Z",
        "1969-12-31T23:59:59Z",
    ]
    dates = evaluate(spark, lambda text: utc_date(parse_instant(text)), texts)
    assert dates == [date(2026, 3, 1), date(2026, 3, 1), date(1969, 12, 31)]


def test_parse_posted_date_accepts_iso_date_prefix_or_epoch_seconds(spark):
    texts = [
        "2026-03-01",
        "2026-03-01T23:30:00-03:00",
        "2026-03-019",
        "1772323200",
        "1772409599",
    ]
    assert set(evaluate(spark, parse_posted_date, texts)) == {date(2026, 3, 1)}
    assert evaluate(spark, parse_posted_date, ["86400"]) == [date(1970, 1, 2)]


def test_parse_posted_date_returns_null_for_invalid_input(spark):
    texts = [
        "2026-02-30",
        "01/03/2026",
        "1772323200000",
        "86400\n",
        "-5",
        "3 days ago",
        "",
        None,
    ]
    assert set(evaluate(spark, parse_posted_date, texts)) == {None}
