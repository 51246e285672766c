import math
from fractions import Fraction

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from hirelake.operators.salary_means import salary_means, salary_totals
from hirelake.schemas import DOUBLE, LONG, build_schema
from tests.support import make_df, rows

SCHEMA = build_schema(group=LONG, salary_min=DOUBLE, salary_max=DOUBLE)
NEAR_POWERS = [
    (exponent, offset) for exponent in (8, 10, 13) for offset in range(-50, 50)
]
AMOUNTS = st.integers(-(10**9), 10**9).map(
    lambda thousandths: thousandths / 1000
) | st.floats(1e-9, 1e15)


def compute_means(spark, *groups: list[tuple]) -> list[tuple]:
    records = [
        {"group": group_id, "salary_min": salary_min, "salary_max": salary_max}
        for group_id, salaries in enumerate(groups)
        for salary_min, salary_max in salaries
    ]
    totals_df = salary_totals(make_df(spark, SCHEMA, records), ["group"])
    results = rows(salary_means(totals_df, ["group"]).orderBy("group"))
    return [(row["avg_min"], row["avg_max"], row["job_count"]) for row in results]


def exact_mean(amounts: list[float]) -> float:
    mean = sum(Fraction(repr(amount)) for amount in amounts) / len(amounts)
    return math.copysign(math.floor(abs(mean) * 100 + Fraction(1, 2)) / 100, mean)


@given(st.lists(st.lists(AMOUNTS, min_size=1, max_size=4), min_size=20))
@example([[1.00, 1.01], [-1.00, -1.01], [1.005], [2.675], [1.0049999999999]])
@example(
    [[2e10, 0.01], [-0.001], [1e300, 0.03, -1e300], [0.01, -1e-300], [1.7e308, 1.7e308]]
)
@example(
    [
        [float(f"{10**exponent + n}.24"), float(f"{10**exponent + n}.25")]
        for exponent, n in NEAR_POWERS
    ]
)
def test_means_are_exact_and_round_half_away_from_zero(spark, groups):
    actual = compute_means(
        spark, *([(amount, None) for amount in amounts] for amounts in groups)
    )
    assert actual == [(exact_mean(amounts), None, len(amounts)) for amounts in groups]


def test_means_require_salary_min_and_ignore_non_finite_amounts(spark):
    salaries = [(100.0, 200.0), (101.0, None), (None, 900.0), (math.nan, math.inf)]
    assert compute_means(spark, salaries, [(math.nan, 5.0)], [(None, 1.0)]) == [
        (100.5, 200, 3),
        (None, 5, 1),
    ]


def test_means_include_very_large_amounts(spark):
    ((avg_min, avg_max, count),) = compute_means(
        spark, [(1e300, 4e19), (1e300, 4e19), (1.0, 4e19)]
    )
    assert (avg_min, avg_max, count) == (pytest.approx(2e300 / 3), 4e19, 3)
