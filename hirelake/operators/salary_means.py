"""Compute mean salaries that are exact to the cent.

Floating-point sums depend on the order of addition, which makes rounded means nondeterministic
and retractions of revised salaries inexact. Each salary's decimal representation is therefore
split into an integer and a power of ten, and the integers are summed per power. These totals can
be merged, or retracted with negative weights, without losing precision at any magnitude.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    lit,
    octet_length,
    replace,
    split_part,
    struct,
    substring_index,
    when,
)

from hirelake.functions.common import finite, sum_or_zero
from hirelake.schemas import DOUBLE

_BOUNDS = ("min", "max")
MEASURES = ("job_count", "digits_min", "digits_max")


def salary_totals(
    postings: DataFrame, group_cols: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Sum the additive `MEASURES` of postings with a `salary_min`. A weight of -1 retracts a row.

    Each group has one row per pair of powers of ten; the power is null if the amount is missing.
    """
    weight = lit(1) if weight is None else weight
    keys = list(group_cols)
    measures = [F.sum(weight).alias("job_count")]
    for bound in _BOUNDS:
        digits, power = _decimal_parts(finite(col(f"salary_{bound}")))
        keys.append(power.alias(f"power_{bound}"))
        measures.append(sum_or_zero(digits * weight).alias(f"digits_{bound}"))
    return postings.filter(col("salary_min").isNotNull()).groupBy(*keys).agg(*measures)


def salary_means(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute `avg_min` and `avg_max` (finite salaries, 2 decimals) and `job_count` per group."""

    # A sum over all powers can have hundreds of digits, exceeding Spark's numeric precision.
    @arrow_udf(DOUBLE)
    def rounded_means(terms: pa.Array) -> pa.Array:
        return pa.array(map(_rounded_mean, terms.to_pylist()), pa.float64())

    def mean(bound: str) -> Column:
        term = struct(f"digits_{bound}", f"power_{bound}", "job_count")
        return rounded_means(collect_list(term)).alias(f"avg_{bound}")

    return totals.groupBy(*group_cols).agg(
        *map(mean, _BOUNDS), F.sum("job_count").alias("job_count")
    )


def _decimal_parts(amount: Column) -> tuple[Column, Column]:
    """Split a double's string form (e.g. 72000.5 or 1.25E12) into digits and a power of ten."""
    mantissa, exponent = (
        split_part(amount.cast("string"), lit("E"), lit(n)) for n in (1, 2)
    )
    scale = octet_length(substring_index(mantissa, ".", -1))
    digits = replace(mantissa, lit(".")).cast("long").cast("decimal(26)")
    return digits, when(exponent == "", 0).otherwise(exponent.cast("int")) - scale


def _rounded_mean(terms: list[dict]) -> float | None:
    """Return the mean to the nearest cent, rounding half away from zero."""
    total, count = Fraction(0), 0
    for digits, power, job_count in map(dict.values, terms):
        if power is not None:
            total = total + int(digits) * Fraction(10) ** power
            count = count + job_count
    if not count:
        return None
    cents = math.floor(abs(total) / count * 100 + Fraction(1, 2))
    return (cents if total > 0 else -cents) / 100
