"""General-purpose column expressions."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, transform, when


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` reuses it."""
    return transform(array(value), lambda x: func(x))[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_matching_label(
    rules: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching (label, condition) rule, or `default`."""
    labels = [when(condition, label) for label, condition in rules]
    return coalesce(*labels, lit(default).cast("string"))


def is_finite(number: Column) -> Column:
    """Return true unless NaN or infinite (Spark orders NaN above infinity); null for null input."""
    return F.abs(number) < float("inf")


def is_positive_finite(number: Column) -> Column:
    """Return true if `number` is positive and finite, and so usable in salary comparisons."""
    return (number > 0) & (number < float("inf"))


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null so that aggregates skip them."""
    return when(is_finite(number), number)


def sum_or_zero(values: Column | str) -> Column:
    """Sum `values`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))
