"""Column expressions over arrays of spans: structs with a `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from hirelake.functions.common import let


def span(start: Column, end: Column) -> Column:
    """Build a span struct for the half-open interval [`start`, `end`)."""
    return struct(start.alias("start"), end.alias("end"))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using `combine`.

    The stride doubles on each pass, giving O(n log n) cost. Appending one running value at a time
    would copy the array for every element.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        max_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_level), array, scan_step)

    return let(values, scan)


def merge_spans(spans: Column) -> Column:
    """Sort spans and merge those that overlap or are adjacent."""

    def merge(starts: Column, max_ends: Column) -> Column:
        new_starts = F.filter(
            starts, lambda x, i: coalesce(x > get(max_ends, i - 1), lit(True))
        )
        new_ends = F.filter(
            max_ends, lambda x, i: coalesce(x < get(starts, i + 1), lit(True))
        )
        return zip_with(new_starts, new_ends, span)

    def merge_sorted(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        endpoints = struct(
            sorted_spans["start"].alias("starts"), max_ends.alias("reach")
        )
        return let(endpoints, lambda args: merge(args["starts"], args["reach"]))

    return let(sort_array(spans), merge_sorted)


def covered_length(merged_spans: Column) -> Column:
    """Return the total length of non-overlapping spans."""
    zero = lit(0).cast("long")
    return aggregate(merged_spans, zero, lambda acc, x: acc + x["end"] - x["start"])


def replace_spans(data: Column, merged_spans: Column, replacement: str = "") -> Column:
    """Replace each span of binary `data` with `replacement`. Spans must be sorted and disjoint."""

    def splice(args: Column) -> Column:
        source, spans = args["whole"], args["cuts"]
        starts = concat(F.array(lit(0)), spans["end"])
        ends = concat(spans["start"], F.array(octet_length(source)))
        segments = zip_with(
            starts,
            ends,
            lambda start, end: source.substr(start + 1, end - start).cast("string"),
        )
        return array_join(segments, replacement).cast("binary")

    return let(struct(data.alias("whole"), merged_spans.alias("cuts")), splice)
