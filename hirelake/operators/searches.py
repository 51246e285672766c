"""Evaluate saved listing requests in one batch, without cross-joining facts and requests.

Facts are pre-aggregated into cells: groups of rows that match exactly the same requests. Requests
are joined to the cell counts, and only the few facts near a requested page are ranked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    get,
    lit,
    lower,
    nullif,
    row_number,
    sort_array,
    split,
    struct,
    when,
)

from hirelake.config import DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE
from hirelake.functions.common import all_of, first_matching_label
from hirelake.operators.ranking import build_range_bucketizer, with_slice_offsets
from hirelake.operators.star import LISTING_COLUMNS, Warehouse
from hirelake.sources.scratch import materialize

# Equality filter columns; the remaining filter is a lower bound on `salary_min`.
SEGMENT_KEY = ("country", "seniority", "is_remote")
CELL_KEY = (*SEGMENT_KEY, "salary_min")


def normalize_search_filters(requests: DataFrame) -> DataFrame:
    """Rename each filter to `wanted_<column>`, lowercasing strings and using null when unset."""
    filters = {name: col(name) for name in CELL_KEY}
    filters |= {name: nullif(lower(name), lit("")) for name in ("country", "seniority")}
    return requests.withColumns(
        {f"wanted_{name}": filters[name] for name in CELL_KEY}
    ).drop(*CELL_KEY)


def cell_columns(searches: DataFrame) -> list[Column]:
    """Build the `CELL_KEY` columns, which determine the `searches` that a posting matches."""
    values = {**_segment_values(), "salary_min": _salary_bucket(searches)}
    return [value.alias(name) for name, value in values.items()]


def match_cells(cells: DataFrame, searches: DataFrame) -> DataFrame:
    """Equi-join cells to matching searches by exploding each into at most 8 filter combinations."""
    for name in SEGMENT_KEY:
        value_or_wildcard = array_distinct(array(col(name), lit(None)))
        cells = cells.withColumn(name, explode(value_or_wildcard))
    segment_conditions = [
        col(name).eqNullSafe(col(f"wanted_{name}")) for name in SEGMENT_KEY
    ]
    return cells.join(searches, [*segment_conditions, _meets_min_salary()]).drop(
        *CELL_KEY
    )


def select_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return invalid requests with their rejection `reason`."""
    return requests.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def serve_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Return the result page for each valid request, matching the output of `list_jobs`."""
    searches = normalize_search_filters(
        requests.filter(_rejection_reason().isNull())
    ).fillna({"page_limit": DEFAULT_PAGE_SIZE, "page_offset": 0})
    page_start = col("page_offset").cast("long")
    page_end = page_start + col("page_limit")

    # Partition the listing by date and id range to keep slices small even when dates are skewed.
    bucketizer = build_range_bucketizer(warehouse.postings(), "job_id", "id_band")
    postings = bucketizer.transform(warehouse.postings("location", "date"))
    postings = postings.withColumn("slice", struct("posted_date", "id_band"))
    cells = postings.groupBy("slice", *cell_columns(searches)).count()
    slice_sizes = (
        match_cells(cells, searches)
        .groupBy(*searches.columns, col("slice").alias("wanted_slice"))
        .agg(F.sum("count").alias("slice_size"))
    )
    listing_order = [
        desc_nulls_first("wanted_slice.posted_date"),
        "wanted_slice.id_band",
    ]
    page_slices = materialize(
        with_slice_offsets(slice_sizes, ["request_id"], listing_order)
        .filter(col("slice_start") < page_end)
        .filter(col("slice_start") + col("slice_size") > page_start)
    )

    in_segment = all_of(
        col(f"wanted_{name}").isNull() | (value == col(f"wanted_{name}"))
        for name, value in _segment_values().items()
    )
    in_slice = col("slice") == col("wanted_slice")
    rank_in_slice = row_number().over(
        Window.partitionBy("request_id", "slice").orderBy("job_id")
    )
    pages = (
        postings.join(page_slices, in_slice & in_segment & _meets_min_salary())
        .withColumn("row_no", col("slice_start") + rank_in_slice)
        .filter(col("row_no").between(page_start + 1, page_end))
    )
    return warehouse.attach(pages, "company").select(
        "request_id", "row_no", *LISTING_COLUMNS
    )


def _segment_values() -> dict[str, Column]:
    """Return a posting's segment columns for comparison, lowercasing only `country`."""
    return {
        name: lower(name) if name == "country" else col(name) for name in SEGMENT_KEY
    }


def _salary_bucket(searches: DataFrame) -> Column:
    """Round `salary_min` down to the nearest requested threshold, without affecting matches.

    Uses binary search over the sorted thresholds, of which there is at most one per saved search.
    """
    thresholds_df = searches.agg(
        sort_array(collect_set("wanted_salary_min")).cast("array<string>")
    )
    (thresholds,) = thresholds_df.first()
    bounds = split(lit(",".join(["none", *thresholds])), ",").try_cast("array<double>")
    strides = [1 << bit for bit in reversed(range(len(thresholds).bit_length() + 1))]

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return when(col("salary_min") >= get(bounds, next_index), next_index).otherwise(
            index
        )

    return get(bounds, aggregate(lit(strides), lit(0), advance_index))


def _meets_min_salary() -> Column:
    threshold = col("wanted_salary_min")
    return threshold.isNull() | (col("salary_min") >= threshold)


def _rejection_reason() -> Column:
    return first_matching_label(
        [
            ("limit_out_of_range", ~col("page_limit").between(0, MAX_PAGE_SIZE)),
            ("negative_offset", col("page_offset") < 0),
        ]
    )
