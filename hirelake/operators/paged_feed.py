"""Parse the paged search feed, which has numbered pages of JSON results per crawl and country.

Each crawl is truncated at its first missing or invalid page, since the results after a gap may
have shifted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from hirelake.config import FEED_RULES, FeedRules
from hirelake.functions.common import let
from hirelake.functions.json_text import array_objects, well_formed
from hirelake.operators.feed_records import (
    fetch_failure_reason,
    latest_response,
    parse_record,
    extract_raw_fields,
    add_provenance,
    is_success_status,
)
from hirelake.schemas import schema_from_sql_types

CRAWL_KEY = ("run_date", "crawl_id", "country")
SOURCE = "paged"
RESULTS_KEY = "results"


def summarize_crawls(responses: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Return one row per crawl and country, with `pages` and the count of leading valid pages.

    `pages` has one entry for each `page` up to the cap, holding its `problem` (null if valid), its
    `fetched_at` and its `results` as marked JSON.
    """
    page_numbers = range(1, rules.page_cap + 1)
    latest = array(*(latest_response(col("page") == number) for number in page_numbers))
    first_bad = array_position(transform("pages.problem", isnotnull), True)
    return (
        responses.groupBy(*CRAWL_KEY)
        .agg(transform(latest, _parse_page).alias("pages"))
        .withColumn(
            "pages_kept", when(first_bad > 0, first_bad - 1).otherwise(rules.page_cap)
        )
    )


def unnest_pages(responses: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Explode the configured countries' leading valid pages into one row per marked JSON object."""
    valid_pages = F.slice("pages", 1, col("pages_kept").cast("int"))
    return (
        summarize_crawls(responses.filter(col("country").isin(*rules.countries)), rules)
        .select(*CRAWL_KEY, inline(valid_pages))
        .select(
            *CRAWL_KEY,
            "page",
            "fetched_at",
            posexplode("results").alias("item", "record")
        )
        .filter(col("record").isNotNull())
    )


def paged_records(responses: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Flatten the feed's records and add provenance columns for landing."""
    df = unnest_pages(responses, rules)
    extra_schema = schema_from_sql_types(rules.extra_fields)
    parsed = df.withColumn(
        "record", parse_record(col("record"), rules.paged_fields, extra_schema)
    )
    with_provenance = add_provenance(parsed, col("country"), SOURCE).drop("country")
    fields = extract_raw_fields(col("record"), rules.paged_fields, extra_schema)
    return with_provenance.select("*", lit(SOURCE).alias("route"), *fields).drop(
        "record"
    )


def _parse_page(response: Column, index: Column) -> Column:
    def build_page_struct(results: Column) -> Column:
        # The body is reparsed only when it has no results array, to classify the failure.
        is_object = well_formed(response["body"]).startswith("{")
        problem = coalesce(
            fetch_failure_reason(response),
            when(results.isNull(), when(is_object, "empty").otherwise("unparseable")),
            when(size(results) == 0, "empty"),
        )
        return struct(
            (index + 1).alias("page"),
            problem.alias("problem"),
            response["fetched_at"].alias("fetched_at"),
            results.alias("results"),
        )

    results = array_objects(response["body"], RESULTS_KEY)
    return let(when(is_success_status(response["status"]), results), build_page_struct)
