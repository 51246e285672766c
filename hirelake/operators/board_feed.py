"""Parse the remote job board's JSON feed, falling back to its HTML page if the feed fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    concat,
    inline,
    inline_outer,
    json_object_keys,
    lit,
    struct,
    transform,
    when,
)

from hirelake.config import BOARD_COUNTRY, FEED_RULES, FeedRules
from hirelake.functions.common import let
from hirelake.functions.html_text import page_listings
from hirelake.functions.json_text import array_objects, well_formed
from hirelake.functions.postings import title_and_tags
from hirelake.functions.text import contains_any
from hirelake.operators.feed_records import (
    default_value,
    fetch_failure_reason,
    latest_response,
    parse_record,
    extract_raw_fields,
    add_provenance,
    is_success_status,
)
from hirelake.operators.versions import deduplicate_records
from hirelake.schemas import schema_from_sql_types

RUN_KEY = ("run_date", "crawl_id")
SOURCE = "board"


def route_runs(responses: DataFrame) -> DataFrame:
    """Return one row per run with its selected `route`: 'api', 'html' or 'failed'.

    `json_problem` records why the JSON feed was skipped; an empty feed is not an error. Each row
    also has the `response_id` and `fetched_at` of the selected response, and either the feed's
    `objects` or the HTML `page`.
    """
    feed, page = col("feed"), col("page")
    latest = responses.groupBy(*RUN_KEY).agg(
        let(latest_response(col("format") == "json"), _parse_feed).alias("feed"),
        latest_response(col("format") == "html").alias("page"),
    )
    problem = coalesce(
        fetch_failure_reason(feed), when(feed["objects"].isNull(), "unparseable")
    )
    use_feed = problem.isNull()
    use_page = is_success_status(page["status"])

    def select_response_field(name: str) -> Column:
        return when(use_feed, feed[name]).when(use_page, page[name]).alias(name)

    return latest.select(
        *RUN_KEY,
        when(use_feed, "api").when(use_page, "html").otherwise("failed").alias("route"),
        problem.alias("json_problem"),
        select_response_field("response_id"),
        select_response_field("fetched_at"),
        when(use_feed, feed["objects"]).alias("objects"),
        when(~use_feed & use_page, page["body"]).alias("page"),
    )


def extract_candidate_records(
    responses: DataFrame, rules: FeedRules = FEED_RULES
) -> DataFrame:
    """Extract records from each run's route, adding provenance and a `wanted` keyword-match flag.

    A run without records keeps one row with a null `item`, so that it can still be reported.
    """
    objects, page = col("objects"), col("page")
    records = coalesce(_feed_records(objects, rules), _page_records(page, rules))
    exploded = route_runs(responses).select(
        *RUN_KEY, "route", "fetched_at", inline_outer(records)
    )
    text = title_and_tags(col("title"), col("tags"))
    return add_provenance(exploded, lit(BOARD_COUNTRY), SOURCE).withColumns(
        {
            "page": lit(0),
            "location": lit("Remote"),
            "country": lit("REMOTE"),
            "wanted": col("item").isNotNull() & contains_any(text, rules.keywords),
        }
    )


def unnest_feeds(responses: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Extract all job records from successful JSON responses, including retries."""
    records = _feed_records(array_objects(col("body")), rules)
    return _successful_responses(responses, "json").select(
        "response_id", inline(records)
    )


def scrape_pages(responses: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Extract data job listings from successful HTML responses, including retries."""
    records = _page_records(col("body"), rules)
    return _successful_responses(responses, "html").select(
        "response_id", inline(records)
    )


def _successful_responses(responses: DataFrame, body_format: str) -> DataFrame:
    successful = responses.filter(
        (col("format") == body_format) & is_success_status(col("status"))
    )
    return deduplicate_records(successful, "response_id")


def _parse_feed(response: Column) -> Column:
    """Replace `body` with its parsed `objects`. Valid non-array JSON yields an empty array."""
    body = response["body"]
    objects = coalesce(
        array_objects(body), when(well_formed(body).isNotNull(), array())
    )
    return response.withField("objects", objects).dropFields("body")


def _feed_records(objects: Column, rules: FeedRules) -> Column:
    """Parse objects that have an id key, even a null one. This skips the feed's notice entry."""
    record_spec = rules.board_fields, schema_from_sql_types(rules.extra_fields)

    def parse_job(record: Column, index: Column) -> Column:
        def map_fields(parsed: Column) -> Column:
            fields = struct(
                index.alias("item"), *extract_raw_fields(parsed, *record_spec)
            )
            has_id = (
                parsed["id"].isNotNull() if "id" in rules.board_fields["id"] else False
            )
            return when(has_id | array_contains(json_object_keys(record), "id"), fields)

        return let(parse_record(record, *record_spec), map_fields)

    return array_compact(transform(objects, parse_job))


def _page_records(page: Column, rules: FeedRules) -> Column:
    """Convert page listings whose title contains a keyword to the feed's record schema."""

    def parse_job(listing: Column, index: Column) -> Column:
        values = {name: listing[name] for name in ("id", "title", "company", "tags")}
        values["url"] = concat(lit(rules.board_url), listing["path"])
        fields = [
            values.get(name, default_value(name)).alias(name)
            for name in rules.board_fields
        ]
        fields += [
            lit(None).cast(dtype).alias(name)
            for name, dtype in rules.extra_fields.items()
        ]
        is_data_job = contains_any(listing["title"], rules.keywords)
        return when(is_data_job, struct(index.alias("item"), *fields))

    return array_compact(transform(page_listings(page, rules.markup), parse_job))
