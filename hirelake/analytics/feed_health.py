"""Feed health reports computed from captured responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    inline_outer,
    lit,
    size,
)

from hirelake.config import FEED_RULES, FeedRules
from hirelake.functions.json_text import array_objects, value_types
from hirelake.operators import board_feed, paged_feed
from hirelake.operators.feed_records import is_success_status
from hirelake.operators.versions import deduplicate_records
from hirelake.sources.scratch import materialize


def board_routes(responses: DataFrame) -> DataFrame:
    """Return each board run's route, reason for skipping the JSON feed, and attempt count."""
    routes = board_feed.route_runs(responses).drop("fetched_at", "objects", "page")
    return _with_attempt_counts(routes, responses, board_feed.RUN_KEY)


def crawl_health(responses: DataFrame, rules: FeedRules = FEED_RULES) -> DataFrame:
    """Return each paged feed crawl's progress, stop reason and number of valid pages lost."""
    problems = array_compact("pages.problem")
    retained_pages = F.slice("pages.results", 1, col("pages_kept").cast("int"))
    record_count = aggregate(
        retained_pages,
        lit(0).cast("long"),
        lambda acc, page: acc + size(array_compact(page)),
    )
    health = paged_feed.summarize_crawls(responses, rules).select(
        *paged_feed.CRAWL_KEY,
        coalesce(get(problems, 0), lit("page_cap")).alias("stop_reason"),
        "pages_kept",
        (rules.page_cap - size(problems) - col("pages_kept")).alias("pages_lost"),
        record_count.alias("records"),
    )
    return _with_attempt_counts(health, responses, paged_feed.CRAWL_KEY)


def schema_drift(responses: DataFrame) -> DataFrame:
    """List each top-level key and JSON type in paged feed records, with first/last seen dates."""
    pages = deduplicate_records(
        responses.filter(is_success_status(col("status"))), "response_id"
    )
    results = array_objects(col("body"), paged_feed.RESULTS_KEY)
    records = pages.select("run_date", explode(array_compact(results)).alias("record"))
    # Append a null sentinel field to each record to get the total count in the same pass.
    fields = array_append(value_types(col("record")), lit(None))
    field_stats = materialize(
        records.select("run_date", inline_outer(fields))
        .groupBy("field", "json_type")
        .agg(
            count("*").alias("records"),
            F.min("run_date").alias("first_seen"),
            F.max("run_date").alias("last_seen"),
        )
    )
    total = field_stats.filter(col("field").isNull()).select(F.sum("records")).scalar()
    share = (col("records") / total).alias("share")
    return field_stats.filter(col("field").isNotNull()).select(
        "field", "json_type", "records", share, "first_seen", "last_seen"
    )


def _with_attempt_counts(
    df: DataFrame, responses: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `attempts`, aggregated separately so the distinct count does not shuffle bodies twice."""
    attempts = responses.groupBy(*keys).agg(
        count_distinct("response_id").alias("attempts")
    )
    return df.join(attempts, list(keys))
