"""Helpers shared by both feeds: retry deduplication, field mapping and provenance columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from hirelake.functions.json_text import read_paths
from hirelake.functions.parsing import format_instant

FIRST_ERROR_STATUS = 400


def latest_response(condition: Column) -> Column:
    """Build an aggregate that returns the latest response matching `condition`, or null if none.

    Partial aggregation reduces any number of retries and duplicates before the shuffle.
    """
    response = struct("response_id", "status", "fetched_at", "body")
    return max_by(response, when(condition, struct("fetched_at", "response_id")))


def is_success_status(status: Column) -> Column:
    """Return whether an HTTP status indicates success, or null for a transport failure."""
    return status < FIRST_ERROR_STATUS


def fetch_failure_reason(response: Column) -> Column:
    """Return the failure reason for a `latest_response`, or null if the fetch succeeded."""
    return (
        when(response.isNull(), "missing")
        .when(response["status"].isNull(), "transport")
        .when(~is_success_status(response["status"]), "http")
    )


def parse_record(
    record: Column, fields: Mapping[str, tuple[str, ...]], extra_schema: StructType
) -> Column:
    """Parse the paths that `extract_raw_fields` needs from a JSON object."""
    string_paths = {
        path for name, paths in fields.items() if name != "tags" for path in paths
    }
    return read_paths(
        record, sorted(string_paths), fields.get("tags", ()), extra_schema
    )


def extract_raw_fields(
    parsed: Column, fields: Mapping[str, tuple[str, ...]], extra_schema: StructType
) -> list[Column]:
    """Return each raw field from its first non-empty path, followed by the extra fields."""
    columns = []
    for name, paths in fields.items():
        *preferred, fallback = (parsed[path] for path in paths)
        default = default_value(name)
        empty = default if name == "tags" else ""
        non_empty = [when(value != empty, value) for value in preferred]
        columns.append(coalesce(*non_empty, fallback, default).alias(name))
    return columns + [parsed[name].alias(name) for name in extra_schema.names]


def default_value(field: str) -> Column:
    """Return the default for a raw field that is missing from the feed."""
    if field == "tags":
        return array().cast("array<string>")
    return (
        lit(None).cast("string") if field in ("salary_min", "salary_max") else lit("")
    )


def add_provenance(records: DataFrame, country: Column, source: str) -> DataFrame:
    """Add the ingestion time (replacing `fetched_at`), requested country and source feed."""
    provenance = {
        "_ingested_at": format_instant(col("fetched_at")),
        "_country": country,
        "_source": lit(source),
    }
    return records.withColumns(provenance).drop("fetched_at")
