"""Build the star schema from trusted postings.

The three dimensions are combined into one table of members, (dimension, member, country), so that
extracting all members and assigning their surrogate keys takes a single pass over the postings.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from hirelake.operators.joins import null_safe_join, union_all
from hirelake.operators.keys import ExistingIdLookup, assign_surrogate_keys, hashed_key
from hirelake.operators.star import DIMENSIONS, Warehouse

MEMBER_KEY = ("dimension", "member", "country")


class IntegrityError(RuntimeError):
    """A warehouse table has a duplicate primary key, or a fact row has an orphaned foreign key."""


def extract_members(postings: DataFrame) -> DataFrame:
    """Return the distinct company, location and date members, each with its `postings` count."""
    member_array = array_compact(
        array(*(_member_of_posting(name) for name in DIMENSIONS))
    )
    return (
        postings.select(inline(member_array))
        .groupBy(*MEMBER_KEY)
        .agg(count("*").alias("postings"))
    )


def existing_members(warehouse: Warehouse) -> DataFrame:
    """Union the warehouse's dimension tables into one DataFrame of members with their `id`."""
    return union_all(
        warehouse.dimension(name)
        .select(_member(name, "city").alias("row"), col(f"{name}_id").alias("id"))
        .select("row.*", "id")
        for name in DIMENSIONS
    )


def lookup_member_ids(
    incoming: DataFrame, existing: DataFrame, name: str = "existing_id"
) -> DataFrame:
    """Add column `name` with the minimum matching id in `existing`, or null for a new member."""
    min_ids = existing.groupBy(*MEMBER_KEY).agg(F.min("id").alias(name))
    return null_safe_join(incoming, min_ids, MEMBER_KEY, "left")


def key_members(found: DataFrame, taken: ExistingIdLookup) -> DataFrame:
    """Add `id` to the `lookup_member_ids` result: the existing id, or an unused surrogate key."""
    is_new = col("existing_id").isNull()
    new_members = assign_surrogate_keys(found.filter(is_new), MEMBER_KEY, "id", taken)
    return new_members.unionByName(
        found.filter(~is_new).withColumn("id", col("existing_id"))
    )


def build_dimension_tables(members: DataFrame) -> dict[str, DataFrame]:
    """Split members with assigned ids into the three dimension tables, keyed by table name."""
    member = col("member")
    attributes = {
        "company": [member.alias("name")],
        "location": [member.alias("city"), "country"],
        "date": [member.try_cast("date").alias("date")],
    }
    return {
        f"dim_{name}": members.filter(col("dimension") == name).select("id", *columns)
        for name, columns in attributes.items()
    }


def with_foreign_keys(postings: DataFrame, members: DataFrame) -> DataFrame:
    """Add `company_id`, `location_id` and `date_id` to postings, matching the ids in `members`.

    Foreign keys are computed by hashing each posting's natural keys. Only members whose id differs
    from their hash need a lookup, so normally there is no join or shuffle, at any dimension size.
    """
    id_overrides = members.filter(col("id") != hashed_key(MEMBER_KEY))
    lookup_dimensions = {
        name for (name,) in id_overrides.select("dimension").distinct().collect()
    }
    for name in DIMENSIONS:
        fk_col, member = f"{name}_id", _member_of_posting(name)
        hashed_id = when(
            member.isNotNull(), hashed_key([member[field] for field in MEMBER_KEY])
        )
        postings = postings.withColumn(fk_col, hashed_id)
        if name in lookup_dimensions:
            lookup = id_overrides.select(
                struct(*MEMBER_KEY).alias("_member"), col("id").alias("_id")
            )
            joined = postings.join(lookup, member == col("_member"), "left")
            postings = joined.withColumn(fk_col, coalesce("_id", fk_col)).drop(
                "_member", "_id"
            )
    return postings


def check_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `IntegrityError` on duplicate primary keys or, if facts are given, orphaned foreign keys."""
    id_dfs = [
        table.select(lit(name).alias("table"), "id", lit(1).alias("rows"))
        for name, table in tables.items()
    ]
    if "fact_job_postings" in tables:
        fk_cols = [col(f"{name}_id").alias(f"dim_{name}") for name in DIMENSIONS]
        referenced_ids = (
            tables["fact_job_postings"]
            .select(*fk_cols)
            .unpivot([], None, "table", "id")
        )
        id_dfs.append(referenced_ids.dropna().withColumn("rows", lit(0)))
    row_counts = (
        union_all(id_dfs).groupBy("table", "id").agg(F.sum("rows").alias("rows"))
    )
    if violation := row_counts.filter(col("rows") != 1).first():
        raise IntegrityError(
            f"{violation['table']} has {violation['rows']} rows with id {violation['id']}"
        )


def _member(dimension: str, city: str) -> Column:
    source_col = {"company": "company", "location": city, "date": "posted_date"}[
        dimension
    ]
    country = col("country") if dimension == "location" else lit(None)
    fields = (lit(dimension), col(source_col), country)
    return struct(
        *(field.cast("string").alias(name) for field, name in zip(fields, MEMBER_KEY))
    )


def _member_of_posting(dimension: str) -> Column:
    """Return a posting's member struct for `dimension`, or null for a missing company or date.

    A location with a null city is still a member, so that its country is preserved.
    """
    member = _member(dimension, "location")
    return (
        member
        if dimension == "location"
        else when(member["member"].isNotNull(), member)
    )
