"""Jobs that load, update and export the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import call_function, col, lit

from hirelake.config import CURATION_RULES, MAX_PAGE_SIZE, CurationRules
from hirelake.functions.postings import seniority_of
from hirelake.operators import dimensions
from hirelake.operators.keys import assign_surrogate_keys
from hirelake.operators.ranking import with_global_row_number
from hirelake.operators.searches import serve_requests, select_rejected_requests
from hirelake.operators.serving import listing_order
from hirelake.operators.star import Warehouse
from hirelake.schemas import FACTS, POSTING_KEY
from hirelake.sources.publishing import publish_json
from hirelake.sources.scratch import materialize
from hirelake.sources.warehouse import read_warehouse, write_tables

# Trusted posting columns that are loaded into the warehouse.
LOADED_COLUMNS = (
    "title",
    "company",
    "location",
    "country",
    "seniority",
    "is_remote",
    "salary_min",
    "salary_max",
    "posted_date",
)


def build_warehouse(postings_df: DataFrame, id_column: str | None = None) -> Warehouse:
    """Build the star schema from trusted postings.

    The input is read several times, so it should be materialized. Fact ids come from `id_column`,
    which must be unique, or else are derived from the posting's id and country. Keys depend only
    on content, so they are stable across rebuilds.
    """
    if id_column is None:
        postings_df = assign_surrogate_keys(
            postings_df.select("id", *LOADED_COLUMNS), POSTING_KEY, "job_id"
        )
    members_df = assign_surrogate_keys(
        materialize(dimensions.extract_members(postings_df)),
        dimensions.MEMBER_KEY,
        "id",
    )
    facts_df = dimensions.with_foreign_keys(postings_df, members_df)
    facts_df = facts_df.withColumn("id", col(id_column or "job_id")).select(
        *FACTS.names
    )
    return Warehouse(facts_df, *dimensions.build_dimension_tables(members_df).values())


def load_warehouse(
    postings_df: DataFrame, folder: str, id_column: str | None = None
) -> Warehouse:
    """Build the warehouse, validate its keys and overwrite the four tables in `folder`."""
    tables = build_warehouse(postings_df, id_column).tables()
    dimensions.check_keys(tables)
    return Warehouse(*write_tables(tables, folder).values())


def merge_dimensions(
    postings_df: DataFrame, source_folder: str, target_folder: str
) -> DataFrame:
    """Insert new companies, locations and dates into the dimensions, preserving existing keys.

    The source and target may be the same folder. Returns each dimension member the postings
    reference, with its `existing_id` (null if new) and its `id` read back from the target.
    """
    spark = postings_df.sparkSession
    source = read_warehouse(spark, source_folder)
    existing_df = dimensions.existing_members(source)
    members_df = materialize(
        dimensions.lookup_member_ids(
            dimensions.extract_members(postings_df), existing_df
        )
    )
    keyed_df = dimensions.key_members(members_df, taken=lambda _: existing_df)
    inserts = dimensions.build_dimension_tables(
        keyed_df.filter(col("existing_id").isNull())
    )
    merged_tables = {
        name: source.tables()[name].unionByName(df) for name, df in inserts.items()
    }
    dimensions.check_keys(merged_tables)

    written_tables = write_tables(merged_tables, target_folder)
    written_members_df = dimensions.existing_members(
        Warehouse(source.facts, *written_tables.values())
    )
    return dimensions.lookup_member_ids(members_df, written_members_df, "id")


def relabel_seniority(
    spark: SparkSession,
    source_folder: str,
    target_folder: str,
    rules: CurationRules = CURATION_RULES,
) -> DataFrame:
    """Recompute seniority, publish the fact table and return the rows that changed.

    The source and target may be the same folder.
    """
    facts_df = read_warehouse(spark, source_folder).facts
    new_seniority = seniority_of(col("title"), rules)
    updated_tables = {
        "fact_job_postings": facts_df.withColumn("seniority", new_seniority)
    }
    (written_df,) = write_tables(updated_tables, target_folder).values()

    changed_df = facts_df.filter(~col("seniority").eqNullSafe(new_seniority))
    before_df = changed_df.select(
        "id", "title", col("seniority").alias("old_seniority")
    )
    after_df = written_df.select("id", col("seniority").alias("new_seniority"))
    return before_df.join(after_df, "id").withColumnRenamed("id", "job_id")


def serve_saved_requests(
    warehouse: Warehouse, requests_df: DataFrame, folder: str
) -> DataFrame:
    """Return the result pages for all saved requests.

    Rejected requests are written to `<folder>/refused` with the rejection reason.
    """
    publish_json(select_rejected_requests(requests_df), f"{folder}/refused")
    return serve_requests(warehouse, requests_df)


def export_listing(
    warehouse: Warehouse, folder: str, page_size: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Export the full listing to `<folder>/listing` in serving order and read it back.

    Each JSON line includes its `page` and `row_no`. Any previous export is overwritten.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, not {page_size}")
    page_number = call_function("div", col("row_no") - 1, lit(page_size)) + 1
    paginated_df = with_global_row_number(warehouse.listing(), listing_order()).select(
        page_number.alias("page"), "*"
    )
    return publish_json(paginated_df, f"{folder}/listing")
