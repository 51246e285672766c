"""The analyst-facing star schema: one fact table and three dimension tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from hirelake.schemas import WAREHOUSE_TABLES

DIMENSIONS = ("company", "location", "date")
LISTING_COLUMNS = (
    "job_id",
    "title",
    "company",
    "city",
    "country",
    "seniority",
    "is_remote",
    "salary_min",
    "salary_max",
    "posted_date",
)
WIDE_VIEW = "job_postings"


@dataclass(frozen=True)
class Warehouse:
    """The four tables of the star schema.

    The joins use no broadcast hints. Spark broadcasts a dimension whose stored size is below the
    broadcast threshold; otherwise it shuffles, and adaptive query execution splits skewed
    partitions. Where possible, reports aggregate by `company_id` before joining company names.
    """

    facts: DataFrame
    companies: DataFrame
    locations: DataFrame
    dates: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return dict(
            zip(
                WAREHOUSE_TABLES,
                (self.facts, self.companies, self.locations, self.dates),
            )
        )

    def dimension(self, name: str) -> DataFrame:
        """Return a dimension with its key and attributes renamed to match the posting columns."""
        column_mapping = {"id": f"{name}_id", "name": "company", "date": "posted_date"}
        return self.tables()[f"dim_{name}"].withColumnsRenamed(column_mapping)

    def attach(self, df: DataFrame, *dimensions: str) -> DataFrame:
        """Left join `dimensions` on their foreign keys. Unmatched keys get null attributes."""
        for name in dimensions:
            df = df.join(self.dimension(name), f"{name}_id", "left")
        return df

    def with_names(self, df: DataFrame) -> DataFrame:
        """Look up the `company` name by `company_id` and drop rows without one."""
        return self.attach(df, "company").filter(col("company").isNotNull())

    def postings(self, *dimensions: str) -> DataFrame:
        """Return the facts joined to the given dimensions, with `id` renamed to `job_id`."""
        return self.attach(self.facts.withColumnRenamed("id", "job_id"), *dimensions)

    def listing(self) -> DataFrame:
        """Return one denormalized row per fact, with the attributes of all dimensions."""
        return self.postings(*DIMENSIONS).select(*LISTING_COLUMNS)

    def with_lower_case_countries(self) -> "Warehouse":
        """Return a copy with lowercase country codes, so 'US' and 'us' are grouped together."""
        return replace(
            self, locations=self.locations.withColumn("country", lower("country"))
        )

    def register_views(self, prefix: str = "") -> None:
        """Register temp views for the four tables and the denormalized listing, `job_postings`."""
        for name, df in {**self.tables(), WIDE_VIEW: self.listing()}.items():
            df.createOrReplaceTempView(prefix + name)
