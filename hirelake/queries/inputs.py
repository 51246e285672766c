"""Input tables and the fixed run date and time shared by the queries."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.curation import normalize_and_validate, build_trusted_postings
from hirelake.schemas import TRUSTED
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.snapshots import Lake
from hirelake.sources.tables import read_table

# The reporting date for the queries, and the timestamp of that day's run.
RUN_DATE = date(2026, 3, 31)
RUN_TIME = datetime(2026, 3, 31, 9, tzinfo=timezone.utc)

TRUSTED_COLUMNS = ("seq", *TRUSTED.names)


def paged_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured paged feed responses."""
    return read_table(spark, data_dir, "paged_responses")


def board_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured job board responses."""
    return read_table(spark, data_dir, "board_responses")


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw layer as a table."""
    return read_table(spark, data_dir, "raw_postings")


def trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trusted postings from the full raw table without writing a snapshot."""
    return build_trusted_postings(normalize_and_validate(raw_postings(spark, data_dir)))


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space."""
    return Lake.under(scratch_folder(spark, "lake"))
