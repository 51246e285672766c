"""Read and write the trusted and quarantine layers as one full Parquet snapshot per run date.

A rerun publishes a new version for its date, so a failed rerun leaves the previous snapshot intact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.schemas import DATE, build_schema
from hirelake.sources.publishing import (
    VERSION_COLUMN,
    current_version,
    new_version,
    published_versions,
)
from hirelake.sources.tables import read_partitions


@dataclass(frozen=True)
class Lake:
    """Base paths of the pipeline's four layers."""

    raw: str
    trusted: str
    quarantine: str
    warehouse: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the default layout, with one folder per layer under `root`."""
        return cls(
            f"{root}/raw", f"{root}/trusted", f"{root}/quarantine", f"{root}/warehouse"
        )


def snapshot_path(folder: str, run_date: date) -> str:
    """Return the partition path that contains the snapshot versions for `run_date`."""
    return f"{folder}/snapshot_date={run_date.isoformat()}"


def is_published(spark: SparkSession, folder: str, run_date: date) -> bool:
    """Return whether a fully written snapshot exists for `run_date`."""
    return any(published_versions(spark, snapshot_path(folder, run_date)))


def write_trusted(postings: DataFrame, folder: str, run_date: date) -> None:
    """Replace the trusted snapshot for `run_date`.

    Rows are not repartitioned by country first: the column has low cardinality, so that would
    limit the write to a few tasks.
    """
    with new_version(
        postings.sparkSession, snapshot_path(folder, run_date)
    ) as version_path:
        postings.write.parquet(version_path, mode="append", partitionBy="country")


def write_quarantine(rejected: DataFrame, folder: str, run_date: date) -> None:
    """Replace the quarantine snapshot for `run_date`. Empty input clears earlier rejections."""
    with new_version(
        rejected.sparkSession, snapshot_path(folder, run_date)
    ) as version_path:
        rejected.write.parquet(version_path, mode="append")


def read_snapshot(
    spark: SparkSession, folder: str, run_date: date, schema: StructType | None = None
) -> DataFrame:
    """Read the trusted or quarantine snapshot for `run_date`. Raise if none is published."""
    version_path = current_version(spark, snapshot_path(folder, run_date))
    return spark.read.load(version_path, "parquet", schema)


def read_snapshots(
    spark: SparkSession, folder: str, run_dates: Sequence[date], schema: StructType
) -> DataFrame:
    """Read the snapshots for `run_dates`, including the `snapshot_date` partition column."""
    paths = [
        current_version(spark, snapshot_path(folder, run_date))
        for run_date in run_dates
    ]
    snapshots = read_partitions(
        spark, folder, build_schema(schema, snapshot_date=DATE), paths
    )
    return snapshots.drop(VERSION_COLUMN)
