"""Atomic publishing: write a new version alongside the old one, then commit it.

Each version is a folder that is committed by a marker file. Creating an empty file is atomic on
every file system, so readers see either the complete old version or the complete new one. This
module never modifies or deletes published versions, so a job can read the data it is replacing.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hirelake.sources import files

VERSION_COLUMN = "published_version"

_PUBLISHED_MARKER = "_PUBLISHED"


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an empty output folder and commit it as the current version if the block succeeds."""
    versions = files.partition_values(spark, folder, VERSION_COLUMN)
    next_version = 1 + max(
        (int(version.partition("-")[0]) for version in versions), default=0
    )
    path = f"{folder}/{VERSION_COLUMN}={next_version:08}-{uuid.uuid4().hex[:8]}"
    files.create_folder(spark, path)
    try:
        yield path
    except BaseException:
        files.remove_own_folder(spark, path)
        raise
    files.touch(spark, f"{path}/{_PUBLISHED_MARKER}")


def publish_json(df: DataFrame, folder: str) -> DataFrame:
    """Publish `df` as JSON Lines and return a DataFrame that reads the published files."""
    with new_version(df.sparkSession, folder) as version_path:
        df.write.json(version_path, mode="append")
    return df.sparkSession.read.json(version_path, schema=df.schema)


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest committed version."""
    for version_path in published_versions(spark, folder):
        return version_path
    raise FileNotFoundError(f"Nothing was published in {folder}")


def published_versions(spark: SparkSession, folder: str) -> Iterator[str]:
    """Return the paths of the committed versions, newest first."""
    versions = sorted(
        files.partition_values(spark, folder, VERSION_COLUMN), reverse=True
    )
    paths = (f"{folder}/{VERSION_COLUMN}={version}" for version in versions)
    return (
        path for path in paths if files.exists(spark, f"{path}/{_PUBLISHED_MARKER}")
    )
