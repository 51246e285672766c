"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from hirelake.session import is_single_process
from hirelake.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder shared by all executors and deleted when the application exits."""
    folder = f"{_shared_root(spark)}/hirelake-{label}-{uuid.uuid4().hex}"
    files.create_temporary_folder(spark, folder)
    return folder


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts the table if and only if it is small. `split_by`
    partitions the table by that column, which enables partition pruning.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.parquet(f"{folder}/rows", partitionBy=split_by)
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    _TABLE_FOLDERS[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the scratch tables behind DataFrames from `materialize` that won't be read again.

    Other DataFrames are ignored, so only folders created by this module are ever deleted.
    """
    for df in dfs:
        if folder := _TABLE_FOLDERS.pop(df, None):
            files.remove_own_folder(df.sparkSession, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hirelake-"))
    return sc.getCheckpointDir()
