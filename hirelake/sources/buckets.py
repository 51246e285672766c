"""Parquet folders bucketed and sorted by one column, so they can be joined without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a folder is temporarily registered as an
external table while it is being written or opened. Bucket counts are powers of two, which allows
the count to be inferred from the file names.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelake.sources import files

ROWS_PER_BUCKET = 1_000_000


def target_bucket_count(row_count: int) -> int:
    """Return the number of buckets to use for `row_count` rows."""
    return 1 << (row_count // ROWS_PER_BUCKET).bit_length()


def write(df: DataFrame, folder: str, column: str, count: int) -> None:
    """Write one sorted file per bucket. For a single bucket, only sort within partitions."""
    if count == 1:
        writer = df.sortWithinPartitions(column).write.options(
            **files.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(folder, mode="overwrite")
        return
    writer = df.repartition(count, column).write.bucketBy(count, column).sortBy(column)
    with _temp_table_name(df.sparkSession) as table:
        location = files.absolute_path(df.sparkSession, folder)
        writer.saveAsTable(
            table, "parquet", "overwrite", path=location, **files.SUCCESS_MARKER_OPTIONS
        )


def stored_bucket_count(spark: SparkSession, folder: str) -> int:
    """Infer the bucket count from file names. An empty upper half of the buckets is not counted."""
    bucket_ids = re.findall(
        r"_(\d{5,})\.c\d", " ".join(files.child_names(spark, folder))
    )
    return 1 << max(map(int, bucket_ids), default=0).bit_length()


def read(
    spark: SparkSession, folder: str, schema: StructType, column: str, count: int
) -> DataFrame:
    """Read a folder with multiple buckets, preserving its partitioning by `column`."""
    location = re.sub(r"['\\]", r"\\\g<0>", files.absolute_path(spark, folder))
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({column}) INTO {count} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"hirelake_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
