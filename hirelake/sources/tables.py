"""Read and write named tables (stored as `<name>.parquet`) and partitioned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, lit
from pyspark.sql.types import StructType

from hirelake.schemas import TABLES
from hirelake.session import with_settings

# File creation dominates the cost of small writes, so spread even those across all cores.
_SMALL_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` under `folder`."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using the schema declared for it in `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def write_partitions(
    df: DataFrame,
    folder: str,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    mode: str = "overwrite",
) -> set[tuple[str, ...]]:
    """Overwrite or append to only the partitions in `df`, and return their values as strings.

    Rows are rebalanced first, so small partitions get one file and large ones span many tasks.
    """
    observation = Observation()
    partitions = collect_set(
        array(*(col(name).cast("string") for name in partition_cols))
    )
    observed = df.hint("rebalance", *partition_cols).observe(
        observation, partitions.alias("partitions")
    )
    with with_settings(df.sparkSession, _SMALL_WRITE_SETTINGS):
        writer = observed.write.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_cols).save(folder, file_format, mode)
    return set(map(tuple, observation.get["partitions"]))


def read_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    paths: Sequence[str],
    file_format: str = "parquet",
) -> DataFrame:
    """Read the partition `paths` under `folder`. `schema` must include the partition columns."""
    if not paths:
        return empty_table(spark, schema)
    # Cap partition discovery parallelism; by default Spark starts one task per listed folder.
    parallelism = str(spark.sparkContext.defaultParallelism)
    with with_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    ):
        return spark.read.load(list(paths), file_format, schema, basePath=folder)


def literal_table(spark: SparkSession, *columns: Column) -> DataFrame:
    """Build a DataFrame from literals. It has one row unless a column is a generator function."""
    return spark.range(1, numPartitions=1).select(*columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune joins and unions involving it."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return literal_table(spark, *columns).limit(0)
