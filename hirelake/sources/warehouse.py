"""Read and write the warehouse's four Parquet tables, which are published atomically.

A version may contain only some of the tables; the rest are read from earlier versions. An
unversioned folder that contains the four tables directly can also be read and updated.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hirelake.operators.star import Warehouse
from hirelake.schemas import WAREHOUSE_TABLES
from hirelake.session import run_concurrently
from hirelake.sources import files
from hirelake.sources.publishing import new_version, published_versions
from hirelake.sources.tables import read_table, table_path


def read_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Read the warehouse currently published in `folder`, isolated from later updates."""
    table_folders = _table_folders(spark, folder)
    return Warehouse(
        *(read_table(spark, table_folders[name], name) for name in WAREHOUSE_TABLES)
    )


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Atomically replace the given warehouse tables, and return them read back from storage."""
    spark = next(iter(tables.values())).sparkSession
    with new_version(spark, folder) as version_path:
        writers = {
            table_path(version_path, name): df.write for name, df in tables.items()
        }
        run_concurrently(
            spark, [partial(writer.parquet, path) for path, writer in writers.items()]
        )
    return {name: read_table(spark, version_path, name) for name in tables}


def check_schemas(spark: SparkSession, folder: str) -> None:
    """Raise `TypeError` if a stored table has a missing column or a column of the wrong type."""
    errors = []
    table_folders = _table_folders(spark, folder)
    for name, schema in WAREHOUSE_TABLES.items():
        stored_types = dict(
            spark.read.parquet(table_path(table_folders[name], name)).dtypes
        )
        for field in schema:
            actual = stored_types.get(field.name, "missing")
            expected = field.dataType.simpleString()
            if actual != expected:
                errors.append(f"{name}.{field.name} is {actual}, expected {expected}")
    if errors:
        raise TypeError("; ".join(errors))


def _table_folders(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each table to the latest version that contains it, falling back to `folder`."""
    table_folders = {}
    for version_path in published_versions(spark, folder):
        for name in WAREHOUSE_TABLES.keys() - table_folders.keys():
            if files.exists(spark, table_path(version_path, name)):
                table_folders[name] = version_path
        if len(table_folders) == len(WAREHOUSE_TABLES):
            break
    return dict.fromkeys(WAREHOUSE_TABLES, folder) | table_folders
