"""Parallel JDBC reads and writes for relational tables keyed by an `id` column.

The database must support the standard MERGE statement, as PostgreSQL does from version 15.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import unquote, urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from hirelake.functions.common import finite, is_finite
from hirelake.operators.star import Warehouse
from hirelake.schemas import DOUBLE, WAREHOUSE_TABLES
from hirelake.session import is_single_process
from hirelake.sources import files
from hirelake.sources.scratch import scratch_folder
from hirelake.sources.tables import empty_table

URL_SETTING = "spark.hirelake.jdbc.url"

_STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A database client with JDBC `properties` and a maximum number of `connections` per table."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def create_if_absent(self, table: str, schema: StructType) -> None:
        """Create the table with a unique index on `id` if it does not exist."""
        if not self._has_table(table):
            self._write(
                self._storable(empty_table(self.spark, schema)), table, "errorifexists"
            )
            self.execute([f'CREATE UNIQUE INDEX {table}_by_id ON {table} ("id")'])

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read the table in parallel, using one connection per id range."""
        min_id, max_id = self._first_row(
            f'SELECT MIN("id") AS low, MAX("id") AS high FROM {table}'
        )
        if min_id is None:
            return empty_table(self.spark, schema)
        stride = (max_id - min_id) // self.connections + 1
        id_ranges = [
            f'"id" BETWEEN {start} AND {min(start + stride - 1, max_id)}'
            for start in range(min_id, max_id + 1, stride)
        ]
        df = self.spark.read.jdbc(
            self.url, table, predicates=id_ranges, properties=self._options()
        )
        restored_doubles = {
            name: coalesce(name, col(fallback_column).cast("double"))
            for name, fallback_column in self._stand_ins(schema).items()
        }
        return df.withColumns(restored_doubles).select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )

    def read_warehouse(self) -> Warehouse:
        """Read the star schema tables used by the serving queries."""
        return Warehouse(
            *(self.read(name, schema) for name, schema in WAREHOUSE_TABLES.items())
        )

    def upsert(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Atomically upsert rows by `id` into all tables, in the given order.

        Executors load staging tables in parallel, and the database merges them in one transaction.
        """
        prepared_dfs = {table: self._storable(df) for table, df in table_dfs.items()}
        staging_tables = {
            table: f"{table}_{uuid.uuid4().hex[:12]}" for table in table_dfs
        }
        try:
            for table, df in prepared_dfs.items():
                self._stage(df, staging_tables[table])
            self.execute(
                [
                    _build_merge_sql(
                        table, staging_tables[table], prepared_dfs[table].columns
                    )
                    for table in table_dfs
                ]
            )
        finally:
            created_tables = filter(self._has_table, staging_tables.values())
            self.execute([f"DROP TABLE {name}" for name in created_tables])

    def execute(self, statements: Sequence[str]) -> None:
        """Run the statements in one transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def _stage(self, df: DataFrame, staging_table: str) -> None:
        """Load the staging table, retrying on a row count mismatch.

        A task lost just after its commit is rerun and inserts duplicates, which the count detects.
        """
        row_count = df.count()
        for _ in range(_STAGING_ATTEMPTS):
            self._write(df, staging_table, "overwrite")
            if (
                self._first_row(f"SELECT COUNT(*) AS staged FROM {staging_table}")[0]
                == row_count
            ):
                return
        raise RuntimeError(f"{staging_table} did not receive exactly {row_count} rows")

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, mode, self._options())

    def _storable(self, df: DataFrame) -> DataFrame:
        for name, fallback_column in self._stand_ins(df.schema).items():
            value = col(name)
            non_finite_text = when(~is_finite(value), value.cast("string"))
            df = df.withColumns({fallback_column: non_finite_text, name: finite(value)})
        return df

    def _stand_ins(self, schema: StructType) -> dict[str, str]:
        """Map doubles to fallback text columns on Derby, which cannot store NaN or infinity."""
        doubles = [column.name for column in schema if column.dataType == DOUBLE]
        return {
            name: f"{name}_text"
            for name in doubles
            if self.url.startswith("jdbc:derby:")
        }

    def _has_table(self, table: str) -> bool:
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
            with closing(
                metadata.getTables(None, connection.getSchema(), name, None)
            ) as results:
                return results.next()

    def _first_row(self, query: str) -> tuple:
        reader = self.spark.read.format("jdbc").options(**self._options())
        return tuple(reader.load(url=self.url, query=query).first())

    def _options(self) -> dict[str, str]:
        return {"fetchsize": "10000", "batchsize": "10000", **self.properties}

    def _connect(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        return java.sql.DriverManager.getConnection(self.url, properties)


@contextmanager
def configured_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured on the session, or else a temporary embedded Derby database."""
    if url := spark.conf.get(URL_SETTING, None):
        yield Database(spark, url)
        return
    scratch_uri = urlsplit(
        files.qualified_uri(spark, scratch_folder(spark, "database"))
    )
    if not is_single_process(spark) or scratch_uri.scheme != "file":
        raise RuntimeError(
            f"Set {URL_SETTING}: executors cannot reach an embedded database"
        )
    path = unquote(scratch_uri.path)
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", f"{path}/derby.log"
    )
    try:
        yield Database(spark, f"jdbc:derby:{path}/serving;create=true")
    finally:
        # Derby signals a successful shutdown by raising an exception.
        with suppress(Py4JJavaError):
            Database(spark, f"jdbc:derby:{path}/serving;shutdown=true").execute([])


def _build_merge_sql(
    target_table: str, staging_table: str, columns: Sequence[str]
) -> str:
    quoted_columns = [f'"{column}"' for column in columns]
    set_clause = ", ".join(
        f"{name} = s.{name}" for name in quoted_columns if name != '"id"'
    )
    return (
        f'MERGE INTO {target_table} t USING {staging_table} s ON t."id" = s."id" '
        f"WHEN MATCHED THEN UPDATE SET {set_clause} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)}) "
        f"VALUES ({', '.join(f's.{name}' for name in quoted_columns)})"
    )
