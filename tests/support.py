"""Helpers for building test inputs and comparing results with SQL or Python reference output."""

import math
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.operators.star import Warehouse
from hirelake.queries import load_sql
from hirelake.schemas import RAW_POSTINGS, TABLES, TEXT, WAREHOUSE_TABLES, build_schema

TODAY = date(2026, 3, 31)
NOW = datetime(2026, 3, 31, 9, tzinfo=timezone.utc)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_df(
    spark: SparkSession, schema: StructType, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from the records, filling missing columns with null."""
    return spark.createDataFrame(_arrow(schema, records), schema)


def make_raw_row(seq: int, **overrides) -> dict:
    """Build a raw row from valid defaults and the given `overrides`."""
    defaults = {
        "id": str(seq),
        "title": "Data Engineer",
        "_country": "us",
        "_source": "paged",
    }
    return (
        {"seq": seq, "run_date": TODAY, "_ingested_at": "2026-03-31T08:00:00Z"}
        | defaults
        | overrides
    )


def make_raw_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    return make_df(spark, RAW_POSTINGS, records)


def make_warehouse(spark: SparkSession, **tables: Iterable[Mapping]) -> Warehouse:
    return Warehouse(
        *(
            make_df(spark, schema, tables.get(name, ()))
            for name, schema in WAREHOUSE_TABLES.items()
        )
    )


def get_file_mtimes(directory: Path | str) -> dict[Path, int]:
    """Return the mtime of every file under `directory`, for asserting that none was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all known tables to `data_dir` and return its path. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            _arrow(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, column: str) -> list:
    return [row[column] for row in rows(df)]


def evaluate(
    spark: SparkSession, expression: Callable[[Column], Column], texts: Iterable
) -> list:
    """Evaluate a column expression on each text and return the results in input order."""
    input_df = make_df(
        spark, build_schema(text=TEXT), ({"text": text} for text in texts)
    )
    return collect_column(
        input_df.select(expression(col("text")).alias("value")), "value"
    )


def project(records: Iterable[Mapping], columns: Iterable[str]) -> list[dict]:
    """Select `columns` from each record, using None for missing keys."""
    return [{name: record.get(name) for name in columns} for record in records]


def sql_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run one of the library's SQL queries in DuckDB and return its rows."""
    return run_sql(data_dir, load_sql(query_name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    expected = run_sql(data_dir, statement)
    expected_dtypes = [
        (f.name, f.dataType.simpleString()) for f in from_arrow_schema(expected.schema)
    ]
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df, expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match in any order. NaN equals NaN, and floats use a relative tolerance."""
    actual_rows, expected_rows = (
        sorted(rows(data) if isinstance(data, DataFrame) else data, key=_sort_key)
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row.keys() == expected_row.keys()
        pairs = {name: (actual_row[name], expected_row[name]) for name in actual_row}
        mismatches = {
            name: pair for name, pair in pairs.items() if not _values_match(*pair)
        }
        assert (
            not mismatches
        ), f"(found, expected) differ in {mismatches} of {actual_row}"
    assert len(actual_rows) == len(expected_rows)


def _arrow(schema: StructType, records: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = [
        (value is None, str(value)) for value in values if not isinstance(value, float)
    ]
    return non_float_key, [
        f"{value + 0.0:.9g}" for value in values if isinstance(value, float)
    ]
