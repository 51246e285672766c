"""Helpers for building small synthetic corpora and checking queries against reference SQL."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from hirelake.llm.queries import read_sql_statement
from hirelake.schemas import INT, LONG, TEXT, build_schema
from tests.support import assert_same_rows, make_df

DOCUMENTS = build_schema(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
LABELS = build_schema(doc_id=LONG, quality=INT, toxic=INT)
BENCHMARK = build_schema(item_id=LONG, text=TEXT)
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "place",
        "first",
        "range",
        "serial",
        "block",
        "candidates",
        "bucket",
        "data",
    ),
    *(
        "start",
        "end",
        "base",
        "host",
        "path",
        "shape",
        "keep",
        "junk",
        "rank",
        "_salt",
        "a.b",
    ),
    *(
        "secrets",
        "overlap",
        "language",
        "component_id",
        "shard",
        "slot",
        "offset",
        "removed",
    ),
)


def table(spark, schema, records: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples of values for the schema's leading columns."""
    return make_df(
        spark, schema, (dict(zip(schema.names, record)) for record in records)
    )


def make_documents_df(spark, records: Iterable[tuple]) -> DataFrame:
    return table(spark, DOCUMENTS, records)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    placeholder = create_map(lit("extra"), lit(1))
    return df.select(
        "*", *(placeholder.alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words(seed: int, count: int) -> list[str]:
    """Generate `count` synthetic words determined by `seed`."""
    rng = random.Random(seed)
    syllables = [
        "ta",
        "ri",
        "mo",
        "sun",
        "el",
        "ki",
        "no",
        "ver",
        "ul",
        "pa",
        "so",
        "wi",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: int, count: int = 60) -> str:
    return " ".join(words(seed, count))


def assert_matches_sql(result_df: DataFrame, data_dir: str, query_name: str) -> None:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        expected = connection.sql(read_sql_statement(query_name)).to_arrow_table()
    assert_same_rows(result_df.select(expected.column_names), expected.to_pylist())
