"""Readers for folders of multi-line JSON array files, as written by a simple crawler.

All `.json` files are read recursively. A valid file contains an array of records or a single
record, or is empty. Any other file yields one row with its text in the corrupt record column and
null fields. Files are read whole and validated here because Spark's JSON reader ignores malformed
trailing content, yet rejects an entire file over a single type mismatch.

Spark's readers skip files and folders whose names start with `.` or `_`. These hidden files are
listed separately and read on the executors with PyArrow.
"""

from collections.abc import Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    forall,
    isnotnull,
    lit,
    posexplode,
    regexp_replace,
    replace,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from hirelake.functions.common import let
from hirelake.functions.json_text import array_objects, read_paths, well_formed
from hirelake.schemas import (
    CORRUPT_COLUMN,
    EMPTY_SCHEMA,
    RAW_RECORD,
    TEXT,
    build_schema,
)
from hirelake.sources import files
from hirelake.sources.raw_layer import STREAM_OPTIONS

# Columns that uniquely identify a record.
ARRAY_FILE_ORDER = ("file_path", "item")

_PATH_SCHEMA = build_schema(file_path=TEXT)
# Names that Spark treats as hidden, as a Hadoop glob and as a regex for relative paths.
_HIDDEN_NAME_GLOB = "{[._]*,*._COPYING_}"
_HIDDEN_PATH_PATTERN = r"(?<![^/])[._]|\._COPYING_/"
_FILES_PER_TASK = 256


def read_array_files(
    spark: SparkSession, folder: str, extra_fields: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Read the records under `folder` with their `extra_fields`, `file_path` and `item` index."""
    if not files.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}")
    visible_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    files_df = _visible_file_contents(visible_df, folder)
    if hidden_paths := _list_hidden_files(spark, folder):
        files_df = files_df.unionByName(
            _read_file_contents(_path_table(spark, hidden_paths), folder)
        )
    elif visible_df.isEmpty() and not visible_df.inputFiles():
        raise FileNotFoundError(f"There is no .json file below {folder}")
    return _explode_records(files_df, extra_fields)


def stream_array_files(
    spark: SparkSession,
    folder: str,
    register: str,
    extra_fields: StructType = EMPTY_SCHEMA,
) -> DataFrame:
    """Streaming version of `read_array_files`. Hidden files are read once listed in `register`."""
    visible_df = spark.readStream.options(**STREAM_OPTIONS).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    hidden_df = spark.readStream.options(**STREAM_OPTIONS).json(
        f"{register}/*.json", _PATH_SCHEMA
    )
    return _explode_records(
        _visible_file_contents(visible_df, folder).unionByName(
            _read_file_contents(hidden_df, folder)
        ),
        extra_fields,
    )


def register_hidden_files(spark: SparkSession, folder: str, register: str) -> None:
    """Append the paths of new hidden files under `folder` to the manifest folder `register`."""
    if hidden_paths := _list_hidden_files(spark, folder):
        new_df = _path_table(spark, hidden_paths)
        if files.exists(spark, register):
            new_df = new_df.join(
                spark.read.json(register, _PATH_SCHEMA), "file_path", "anti"
            )
        if not new_df.isEmpty():
            new_df.write.json(register, mode="append")


def _list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    return [
        path
        for path in files.find(spark, folder, _HIDDEN_NAME_GLOB)
        if path.endswith(".json")
    ]


def _path_table(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    paths_df = spark.createDataFrame(pa.table({"file_path": paths}), _PATH_SCHEMA)
    return paths_df.repartition(len(paths) // _FILES_PER_TASK + 1)


def _visible_file_contents(df: DataFrame, folder: str) -> DataFrame:
    """Return each file's relative `file_path` and `text`, excluding hidden paths."""
    depth = (
        urlsplit(files.qualified_uri(df.sparkSession, folder))
        .path.rstrip("/")
        .count("/")
    )
    rel_path = regexp_replace(
        "_metadata.file_path", rf"^[^/]*(//[^/]*)?/([^/]+/){{{depth}}}", ""
    )
    decoded_path = url_decode(replace(rel_path, lit("+"), lit("%2B")))
    files_df = df.select(decoded_path.alias("file_path"), col("value").alias("text"))
    return files_df.filter(~col("file_path").rlike(_HIDDEN_PATH_PATTERN))


def _read_file_contents(paths_df: DataFrame, folder: str) -> DataFrame:
    root_uri = files.qualified_uri(paths_df.sparkSession, folder)

    @arrow_udf("binary")
    def read_files(paths: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(root_uri)

        def read_file(path: str) -> bytes:
            with fs.open_input_stream(f"{root}/{path}", compression=None) as stream:
                return stream.read()

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return paths_df.withColumn("text", read_files("file_path").cast("string"))


def _explode_records(files_df: DataFrame, extra_fields: StructType) -> DataFrame:
    records = posexplode(_parse_file_records(col("text"), extra_fields)).alias(
        "item", "record"
    )
    columns = (*RAW_RECORD.names, *extra_fields.names, CORRUPT_COLUMN)
    df = files_df.filter(col("text").rlike(r"\S")).select("file_path", records)
    return df.select(
        *ARRAY_FILE_ORDER, *(col("record")[name].alias(name) for name in columns)
    )


def _parse_file_records(text: Column, extra_fields: StructType) -> Column:
    """Parse a file into an array of records. A corrupt file yields one with only the raw text."""
    scalar_fields = [name for name in RAW_RECORD.names if name != "tags"]

    def parse_record(record: Column) -> Column:
        parsed = read_paths(
            coalesce(record, lit("{}")), scalar_fields, ["tags"], extra_fields
        )
        return let(
            parsed,
            lambda row: row.withField(CORRUPT_COLUMN, when(record.isNull(), text)),
        )

    records = coalesce(
        let(
            array_objects(text),
            lambda objects: when(forall(objects, isnotnull), objects),
        ),
        let(well_formed(text), lambda value: when(value.startswith("{"), array(value))),
        array(lit(None)),
    )
    return transform(records, parse_record)
