"""Restore a raw folder that was archived as a table of (file_path, body) rows."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
)
from pyspark.sql.types import StructType

from hirelake.schemas import EMPTY_SCHEMA
from hirelake.sources import files
from hirelake.sources.array_files import read_array_files
from hirelake.sources.scratch import scratch_folder


def restore_files(archive_df: DataFrame, folder: str) -> int:
    """Write the archived files under `folder` from the executors and return the file count.

    Safe names are preserved. Others are escaped to prevent path traversal; `archived_path`
    recovers the original. The folder must be on a file system that PyArrow can write to.
    """
    root_uri = files.qualified_uri(archive_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for batch in batches:
            for path, body in zip(batch["path"], batch["body"]):
                _write_file(fs, f"{root}/{path}", body.as_py())
            yield pa.RecordBatch.from_pydict({"files": [batch.num_rows]})

    files_df = archive_df.select(
        _escaped_path(col("file_path")).alias("path"), col("body").cast("binary")
    )
    return (
        files_df.mapInArrow(write_partition, "files long")
        .agg(F.sum("files"))
        .first()[0]
        or 0
    )


def restore_to_scratch(archive_df: DataFrame) -> str:
    """Restore the archive into a new scratch folder and return its path."""
    folder = scratch_folder(archive_df.sparkSession, "raw-files")
    restore_files(archive_df, folder)
    return folder


def read_archive(
    archive_df: DataFrame, extra_fields: StructType = EMPTY_SCHEMA
) -> DataFrame:
    """Restore the archive and read it as a raw folder, keeping the original file paths."""
    df = read_array_files(
        archive_df.sparkSession, restore_to_scratch(archive_df), extra_fields
    )
    return df.withColumn("file_path", archived_path(col("file_path")))


def archived_path(restored_path: Column) -> Column:
    """Unescape a restored file's path to get its original path in the archive."""
    return url_decode(regexp_replace(restored_path, "!/|~", ""))


def _escaped_path(path: Column) -> Column:
    """URL-encode the path, then sanitize its segments with markers the encoding never emits.

    '!/' splits a segment that is too long; '~' prefixes one that is empty, '.' or '..'.
    """
    encoded_path = replace(url_encode(path), lit("%2F"), lit("/"))
    split_path = regexp_replace(encoded_path, "[^/]{200}(?=[^/]{20})", "$0!/")
    return regexp_replace(split_path, r"(?<![^/])(?=\.{0,2}(?![^/]))", "~")


def _write_file(fs: FileSystem, path: str, content: bytes) -> None:
    """Write to a hidden temp file and rename it, so a failed task never exposes a partial file."""
    parent = posixpath.dirname(path)
    temp_path = f"{parent}/.{uuid.uuid4().hex}"
    fs.create_dir(parent)
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)
