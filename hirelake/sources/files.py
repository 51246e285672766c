"""File utilities built on the Hadoop FileSystem API, so they support any path Spark can read."""

import re

from pyspark.sql import SparkSession

# Spark creates this file last, once everything else in a folder is written.
SUCCESS_MARKER = "_SUCCESS"
# Write options that enable the marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` has the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names directly under `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the `column=value` partitions directly under `folder`."""
    prefix = f"{column}="
    names = child_names(spark, folder)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def find(spark: SparkSession, folder: str, name_glob: str) -> list[str]:
    """List the relative file paths under `folder` in which any segment matches `name_glob`."""
    fs, _ = _get_fs_and_path(spark, folder)
    root = absolute_path(spark, folder).rstrip("/")

    def glob_status(pattern: str):
        return fs.globStatus(_get_fs_and_path(spark, pattern)[1]) or []

    paths = set()
    parent_glob = re.sub(r"[][\\*?{}]", r"\\\g<0>", root)
    while glob_status(f"{parent_glob}/*"):
        for status in glob_status(f"{parent_glob}/{name_glob}"):
            file_iter = fs.listFiles(status.getPath(), True)
            while file_iter.hasNext():
                paths.add(
                    file_iter.next().getPath().toString().removeprefix(f"{root}/")
                )
        parent_glob += "/*"
    return sorted(paths)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, without URI encoding."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file to a temporary path, then rename it once it is complete."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.tmp")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, f"{path}.tmp", path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to a path that does not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, raising `FileExistsError` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    create_folder(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder that the caller created during this application."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
