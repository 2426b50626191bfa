"""Path utilities for any file system that Spark can read."""

import os
import uuid
from contextlib import closing
from urllib.parse import unquote, urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession

# Map Spark's object store URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_owned_folders: set[str] = set()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a single file. False for folders, globs and missing paths."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, sorted by name."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def glob_status(spark: SparkSession, pattern: str) -> list[tuple[str, bool, int]]:
    """Return ``(uri, is_folder, n_bytes)`` for each path matching a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return [
        (status.getPath().toUri().toString(), status.isDirectory(), status.getLen())
        for status in statuses
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the stored size of a file, or the total size of a folder's contents."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Read the number of row groups from a Parquet file's footer."""
    fs, hadoop_path = _locate(spark, path)
    parquet = spark._jvm.org.apache.parquet.hadoop
    with closing(parquet.ParquetFileReader.open(fs.getConf(), hadoop_path)) as reader:
        return reader.getRowGroups().size()


def to_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to an absolute, percent-encoded URI, matching how Spark reports files."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def uri_to_path(uri: str) -> str:
    """Return the decoded path component of a percent-encoded URI."""
    return unquote(urlsplit(uri).path)


def is_within_folder(uri: str, folder_uri: str) -> bool:
    """Return whether a URI is the given folder or a path under it, resolving local symlinks."""
    uri_parts = _split_uri(uri)
    folder_parts = _split_uri(folder_uri)
    return uri_parts[: len(folder_parts)] == folder_parts


def read_metadata_file(spark: SparkSession, path: str) -> str:
    """Read a small metadata file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_metadata_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small metadata file atomically by renaming a temporary file."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not publish {path}")


def allocate_temp_folder(parent: str, prefix: str) -> str:
    """Return a unique folder path under ``parent``, registered so ``remove_temp_folder`` can delete it."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def remove_temp_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder only if ``allocate_temp_folder`` registered it in this process.

    Returns whether the folder was registered.
    """
    if folder not in _owned_folders:
        return False
    fs, hadoop_path = _locate(spark, folder)
    fs.delete(hadoop_path, True)
    _owned_folders.remove(folder)
    return True


def create_application_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a new folder under ``parent`` that is removed when the application ends."""
    folder = allocate_temp_folder(parent, prefix)
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def resolve_arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI. Works in Python workers, which have no JVM access."""
    parts = urlsplit(uri)
    if parts.scheme == "file":
        return pyarrow.fs.LocalFileSystem(), unquote(parts.path)
    scheme = _ARROW_SCHEMES.get(parts.scheme, parts.scheme)
    return pyarrow.fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _split_uri(uri: str) -> list[str]:
    parts = urlsplit(uri)
    path = unquote(parts.path)
    if parts.scheme == "file":
        path = os.path.realpath(path)
    return [parts.scheme, parts.hostname or "", *filter(None, path.split("/"))]
