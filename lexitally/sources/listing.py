"""Distributed file listing, including the hidden and empty files that Spark's readers skip."""

import math
import os
import posixpath
import re
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources import filesystem
from lexitally.sources.filesystem import resolve_arrow_filesystem
from lexitally.sources.scratch import materialize

_ENTRY_SCHEMA = "file_uri string, file_path string, below_root string, is_folder boolean, n_bytes bigint"
_ENTRIES_PER_PAGE = 10_000
# After listing this many entries, a task defers unvisited subfolders to the next pass.
_ENTRIES_PER_PASS = 20_000
BYTES_PER_TASK = 128 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Recursively list a file, folder or glob, returning ``(file_uri, file_path, below_root, n_bytes)`` per file.

    ``file_path`` is relative to ``base_folder``, and ``below_root`` is relative to the glob match
    containing the file. Raises ``FileNotFoundError`` if nothing matches.
    """
    roots = filesystem.glob_status(spark, source)
    if not roots:
        raise FileNotFoundError(f"there is nothing at {source}")
    base = (
        filesystem.uri_to_path(
            filesystem.to_uri(spark, base_folder(spark, source))
        ).rstrip("/")
        + "/"
    )
    root_entries = [
        _make_entry(
            uri.rstrip("/"), filesystem.uri_to_path(uri)[len(base) :], "", *status
        )
        for uri, *status in roots
    ]
    all_entries = new_entries = spark.createDataFrame(
        pa.Table.from_pylist(root_entries)
    )
    n_folders = sum(is_folder for _, is_folder, _ in roots)
    while n_folders:
        n_partitions = min(n_folders, spark.sparkContext.defaultParallelism)
        new_entries = materialize(
            new_entries.filter("is_folder")
            .repartition(n_partitions, "file_uri")
            .mapInArrow(_list_entry_batches, _ENTRY_SCHEMA)
        )
        all_entries = all_entries.union(new_entries)
        n_folders = new_entries.filter("is_folder").count()
    return all_entries.filter(~F.col("is_folder")).drop("is_folder")


def base_folder(spark: SparkSession, source: str) -> str:
    """Return ``source`` for a folder, its parent for a file, or the last folder before a glob's first wildcard."""
    prefix = re.split(r"[*?\[{]", source)[0]
    return (
        source
        if prefix == source and not filesystem.is_file(spark, source)
        else posixpath.dirname(prefix) or "."
    )


def repartition_by_size(splits: DataFrame) -> DataFrame:
    """Repartition files or file splits, choosing the partition count from their total ``n_bytes``."""
    total_bytes = splits.agg(F.sum(F.col("n_bytes") + _FILE_OPEN_COST_BYTES)).first()[0]
    if total_bytes is None:
        return splits.limit(0)
    parallelism = splits.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        math.ceil(total_bytes / BYTES_PER_TASK),
        min(parallelism, math.ceil(total_bytes / (8 << 20))),
    )
    return splits.repartition(n_partitions, *splits.columns)


def _list_entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = _walk(folder for batch in batches for folder in batch.to_pylist())
    while page := list(islice(entries, _ENTRIES_PER_PAGE)):
        yield pa.RecordBatch.from_pylist(page)


def _walk(folders: Iterator[dict]) -> Iterator[dict]:
    n_listed = 0
    for root in folders:
        stack = [root]
        while stack and (stack[-1] is root or n_listed < _ENTRIES_PER_PASS):
            for entry in _list_folder(stack.pop()):
                n_listed += 1
                if entry["is_folder"] and n_listed < _ENTRIES_PER_PASS:
                    stack.append(entry)
                else:
                    yield entry
        yield from stack


def _list_folder(folder: dict) -> Iterator[dict]:
    fs, path = resolve_arrow_filesystem(folder["file_uri"])
    if isinstance(fs, pyarrow.fs.LocalFileSystem):
        # Unlike Arrow, os.scandir does not load the entire listing into memory.
        entries = (
            (entry.name, entry.is_dir(), entry.stat().st_size)
            for entry in os.scandir(path)
        )
    else:
        file_infos = fs.get_file_info(pyarrow.fs.FileSelector(path))
        entries = (
            (entry.base_name, not entry.is_file, entry.size or 0)
            for entry in file_infos
        )
    for name, is_folder, n_bytes in entries:
        paths = (
            posixpath.join(folder[column], name)
            for column in ("file_path", "below_root")
        )
        yield _make_entry(
            f"{folder['file_uri']}/{quote(name)}", *paths, is_folder, n_bytes
        )


def _make_entry(
    uri: str, path: str, below_root: str, is_folder: bool, n_bytes: int
) -> dict:
    return {
        "file_uri": uri,
        "file_path": path,
        "below_root": below_root,
        "is_folder": is_folder,
        "n_bytes": n_bytes,
    }
