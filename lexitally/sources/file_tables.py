"""Write a table of file paths and contents to a folder as individual files."""

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lexitally.sources import filesystem
from lexitally.sources.filesystem import resolve_arrow_filesystem
from lexitally.sources.scratch import scratch_folder

_TEMP_FOLDER = ".unpacking"


def unpack_files(files: DataFrame, folder: str | None = None) -> str:
    """Write each row's ``file_bytes`` to its ``file_path`` under a shared folder and return the folder.

    Each file is written to a hidden temporary path and then renamed, so readers never see
    partial files and task retries are idempotent. Paths outside the folder raise an error.
    ``folder`` defaults to a new scratch folder.
    """
    spark = files.sparkSession
    folder = folder or scratch_folder(spark, "files")
    filesystem.make_folder(spark, f"{folder}/{_TEMP_FOLDER}")
    folder_uri = filesystem.to_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_filesystem(folder_uri)
        temp_path = posixpath.join(root, _TEMP_FOLDER, f".{uuid.uuid4().hex}")
        for batch in batches:
            for file_path, content in zip(
                batch["file_path"].to_pylist(), batch["file_bytes"]
            ):
                if file_path.startswith("/") or ".." in file_path.split("/"):
                    raise ValueError(f"{file_path} is not a path inside the folder")
                target_path = posixpath.join(root, file_path)
                fs.create_dir(posixpath.dirname(target_path))
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, target_path)
            yield batch.select(["file_path"])

    written_paths = files.select("file_path", "file_bytes").mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()
    return folder
