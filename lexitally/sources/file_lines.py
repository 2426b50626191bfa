"""Read listed files as lines with byte offsets, which Spark's text reader does not expose."""

import codecs
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.sources.file_content import COMPRESSED_EXTENSIONS, decompressed_chunks
from lexitally.sources.filesystem import resolve_arrow_filesystem
from lexitally.sources.listing import BYTES_PER_TASK, repartition_by_size

_BYTES_PER_BATCH = 4 << 20


def read_listed_files(
    files: DataFrame, split_bytes: int = BYTES_PER_TASK // 4
) -> DataFrame:
    """Expand rows with ``file_uri`` and ``n_bytes`` into one row per line, adding ``byte_offset`` and ``line``.

    The offset counts all decompressed bytes before a line, including any byte-order mark.
    Uncompressed files are split across tasks; each compressed file is streamed by a single task.
    """
    is_compressed = F.concat(F.lit("."), F.substring_index("file_uri", ".", -1)).isin(
        *COMPRESSED_EXTENSIONS
    )
    split_size = F.when(is_compressed, F.col("n_bytes")).otherwise(split_bytes)
    split_offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col("n_bytes") - 1, split_size
    )
    splits = files.filter(F.col("n_bytes") > 0).withColumn(
        "byte_offset", F.explode(split_offsets)
    )
    splits = repartition_by_size(
        splits.withColumn(
            "n_bytes", F.least(split_size, F.col("n_bytes") - F.col("byte_offset"))
        )
    )
    schema = (
        splits.drop("n_bytes").withColumn("line", F.lit(None).cast("binary")).schema
    )
    return splits.mapInArrow(_read_splits, schema).withColumn(
        "line", F.make_valid_utf8(F.col("line").cast("string"))
    )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for splits in batches:
        records, buffered_bytes = [], 0
        for split_index, split in enumerate(
            splits.select(["file_uri", "byte_offset", "n_bytes"]).to_pylist()
        ):
            for offset, line in _read_split_lines(*split.values()):
                records.append((split_index, offset, line))
                buffered_bytes += len(line) + len(split["file_uri"])
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield _build_batch(splits, records)
                    records, buffered_bytes = [], 0
        if records:
            yield _build_batch(splits, records)


def _build_batch(
    splits: pa.RecordBatch, records: list[tuple[int, int, bytes]]
) -> pa.RecordBatch:
    split_indices, offsets, lines = map(pa.array, zip(*records))
    file_metadata = splits.drop_columns(["n_bytes", "byte_offset"]).take(split_indices)
    return file_metadata.append_column("byte_offset", offsets).append_column(
        "line", lines
    )


def _read_split_lines(
    uri: str, start: int, n_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, line)`` for each line that starts in the split, or every line of a compressed file."""
    fs, path = resolve_arrow_filesystem(uri)
    end = float("inf") if path.endswith(COMPRESSED_EXTENSIONS) else start + n_bytes
    with fs.open_input_file(path) as stream:
        # Start one byte early: the full or partial line at that offset belongs to the previous split.
        position = stream.seek(max(start - 1, 0))
        for lines in _reassemble_lines(decompressed_chunks(path, stream)):
            *offsets, position = accumulate(map(len, lines), initial=position)
            for offset, line in zip(offsets, lines):
                if offset >= end:
                    return
                content = line if offset else line.removeprefix(codecs.BOM_UTF8)
                if content and offset >= start:
                    yield offset, content.rstrip(b"\r\n")


def _reassemble_lines(chunks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Yield lists of lines with their endings, buffering each chunk's last line in case it or its CRLF is incomplete."""
    buffer: list[bytes] = []
    for chunk in chunks:
        buffer.append(chunk)
        if b"\n" in chunk or b"\r" in chunk:
            *lines, last_line = b"".join(buffer).splitlines(keepends=True)
            buffer = [last_line]
            yield lines
    yield b"".join(buffer).splitlines(keepends=True)
