"""Inspect the contents of a single file in constant memory. Runs in Python workers."""

import bz2
import codecs
import gzip
import zlib
from collections.abc import Iterator
from typing import BinaryIO

_CHUNK_BYTES = 1 << 20
COMPRESSED_EXTENSIONS = (".gz", ".bz2")


class CorruptFileError(Exception):
    """Raised when a compressed file is corrupt or truncated."""


def decompressed_chunks(name: str, stream: BinaryIO) -> Iterator[bytes]:
    """Yield a file's bytes in chunks, decompressing all members if it is compressed."""
    if not name.endswith(COMPRESSED_EXTENSIONS):
        yield from _read_chunks(stream)
        return
    try:
        yield from (
            _read_chunks(gzip.GzipFile(fileobj=stream))
            if name.endswith(".gz")
            else _bzip2_chunks(stream)
        )
    except (OSError, EOFError, zlib.error) as error:
        raise CorruptFileError(f"damaged compressed file {name}: {error}") from error


def content_chunks(name: str, stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks, stripping a leading UTF-8 byte-order mark (BOM)."""
    chunks = decompressed_chunks(name, stream)
    head = b""
    for chunk in chunks:
        head += chunk
        if len(head) >= len(codecs.BOM_UTF8):
            break
    yield head.removeprefix(codecs.BOM_UTF8)
    yield from chunks


def inspect_content(
    name: str, n_bytes: int, stream: BinaryIO
) -> tuple[str, int | None]:
    """Return a file's status (damaged, empty, bad_encoding or ok) and line count (``None`` if damaged)."""
    if n_bytes == 0:
        return "empty", 0
    decoder = codecs.getincrementaldecoder("utf-8")()
    is_utf8, n_lines, last_byte = True, 0, b""
    try:
        for chunk in filter(None, content_chunks(name, stream)):
            # Count CRLF as one line ending, even if it spans a chunk boundary.
            n_lines += (
                chunk.count(b"\n")
                + chunk.count(b"\r")
                - (last_byte + chunk).count(b"\r\n")
            )
            last_byte = chunk[-1:]
            is_utf8 = is_utf8 and _can_decode(decoder, chunk)
    except CorruptFileError:
        return "damaged", None
    if not last_byte:
        return "empty", 0
    if last_byte not in b"\r\n":
        n_lines += 1
    return ("ok" if is_utf8 and _can_decode(decoder, b"") else "bad_encoding"), n_lines


def _read_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while chunk := stream.read(_CHUNK_BYTES):
        yield chunk


def _bzip2_chunks(stream: BinaryIO) -> Iterator[bytes]:
    # Avoid bz2.open: it treats a later member with a corrupt start as trailing garbage and silently drops it.
    unused_data = b""
    while data := unused_data or stream.read(_CHUNK_BYTES):
        decompressor = bz2.BZ2Decompressor()
        yield decompressor.decompress(data, _CHUNK_BYTES)
        while not decompressor.eof:
            data = stream.read(_CHUNK_BYTES) if decompressor.needs_input else b""
            if decompressor.needs_input and not data:
                raise EOFError("the last member stops short")
            yield decompressor.decompress(data, _CHUNK_BYTES)
        unused_data = decompressor.unused_data


def _can_decode(decoder: codecs.IncrementalDecoder, chunk: bytes) -> bool:
    try:
        decoder.decode(chunk, final=not chunk)
    except UnicodeDecodeError:
        return False
    return True
