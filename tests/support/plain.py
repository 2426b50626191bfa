"""Plain Python reference implementations of the text functions, used to compute expected results."""

import bz2
import gzip
import math
import re
import struct
from collections import Counter, defaultdict

import xxhash

_SPARK_HASH_SEED = 42


def tokens(line: str | None) -> list[str]:
    if not line:
        return [] if line is None else [""]
    parts = re.split("[^a-zA-Z0-9]", line)
    while parts and not parts[-1]:
        parts.pop()
    return parts


def words(text: str | None) -> list[str]:
    return [token.lower() for token in tokens(text) if token]


def lines(text: str | None) -> list[str]:
    parts = re.split("\r\n|\r|\n", text or "")
    return parts if parts[-1] else parts[:-1]


def file_lines(path: str, content: bytes) -> list[str]:
    if content and path.endswith((".gz", ".bz2")):
        content = (
            gzip.decompress(content)
            if path.endswith(".gz")
            else bz2.decompress(content)
        )
    return lines(content.decode("utf-8-sig", "replace"))


def word_counts_by(rows: list[dict], column: str) -> dict[object, Counter]:
    """Count words grouped by ``column``, omitting groups with no words."""
    counts = defaultdict(Counter)
    for row in rows:
        counts[row[column]].update(words(row["line"]))
    return {key: counter for key, counter in counts.items() if counter}


def random_weight(seed: int, *key_parts: bytes) -> int:
    """Chain the argument hashes like Spark's xxhash64 and return the signed last digit."""
    hash_value = _SPARK_HASH_SEED
    for part in (struct.pack("<q", seed), *key_parts):
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    (signed_hash,) = struct.unpack("<q", struct.pack("<Q", hash_value))
    return int(math.copysign(abs(signed_hash) % 10, signed_hash))
