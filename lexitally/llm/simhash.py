"""Near-duplicate document detection by the Hamming distance between 64-bit SimHash fingerprints.

Distances are computed exactly, one tile pair at a time, using XOR and popcount. All fingerprints in
a tile have the same popcount, and tile pairs whose popcounts differ by more than the radius are pruned.

Pruning alone would leave half of all pairs, so fingerprints are first partitioned without loss of
recall (Manku et al., 2007): given ``radius + k`` disjoint bit bands, two fingerprints within the radius
must match in at least ``k``, so only tiles that match in such a combination of bands are paired. Band
width and ``k`` grow with the corpus, which keeps groups of chance collisions at about the same size.
"""

import math
import re
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexitally.functions.columns import ColumnOrName
from lexitally.llm.columns import document_key, unique_column_name
from lexitally.llm.tiles import deduplicate_by_content, tile_pairs, with_components
from lexitally.llm.words import encode_utf8
from lexitally.operators.skew import join_lookup
from lexitally.sources.scratch import materialize

_SEED = 42
# Split long texts at word boundaries into chunks small enough for the per-bit counts to fit in 16 bits.
_TEXT_CHUNK_REGEX = re.compile(rb"(?s).{1,65536}\S*")
# Compare tile rows in small batches so that the result stays in the CPU cache.
_ROWS_PER_BATCH = 64


def fingerprint(text: ColumnOrName, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a ``bigint``.

    The text is split on ASCII whitespace, with A to Z lowercased. Each shingle of ``shingle_words``
    consecutive words (or all words, if there are fewer) is joined by spaces and hashed with XXH64. A bit
    is set if it is set in more than half of these hashes. Null texts and texts with no words return zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_fingerprint(encoded, shingle_words)
            for encoded in encode_utf8(texts)
        )
        return pa.array(np.frombuffer(fingerprints, "<i8"))

    return simhash(text)


def group_near_duplicates(
    docs: DataFrame,
    radius: int = 3,
    shingle_words: int = 3,
    *,
    tile_size: int = 2048,
    group_size: int = 16_384,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)``, labeling each connected component with its lowest id.

    Two documents are linked if their fingerprints differ in at most ``radius`` bits. All texts with
    no words have fingerprint zero and so share a component. Every row gets a result and is linked by
    its own text, regardless of its id. ``component_id`` is null if all ids in the component are null.

    Args:
        tile_size: Approximate maximum number of fingerprints per tile.
        group_size: Target maximum number of fingerprints that collide by chance in a combination of bands.
    """
    if not 0 <= radius < 64 or shingle_words < 1:
        raise ValueError(
            "the radius must be 0 to 63 bits, and a shingle at least one word"
        )
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    distinct = deduplicate_by_content(fingerprints, "doc_id", ["fingerprint"])
    masks = routing_masks(distinct.count(), radius, group_size)
    routed = distinct.select(
        "id",
        "n_copies",
        "fingerprint",
        F.bit_count("fingerprint").alias("level"),
        _explode_masked_fingerprints(masks),
    )
    pairs = tile_pairs(routed, ["mask_no", "masked_bits"], tile_size, reach=radius)
    grouped = with_components(
        distinct, pairs, partial(_find_pairs_within_radius, radius=radius)
    )
    component_lookup = grouped.select("fingerprint", "n_copies", "component_id")
    return join_lookup(
        fingerprints, component_lookup, "fingerprint", weight="n_copies"
    ).drop("n_copies")


def drop_near_duplicates(
    docs: DataFrame, radius: int = 3, shingle_words: int = 3
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each group found by ``group_near_duplicates``.

    A row with a null id is kept only if all ids in its group are null. Ties go to the lowest text hash.
    Texts are shuffled once if there are duplicate rows or the rows to drop are too many to broadcast.
    Otherwise they are not shuffled.
    """
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("is_unnamed"), document_key().alias("document")
    )
    groups = group_near_duplicates(
        docs.select(sort_key.alias("doc_id"), "text"), radius, shingle_words
    )
    key_counts = groups.groupBy(
        "doc_id", (F.col("doc_id") != F.col("component_id")).alias("goes")
    ).count()
    is_repeated = F.col("count") > 1
    duplicates = materialize(key_counts.filter(F.col("goes") | is_repeated))

    key_column = unique_column_name(docs, "document")
    drop_key_column = unique_column_name(docs, "outranked")
    # Materialized fields are nullable. An implicit cast in the join would hide the existing partitioning.
    keyed = docs.withColumn(
        key_column, sort_key.cast(duplicates.schema["doc_id"].dataType)
    )
    if not duplicates.filter(is_repeated).isEmpty():
        keyed = keyed.dropDuplicates([key_column])
    keys_to_drop = duplicates.filter("goes").select(
        F.col("doc_id").alias(drop_key_column)
    )
    # An anti join could be pushed below dropDuplicates, where it would need an extra shuffle.
    joined = keyed.join(
        keys_to_drop, F.col(key_column) == F.col(drop_key_column), "left"
    )
    return joined.filter(F.col(drop_key_column).isNull()).drop(
        key_column, drop_key_column
    )


def routing_masks(n_fingerprints: int, radius: int, group_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    Using more masks allows wider masks and smaller groups, but replicates each fingerprint once per mask.
    The chosen layout minimizes mask count times expected group size, with ``group_size`` as the size floor.
    """

    def estimate_cost(layout: tuple[int, int]) -> float:
        n_matching, width = layout
        return math.comb(radius + n_matching, n_matching) * max(
            n_fingerprints / 2 ** (n_matching * width), group_size
        )

    layouts = [
        (k, width)
        for k in range(1, 65 - radius)
        for width in range(1, 64 // (radius + k) + 1)
    ]
    n_matching, width = min(layouts, key=estimate_cost)
    band_masks = [
        ((1 << width) - 1) << (band * width) for band in range(radius + n_matching)
    ]
    return [sum(selected) for selected in combinations(band_masks, n_matching)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts, n_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _TEXT_CHUNK_REGEX.finditer(text):
        words = (
            words[max(0, len(words) - shingle_words + 1) :] + chunk[0].lower().split()
        )
        shingles = map(
            b" ".join, zip(*(words[start:] for start in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    if words and not n_shingles:
        return xxh64_intdigest(b" ".join(words), _SEED).to_bytes(8, "little")
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _explode_masked_fingerprints(masks: list[int]) -> Column:
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    masked = [F.col("fingerprint").bitwiseAND(mask) for mask in signed_masks]
    return F.posexplode(F.array(*masked)).alias("mask_no", "masked_bits")


def _find_pairs_within_radius(
    left: pa.StructArray, right: pa.StructArray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    left_fps, right_fps = (
        tile.field("fingerprint").to_numpy().view(np.uint64) for tile in (left, right)
    )
    flat_indices = [
        start * len(right_fps)
        + np.flatnonzero(
            np.bitwise_count(left_fps[start:][:_ROWS_PER_BATCH, None] ^ right_fps)
            <= radius
        )
        for start in range(0, len(left_fps), _ROWS_PER_BATCH)
    ]
    return np.divmod(np.concatenate(flat_indices), len(right_fps))
