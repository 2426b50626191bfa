"""Pairwise inner products using block matrix multiplication with bounded block sizes."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_OWNERS_PER_TILE = 512
_CELLS_PER_BLOCK = 2_000_000


def replicate_to_tile_pairs(df: DataFrame, owner_col: str, n_tiles: int) -> DataFrame:
    """Replicate rows so an all-pairs comparison of owners can run as small, independent tasks.

    Owners are hashed into tiles. Each row is replicated to every tile pair ``(low, high)``
    that includes its own ``tile``, so any two owners are compared in exactly one tile pair.
    """
    other_tile = F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))).alias("facing")
    tiled_df = df.select(
        "*", F.pmod(F.hash(owner_col), F.lit(n_tiles)).alias("tile"), other_tile
    )
    return tiled_df.withColumns(
        {"low": F.least("tile", "facing"), "high": F.greatest("tile", "facing")}
    ).drop("facing")


def shared_word_products(counts_df: DataFrame, owner_col: str) -> DataFrame:
    """Return ``(owner_a, owner_b, shared_words, product)`` for each pair of owners that share a word.

    ``counts_df`` is a materialized table of ``(owner_col, word, cnt)`` with string owners, and
    ``product`` is the inner product of two owners' count vectors. ``owner_a`` sorts first, and
    each owner is also paired with itself.

    A self-join would produce one row per owner pair per word. Instead, the word-by-owner
    matrix is split into blocks of bounded size, and each block emits one row per owner pair,
    aggregated over all its words.
    """
    n_owners, n_words = counts_df.agg(
        F.approx_count_distinct(owner_col), F.approx_count_distinct("word")
    ).first()
    n_tiles = max(1, math.ceil(n_owners / _OWNERS_PER_TILE))
    n_bands = max(
        1, math.ceil(n_words * min(n_owners, 2 * _OWNERS_PER_TILE) / _CELLS_PER_BLOCK)
    )
    band = F.pmod(F.xxhash64("word"), F.lit(n_bands)).alias("band")
    cells_df = replicate_to_tile_pairs(
        counts_df.select(F.col(owner_col).alias("owner"), "word", "cnt", band),
        "owner",
        n_tiles,
    )
    products_df = cells_df.groupBy("band", "low", "high").applyInArrow(
        _multiply_block,
        "left string, right string, shared_words bigint, product double",
    )
    pairs = products_df.groupBy(
        F.least("left", "right").alias("owner_a"),
        F.greatest("left", "right").alias("owner_b"),
    )
    return pairs.agg(
        F.sum("shared_words").alias("shared_words"), F.sum("product").alias("product")
    )


def _multiply_block(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
    _, low, high = key
    words = block["word"].combine_chunks().dictionary_encode()
    block = block.append_column("word_no", words.indices)

    def build_tile_matrix(tile: pa.Scalar) -> tuple[pa.Array, np.ndarray]:
        cells = block.filter(pc.equal(block["tile"], tile))
        owners = cells["owner"].combine_chunks().dictionary_encode()
        matrix = np.zeros((len(words.dictionary), len(owners.dictionary)))
        matrix[cells["word_no"].to_numpy(), owners.indices.to_numpy()] = cells[
            "cnt"
        ].to_numpy()
        return owners.dictionary, matrix

    (left_owners, left), (right_owners, right) = build_tile_matrix(
        low
    ), build_tile_matrix(high)
    shared_counts = np.sign(left).T @ np.sign(right)
    row_indices, col_indices = np.nonzero(
        np.triu(shared_counts) if low == high else shared_counts
    )
    return pa.table(
        {
            "left": left_owners.take(row_indices),
            "right": right_owners.take(col_indices),
            "shared_words": shared_counts[row_indices, col_indices].astype(np.int64),
            "product": (left.T @ right)[row_indices, col_indices],
        }
    )
