"""Near-duplicate grouping of embeddings by exact cosine similarity, prefiltered with tiled int8 matrix products.

A unit vector u is quantized to int8 codes times a scale, with a quantization error of known norm e(u).
By Cauchy-Schwarz, the dot product of two quantized vectors differs from the true cosine by at most
``e(u) + e(v) + e(u) e(v)``. Only candidate pairs that could reach the threshold within this bound are
recomputed in double precision, so there are no false negatives or false positives.

All pairs within a label are compared, so the cost is quadratic in the number of distinct vectors per
label, although memory per task is not. For large tables, use fine-grained labels such as cluster ids.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.llm.tiles import deduplicate_by_content, tile_pairs, with_components
from lexitally.operators.skew import join_lookup

_MAX_QUANTIZED_VALUE = 127
# Well above the rounding error of the few single-precision operations that compute the bound.
_ROUNDING_TOLERANCE = 1e-5
_ROWS_PER_BATCH = 128


def group_similar_vectors(
    embeddings: DataFrame, threshold: float = 0.93, *, tile_size: int = 8192
) -> DataFrame:
    """Group similar ``(vec_id, embedding, label)`` rows and return ``(vec_id, n_links, component_id, kept)``.

    Two vectors are linked if they have the same label and dimension and a cosine similarity of at least
    ``threshold``. ``n_links`` counts a vector's direct links, ``component_id`` is the lowest id in its
    connected component, and ``kept`` is true for the vector with that id.

    A vector has no links if its label is null, or if it is null, empty, all zeros or contains a null
    or non-finite element. Every row appears in the result and counts as a separate vector, regardless of
    its id. If all ids in a component are null, its ``component_id`` is null and all its rows are kept.

    Args:
        tile_size: Approximate maximum number of vectors per tile. Each vector is shuffled once per tile in
            its label, and a task holds a few tiles in memory, so lower this only for high-dimensional vectors.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    vectors = embeddings.select("vec_id", "label", "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    valid_vectors = vectors.filter(is_valid)

    deduplicated = deduplicate_by_content(
        valid_vectors, "vec_id", ["label", "embedding"]
    )
    tile_input = deduplicated.drop("lowest_id").withColumns(
        {"n_dimensions": F.size("embedding"), "level": F.lit(0)}
    )
    pairs = tile_pairs(tile_input, ["label", "n_dimensions"], tile_size)
    nodes = deduplicated.select("id", "lowest_id", "n_copies", _vector_digest())
    components = with_components(
        nodes, pairs, partial(_find_pairs_above_threshold, threshold=threshold)
    )

    n_links = (F.col("n_linked") + F.col("n_copies") - 1).alias("n_links")
    lookup = components.select("digest", "n_copies", n_links, "component_id")
    members = join_lookup(
        valid_vectors.select("vec_id", _vector_digest()),
        lookup,
        "digest",
        weight="n_copies",
    )
    invalid_singletons = vectors.filter(~is_valid.eqNullSafe(True)).select(
        "vec_id", F.lit(0), "vec_id"
    )
    result = members.select("vec_id", "n_links", "component_id").union(
        invalid_singletons
    )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


class QuantisedVectors:
    """A matrix of row vectors together with their int8 quantization.

    Attributes:
        codes, scales: Each L2-normalized row is approximately ``codes * scale``.
        errors: The L2 norm of each row's quantization error.
    """

    def __init__(self, vectors: np.ndarray) -> None:
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        self.vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.scales = (np.abs(unit_vectors).max(axis=1) / _MAX_QUANTIZED_VALUE).astype(
            np.float32
        )
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None].astype(np.float64), axis=1
        )

    def may_reach(self, other: "QuantisedVectors", threshold: float) -> np.ndarray:
        """Return a boolean candidate matrix: a superset of the row pairs whose cosine meets the threshold."""
        # NumPy has no fast int8 matmul, but float results are exact as long as the sums fit in the mantissa.
        exact_dtype = (
            np.float32
            if self.codes.shape[1] * _MAX_QUANTIZED_VALUE**2 < 1 << 24
            else np.float64
        )
        other_codes = other.codes.T.astype(exact_dtype)
        error_factors, other_error_factors = (
            (1 + side.errors).astype(np.float32) for side in (self, other)
        )
        is_candidate = np.empty((len(self.codes), len(other.codes)), np.bool_)
        for start in range(0, len(self.codes), _ROWS_PER_BATCH):
            rows = slice(start, start + _ROWS_PER_BATCH)
            bounds = self.codes[rows].astype(exact_dtype) @ other_codes
            bounds *= np.outer(self.scales[rows], other.scales)
            bounds += np.outer(error_factors[rows], other_error_factors)
            is_candidate[rows] = bounds >= 1 + threshold - _ROUNDING_TOLERANCE
        return is_candidate


def _vector_digest() -> Column:
    """Hash the label and vector into a 128-bit join key, so results can be joined back without shuffling vectors."""
    return F.struct(
        *(F.xxhash64(F.lit(salt), "label", "embedding").alias(salt) for salt in "ab")
    ).alias("digest")


def _find_pairs_above_threshold(
    left: pa.StructArray, right: pa.StructArray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    lhs, rhs = (
        QuantisedVectors(
            np.asarray(tile.field("embedding").flatten(), np.float64).reshape(
                len(tile), -1
            )
        )
        for tile in (left, right)
    )
    is_linked = lhs.may_reach(rhs, threshold)
    for row in np.flatnonzero(is_linked.any(axis=1)):
        candidates = np.flatnonzero(is_linked[row])
        cosines = (
            rhs.vectors[candidates]
            @ lhs.vectors[row]
            / (rhs.norms[candidates] * lhs.norms[row])
        )
        is_linked[row, candidates] = cosines >= threshold
    return np.divmod(np.flatnonzero(is_linked), len(right))
