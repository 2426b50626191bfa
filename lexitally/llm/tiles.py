"""All-pairs comparison within groups of any size, one pair of small tiles at a time.

Items are deduplicated before comparison. Each group is split into tiles according to its size, and
the tile pairs are distributed across all tasks. Instead of the edges it finds, a task emits only a
count per item and a spanning forest, so row counts stay linear even for large near-duplicate groups.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.graphs import connected_components
from lexitally.operators.skew import join_lookup
from lexitally.sources.scratch import materialize

# Takes two tiles and returns the left and right indices of the matching pairs.
Comparison = Callable[[pa.StructArray, pa.StructArray], tuple[np.ndarray, np.ndarray]]

_FOREST_SCHEMA = "id bigint, lowest bigint, n_linked bigint"
_ITEMS_PER_PART = 1536
_ROWS_PER_FOREST = 1_000_000
_BATCHES_PER_FOREST = 200


def deduplicate_by_content(
    df: DataFrame, id_column: str, content_columns: Sequence[str]
) -> DataFrame:
    """Materialize one item ``(*content_columns, lowest_id, n_copies, id)`` per distinct content.

    ``id`` is a generated surrogate key, so input ids may be duplicated or null.
    """
    deduplicated = df.groupBy(*content_columns).agg(
        F.min(id_column).alias("lowest_id"), F.count("*").alias("n_copies")
    )
    return materialize(deduplicated.withColumn("id", F.monotonically_increasing_id()))


def tile_pairs(
    items: DataFrame, group_keys: Sequence[str], tile_size: int, reach: int = 0
) -> DataFrame:
    """Return tile pairs as ``(left, right, is_diagonal)``. A tile is an array of items with their non-key columns.

    Items in a tile share the group keys and the integer column ``level``. Any two items in a group appear
    together in exactly one pair if their levels differ by at most ``reach``, and in none otherwise.
    """
    item_struct = F.struct(
        *(name for name in items.columns if name not in (*group_keys, "level"))
    )
    n_slices = F.ceil(F.max("count") / tile_size).alias("n_slices")
    sizes = (
        items.groupBy(*group_keys, "level")
        .count()
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("n_items"), n_slices)
    )
    tiles = (
        join_lookup(items, sizes, group_keys, weight="n_items")
        .groupBy(
            *group_keys,
            "level",
            "n_slices",
            F.pmod(F.xxhash64("id"), "n_slices").alias("slice"),
        )
        .agg(F.collect_list(item_struct).alias("tile"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1)))
    )
    slice_id = F.col("slice")
    partner_id = F.col("partner")
    gap = F.col("gap")
    lower_tiles = tiles.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.lit(reach)))
    ).filter((gap > 0) | (slice_id <= partner_id))
    left = lower_tiles.select(
        *group_keys,
        (F.col("level") + gap).alias("level"),
        slice_id.alias("left_slice"),
        partner_id.alias("right_slice"),
        F.col("tile").alias("left"),
        ((gap == 0) & (slice_id == partner_id)).alias("is_diagonal"),
    )
    right = tiles.filter(F.lit(reach > 0) | (partner_id <= slice_id)).select(
        *group_keys,
        "level",
        partner_id.alias("left_slice"),
        slice_id.alias("right_slice"),
        F.col("tile").alias("right"),
    )
    pairs = left.join(
        right.hint("merge"), [*group_keys, "level", "left_slice", "right_slice"]
    )
    return pairs.select("left", "right", "is_diagonal")


def with_components(
    items: DataFrame, pairs: DataFrame, compare: Comparison
) -> DataFrame:
    """Compare the tile pairs and add ``root``, ``component_id`` and ``n_linked`` to the deduplicated items.

    ``root`` is a representative item of the connected component, and ``component_id`` is the component's
    minimum ``lowest_id``. ``n_linked`` sums ``n_copies`` over an item's direct neighbors, counting each
    once per tile pair in which the two were compared.
    """

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _merge_forests(
                [
                    _compute_local_components(compare, *part)
                    for pair in zip(*batch.columns)
                    for part in _split_tile_pair(*pair)
                ]
            )

    def merge_forest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch.columns for batch in islice(batches, _BATCHES_PER_FOREST)
        ]:
            yield _merge_forests(chunk)

    forests = materialize(pairs.mapInArrow(build_forests, _FOREST_SCHEMA))
    # Merging as many forests as fit in a task flattens their trees, which avoids most downstream shuffles.
    flattened = forests.coalesce(forests.count() // _ROWS_PER_FOREST + 1).mapInArrow(
        merge_forest_batches, _FOREST_SCHEMA
    )
    components = connected_components(
        flattened.filter(F.col("id") != F.col("lowest")).select("id", "lowest")
    )
    link_counts = forests.groupBy("id").agg(F.sum("n_linked").alias("n_linked"))
    linked = materialize(
        link_counts.join(components.toDF("id", "root"), "id").join(
            items.select("id", "lowest_id"), "id"
        )
    )
    component_lookup = linked.groupBy("root").agg(
        F.min("lowest_id").alias("component_id"), F.count("*").alias("n_items")
    )
    labeled = join_lookup(
        linked.drop("lowest_id"), component_lookup, "root", weight="n_items"
    ).drop("n_items")
    defaults = {
        "root": F.coalesce("root", "id"),
        "component_id": F.coalesce("component_id", "lowest_id"),
        "n_linked": F.zeroifnull("n_linked"),
    }
    return items.join(labeled, "id", "left").withColumns(defaults)


def _split_tile_pair(
    left: pa.ListScalar, right: pa.ListScalar, is_diagonal: pa.BooleanScalar
) -> Iterator[tuple]:
    """Split a tile pair into parts whose edges fit in memory even if every pair of items matches."""
    is_diagonal = is_diagonal.as_py()
    left, right = left.values, (left if is_diagonal else right).values
    for row in range(0, len(left), _ITEMS_PER_PART):
        for column in range(row if is_diagonal else 0, len(right), _ITEMS_PER_PART):
            yield left[row:][:_ITEMS_PER_PART], right[column:][
                :_ITEMS_PER_PART
            ], is_diagonal and row == column


def _compute_local_components(
    compare: Comparison, left: pa.StructArray, right: pa.StructArray, is_diagonal: bool
) -> tuple:
    """Return each matched item's id, the lowest id in its local component, and its neighbors' total ``n_copies``."""
    left_indices, right_indices = compare(left, right)
    nodes, node_indices = np.unique(
        np.concatenate([left.field("id"), right.field("id")]), return_inverse=True
    )
    n_copies = np.empty(len(nodes))
    n_copies[node_indices] = np.concatenate(
        [left.field("n_copies"), right.field("n_copies")]
    )
    src = node_indices[left_indices]
    dst = node_indices[len(left) :][right_indices]
    if is_diagonal:
        src, dst = src[src < dst], dst[src < dst]
    n_linked = np.bincount(src, n_copies[dst], len(nodes)) + np.bincount(
        dst, n_copies[src], len(nodes)
    )
    root_ids = nodes[_label_components(len(nodes), src, dst)]
    return nodes[n_linked > 0], root_ids[n_linked > 0], n_linked[n_linked > 0]


def _merge_forests(forests: Sequence[Sequence]) -> pa.RecordBatch:
    """Merge possibly overlapping forests into a single forest with one row per item."""
    ids, root_ids, n_linked = map(np.concatenate, zip(*forests))
    nodes, node_indices = np.unique(
        np.concatenate([ids, root_ids]), return_inverse=True
    )
    roots = _label_components(
        len(nodes), node_indices[: len(ids)], node_indices[len(ids) :]
    )
    link_counts = np.bincount(node_indices[: len(ids)], n_linked, len(nodes)).astype(
        np.int64
    )
    return pa.record_batch(
        {"id": nodes, "lowest": nodes[roots], "n_linked": link_counts}
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node, numbered from 0, with the lowest node in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels
