import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lexitally.llm import tiles
from lexitally.llm.embedding_dedup import QuantisedVectors, group_similar_vectors
from tests.llm.support import connected_component_labels, with_conflicting_columns
from tests.support.comparison import assert_rows_equal

SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def make_embeddings_df(spark, rows: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


@pytest.mark.parametrize("n_dimensions", [2, 64, 1500])
def test_quantised_similarity_bound_has_no_false_negatives(n_dimensions):
    rng = np.random.default_rng(n_dimensions)
    # Heavy tails produce outlier components, the worst case for quantisation with one scale per vector.
    vectors = np.vstack(
        [
            rng.standard_cauchy((40, n_dimensions)),
            1 + 0.3 * rng.normal(size=(40, n_dimensions)),
        ]
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = QuantisedVectors(vectors * 10.0 ** rng.integers(-200, 200, (80, 1)))
    assert quantised.codes.dtype == np.int8
    for threshold in rng.choice(cosines.ravel(), 30):
        candidate_mask = quantised.may_reach(quantised, threshold)
        assert candidate_mask[cosines >= threshold].all()
        assert not candidate_mask[40:, 40:][cosines[40:, 40:] < threshold - 0.03].any()


def test_clusters_match_brute_force(spark, configure, monkeypatch):
    monkeypatch.setattr(tiles, "_ITEMS_PER_PART", 10)
    monkeypatch.setattr(tiles, "_BATCHES_PER_FOREST", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(300, 5))
    labels = rng.choice([0, 0, 0, 1], 300)
    vectors[::3] = vectors[0]
    vectors[1:90:3] = vectors[0] + 0.2 * rng.normal(size=(30, 5))
    ids = rng.permutation(300).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = combinations(range(300), 2)
    edges = [
        (ids[a], ids[b])
        for a, b in pairs
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    degrees = Counter(vec_id for edge in edges for vec_id in edge)
    expected = [
        (node, degrees[node], min_id, node == min_id)
        for node, min_id in connected_component_labels(ids, edges).items()
    ]
    embeddings_df = make_embeddings_df(
        spark, list(zip(ids, vectors.tolist(), labels.tolist()))
    )
    assert_rows_equal(
        group_similar_vectors(
            with_conflicting_columns(embeddings_df, "id", "kept"), tile_size=25
        ),
        expected,
    )


def test_threshold_is_exact_and_invalid_vectors_never_match(spark):
    def make_unit_vector(cosine: float, sign: int) -> list[float]:
        return [cosine, sign * math.sqrt(1 - cosine**2)]

    matched = [(0, [1e300, 0.0], 1), (1, make_unit_vector(0.93 + 1e-12, 1), 1)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    unmatched = [
        (2, make_unit_vector(0.93 - 1e-12, -1), 1),
        (3, [1.0, 0.0, 0.0], 1),
        (4, [1.0, 0.0], 2),
    ]
    unmatched += [
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        *((i, vector, 1) for i, vector in enumerate(invalid_vectors, 7)),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*matched, *unmatched, matched[1], (None, [1.0, 0.0], 1)]
    )
    expected_cluster = [
        (0, 3, 0, True),
        (1, 3, 0, False),
        (1, 3, 0, False),
        (None, 3, 0, False),
    ]
    assert_rows_equal(
        group_similar_vectors(embeddings_df),
        [*expected_cluster, *((i, 0, i, True) for i, _, _ in unmatched)],
    )


def test_vectors_with_duplicate_ids_are_matched_independently(spark):
    east = [1.0, 0.0]
    north = [0.0, 1.0]
    west = [-1.0, 0.0]
    rows = [
        (1, east, 0),
        (5, [1.0, -0.0], 0),
        (5, north, 0),
        (9, [0.1, 2.0], 0),
        (None, west, 0),
        (None, None, 0),
    ]
    expected = [
        (1, 1, 1, True),
        (5, 1, 1, False),
        (5, 1, 5, True),
        (9, 1, 5, False),
        *[(None, 0, None, True)] * 2,
    ]
    assert_rows_equal(group_similar_vectors(make_embeddings_df(spark, rows)), expected)


def test_empty_table(spark):
    assert group_similar_vectors(make_embeddings_df(spark, [])).collect() == []
