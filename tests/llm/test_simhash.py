import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lexitally.llm import simhash
from lexitally.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    routing_masks,
)
from lexitally.llm.tiles import tile_pairs
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    connected_component_labels,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df
from tests.support.plans import executed_nodes


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(1, len(words) - 2)) if words
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_simhash_clusters(
    texts: dict[int, str | None], radius: int
) -> list[tuple[int, int, int]]:
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return [
        (doc_id, fingerprints[doc_id], min_id)
        for doc_id, min_id in connected_component_labels(fingerprints, edges).items()
    ]


@pytest.mark.parametrize("n_fingerprints", [0, 10**5, 10**9, 10**11, 10**13])
def test_routing_masks_have_full_recall_and_bound_bucket_size(n_fingerprints):
    masks = routing_masks(n_fingerprints, radius=3, group_size=16_384)
    differences = map(sum, combinations([1 << bit for bit in range(64)], 3))
    assert all(
        any(difference & mask == 0 for mask in masks) for difference in differences
    )
    assert len(masks) <= 20 and all(
        n_fingerprints >> mask.bit_count() <= 16_384 for mask in masks
    )


def test_uses_four_routing_masks_for_up_to_a_billion_fingerprints():
    assert {
        len(routing_masks(10**power, radius=3, group_size=16_384))
        for power in range(10)
    } == {4}


@pytest.mark.parametrize(
    ("radius", "sizes", "routed_as_if_times"),
    [
        (3, {}, 1),
        (3, {}, 10**7),
        (3, {}, 10**11),
        (6, {"tile_size": 4, "group_size": 20}, 1),
    ],
)
def test_clusters_match_brute_force(
    spark, configure, monkeypatch, radius, sizes, routed_as_if_times
):
    monkeypatch.setattr(
        simhash,
        "routing_masks",
        lambda n, *args: routing_masks(n * routed_as_if_times, *args),
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "-1" if sizes else "10m")
    rng = random.Random(radius)
    texts = [*EDGE_CASE_TEXTS, "One", "one  TWO", "a b c d", "a b " * 40_000]
    for _ in range(4):
        # Each version differs from the previous one by one word, so clusters form through long transitive chains.
        words = generate_prose(rng, 250).split()
        for _ in range(30):
            words[rng.randrange(250)] = generate_prose(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[-1]] * 70
    rng.shuffle(texts)
    clusters_df = group_near_duplicates(
        with_conflicting_columns(make_docs_df(spark, texts), "fingerprint"),
        radius,
        **sizes,
    )
    expected = brute_force_simhash_clusters(dict(enumerate(texts)), radius)
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in clusters_df.collect()
        ],
        expected,
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2


def test_tiling_covers_each_candidate_pair_once_and_splits_skewed_groups(spark):
    group = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 40)
    level = (F.col("id") % 7).cast("int")
    items_df = spark.range(600).select("id", group.alias("group"), level.alias("level"))
    pairs = tile_pairs(items_df, ["group"], tile_size=8, reach=2).collect()
    actual = [
        (a.id, b.id)
        for left, right, same_tile in pairs
        for a in left
        for b in right
        if not same_tile or a.id < b.id
    ]
    same_group_pairs = [
        (a, b) for a, b in combinations(items_df.collect(), 2) if a.group == b.group
    ]
    expected = [
        (a.id, b.id) for a, b in same_group_pairs if abs(a.level - b.level) <= 2
    ]
    assert Counter(map(frozenset, actual)) == Counter(map(frozenset, expected))
    assert max(len(pair.left) for pair in pairs) <= 16


def test_rows_with_duplicate_or_null_ids_are_clustered_by_text(spark):
    expected = [
        (2, "a b c", 2),
        (2, "a b c", 2),
        (6, "A B C", 2),
        (None, "a b c", 2),
        (6, "r s", 6),
        (7, "r s", 6),
    ]
    expected += [(None, "no id", None)]
    cluster_rows = group_near_duplicates(
        make_df(spark, DOCS_SCHEMA, [row[:2] for row in expected])
    ).collect()
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in cluster_rows
        ],
        [
            (doc_id, reference_simhash(text), min_id)
            for doc_id, text, min_id in expected
        ],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_one_row_per_cluster(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected = [(2, "A  B C"), (4, " "), (6, "p q"), (6, "r s"), (None, "no id")]
    duplicates = [
        (3, "a b c"),
        (2, "A  B C"),
        (5, None),
        (6, "a b c"),
        (None, "no id"),
        (None, "p q"),
    ]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, duplicates + expected))
    ).collect()
    assert_rows_equal([row[:2] for row in deduped_rows], expected)
    assert all(list(row[2:]) == CONFLICTING_COLUMN_NAMES for row in deduped_rows)


@pytest.mark.parametrize(
    ("broadcast_limit", "n_repeats", "n_shuffles"),
    [("10m", 0, 0), ("-1", 0, 1), ("10m", 500, 1), ("-1", 500, 1)],
)
def test_texts_are_shuffled_at_most_once_after_map_side_dedup(
    spark, configure, broadcast_limit, n_repeats, n_shuffles
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    expected = [(1, "a b c"), (3, "p q")]
    deduped_df = drop_near_duplicates(
        make_df(
            spark, DOCS_SCHEMA, [*expected, (2, "A B C"), *[expected[1]] * n_repeats]
        )
    )
    shuffles = [
        node for node in executed_nodes(deduped_df) if node.nodeName() == "Exchange"
    ]
    text_shuffles = [
        node for node in shuffles if "string" in node.schema().simpleString()
    ]
    assert len(text_shuffles) == n_shuffles
    assert all(
        node.metrics().apply("shuffleRecordsWritten").value() < 100
        for node in text_shuffles
    )
    assert_rows_equal(deduped_df, expected)


def test_empty_table(spark):
    assert group_near_duplicates(make_docs_df(spark, [])).collect() == []
