import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from lexitally.models.queries import word_graph_rank
from lexitally.operators import graphs
from tests.support import plain
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import read_rows, make_df
from tests.support.plans import recorded_plans

EDGES_SCHEMA = "node string, target string, weight bigint"


@pytest.fixture
def small_hubs(monkeypatch):
    """Lower the hub threshold so that a node with a few dozen edges is split across tasks."""
    monkeypatch.setattr(graphs, "_EDGES_PER_TASK", 20)


def solve_page_rank(
    nodes: list[str], weights: dict[tuple[str, str], int], damping: float = 0.85
) -> dict[str, float]:
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (node, target), weight in weights.items():
        adjacency[nodes.index(node), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - damping * transition.T,
        np.full(len(nodes), (1 - damping) / len(nodes)),
    )
    return dict(zip(nodes, scores))


def test_connected_components_of_chain_star_and_cycle(spark, small_hubs):
    nodes = random.Random(3).sample(range(1000), 400)
    chain = nodes[:100]
    star = nodes[100:395]
    cycle = nodes[395:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        *pairwise(cycle + cycle),
    ]
    components_df = graphs.connected_components(make_df(spark, "a int, b int", edges))
    assert_rows_equal(
        components_df,
        [(node, min(group)) for group in (chain, star, cycle) for node in group],
    )


def test_word_ranks_match_the_exact_solution(spark, awkward_dataset):
    lines = [
        plain.words(row["line"]) for row in read_rows(awkward_dataset, "text_lines")
    ]
    bigram_counts = Counter(bigram for words in lines for bigram in pairwise(words))
    expected = solve_page_rank(sorted(set().union(*lines)), bigram_counts)
    assert dict(word_graph_rank(spark, awkward_dataset).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_page_rank_is_correct_when_hub_is_split_across_tasks(spark, small_hubs):
    leaves = [f"leaf{i}" for i in range(60)]
    weights = {("hub", leaf): i + 1 for i, leaf in enumerate(leaves)} | {
        (leaf, "hub"): 1 for leaf in leaves[::2]
    }
    rows = [(*edge, weight) for edge, weight in weights.items()] + [
        (leaf, None, 1) for leaf in leaves
    ]
    scores_df = graphs.page_rank(make_df(spark, EDGES_SCHEMA, rows), damping=0.3)
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(["hub", *leaves], weights, 0.3), rel=1e-3
    )


def test_page_rank_converges_quickly_with_dangling_nodes(spark):
    rng = random.Random(4)
    nodes = [f"n{i}" for i in range(60)]
    weights = {
        (node, target): rng.randint(1, 9) for node in nodes[:55] for target in nodes
    }
    rows = [(*edge, weight) for edge, weight in weights.items()] + [
        (node, None, 1) for node in nodes
    ]
    with recorded_plans(spark) as plans:
        scores_df = graphs.page_rank(make_df(spark, EDGES_SCHEMA, rows), max_steps=6)
    assert dict(scores_df.collect()) == pytest.approx(
        solve_page_rank(nodes, weights), rel=1e-3
    )
    assert 0 < "".join(plans).count("ShuffledHashJoin") <= 6


def test_page_rank_raises_if_not_converged(spark, new_scratch_folders):
    edges_df = make_df(
        spark, EDGES_SCHEMA, [("a", "b", 1), ("b", "a", 1), ("c", "a", 9)]
    )
    with pytest.raises(graphs.ConvergenceError):
        graphs.page_rank(edges_df, max_steps=1)
    assert not new_scratch_folders()
