"""Iterative graph algorithms on edge tables.

Intermediate results are checkpointed to shared scratch space, so query plans stay short and
losing an executor costs only the current iteration.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.operators.packed_matrix import count_parts
from lexitally.operators.skew import Salting, join_lookup
from lexitally.sources.scratch import (
    IterationState,
    materialize,
    scratch_folder,
    scratch_scope,
)

_EDGES_PER_TASK = 100_000
_MAX_TRANSITIONS_PER_TASK = 3_000_000
# Each convergence check also updates the teleport term, without which further iterations gain little.
_CONVERGENCE_CHECK_INTERVAL = 2


class ConvergenceError(RuntimeError):
    """An algorithm did not converge within its iteration limit."""


def connected_components(edges: DataFrame, max_steps: int = 200) -> DataFrame:
    """Return ``(node, component)`` for a two-column edge table without self-loops.

    A component is identified by its minimum node. This alternates the large-star and small-star
    operations of Kiveris et al. (2014), which in practice converge in a logarithmic number of
    iterations even on long chains.
    """
    spark = edges.sparkSession
    result_path = scratch_folder(spark, "components")
    with scratch_scope(spark):
        state = IterationState()
        links = state.keep(
            edges.select(F.greatest(*edges.columns), F.least(*edges.columns)).toDF(
                "node", "other"
            )
        )
        for _ in range(max_steps):
            has_lower = F.bool_or(F.col("other") < F.col("node")).alias("has_lower")
            nodes = (
                _symmetrize_edges(links)
                .groupBy("node")
                .agg(F.count("*").alias("degree"), has_lower)
            )
            is_unconverged = F.col("has_lower") & (F.col("degree") > 1)
            n_unconverged, max_degree = nodes.agg(
                F.count_if(is_unconverged), F.max("degree")
            ).first()
            if n_unconverged == 0:
                # Only stars are left: every node is linked only to its component's minimum node.
                roots = links.select(F.col("other").alias("node"), "other").distinct()
                return materialize(
                    links.union(roots).toDF("node", "component"), result_path
                )
            salting = _find_hubs(nodes, "node", max_degree)
            links = state.keep(
                _small_star(_large_star(links, salting), salting).distinct()
            )
    raise ConvergenceError(f"components were still merging after {max_steps} steps")


def page_rank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int = 300,
) -> DataFrame:
    """Return ``(node, score)``: each node's PageRank, with a relative error of at most ``tolerance``.

    ``edges`` has the columns ``(node, target, weight)``. Every node must occur as ``node``,
    with a null target if necessary. With probability ``damping`` the random walk follows an edge, in
    proportion to weight; otherwise, and always at a dangling node, it teleports to a random node.

    Scores are proportional to the solution x of ``x = teleport + damping * inflow(x)``, for any
    constant ``teleport``. If one iteration changes no score by more than ``e * teleport``, then every
    score, even the smallest, is within a factor ``1 +/- e`` of x. That is the convergence criterion.
    """
    spark = edges.sparkSession
    result_path = scratch_folder(spark, "scores")
    with scratch_scope(spark):
        edges = materialize(edges)
        nodes = materialize(_assign_node_ids(edges))
        n_edges, max_degree, mean_weight = nodes.agg(
            F.sum("degree"), F.max("degree"), F.avg("weight")
        ).first()
        if n_edges is None:
            return materialize(
                nodes.select("node", F.lit(0.0).alias("score")), result_path
            )
        salting = _find_hubs(nodes, "id", max_degree)
        # Each task emits a partial sum per target in every iteration, so a few large partitions minimize the shuffle.
        n_parts = count_parts(
            spark, n_edges, _EDGES_PER_TASK, _MAX_TRANSITIONS_PER_TASK
        )
        transitions = (
            salting.spread(_build_transitions(edges, nodes, damping))
            .repartition(n_parts, *salting.join_columns)
            .persist()
        )
        try:
            initial_scores = nodes.select(
                "id",
                (1 - damping + damping * F.col("weight") / mean_weight).alias("score"),
            )
            scores = _iterate_until_converged(
                transitions,
                initial_scores,
                salting,
                n_parts,
                1 - damping,
                tolerance,
                max_steps,
            )
        finally:
            transitions.unpersist()
        return materialize(
            nodes.join(scores, "id").select("node", "score"), result_path
        )


def _find_hubs(nodes: DataFrame, key: str, max_degree: int) -> Salting:
    return (
        Salting.find(nodes, [key], "degree")
        if max_degree > _EDGES_PER_TASK
        else Salting((key,))
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.stack(F.lit(2), "node", "other", "other", "node").alias("node", "other")
    )


def _with_min_neighbour(edges: DataFrame, salting: Salting) -> DataFrame:
    # Each salt bucket of a hub uses its own minimum neighbour, which preserves connectivity.
    return salting.spread(edges).withColumn(
        "lowest", F.min("other").over(Window.partitionBy(*salting.join_columns))
    )


def _large_star(edges: DataFrame, salting: Salting) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges), salting).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select(
        F.col("other").alias("node"), F.least("lowest", "node").alias("other")
    )


def _small_star(edges: DataFrame, salting: Salting) -> DataFrame:
    """Link each node and its smaller neighbours to the minimum among them."""
    source = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _with_min_neighbour(edges, salting).select(
        source.alias("node"), F.col("lowest").alias("other")
    )


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Assign each node a numeric ``id``, which is far cheaper to join on and shuffle than its name."""
    nodes = edges.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.when(F.col("target").isNotNull(), F.col("weight"))).alias("out_weight"),
        F.count("*").alias("degree"),
    )
    return nodes.withColumn("id", F.monotonically_increasing_id())


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return ``(id, target_id, chance, jump_chance)`` with the transition probability of each edge.

    Each node also gets a zero-probability self-loop, its only row with a ``jump_chance``.
    This keeps nodes with no incoming edges from being dropped during an iteration.
    """
    out_edges = join_lookup(edges, nodes.drop("weight"), "node", weight="degree")
    out_edges = out_edges.select(
        "id",
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("chance"),
    )
    targets = nodes.select(
        F.col("node").alias("target"), F.col("id").alias("target_id"), "weight"
    )
    transitions = join_lookup(
        out_edges.filter(F.col("target").isNotNull()),
        targets,
        "target",
        weight="weight",
    )
    teleport_prob = (
        F.when(F.col("out_weight").isNull(), 1.0)
        .otherwise(1 - damping)
        .alias("jump_chance")
    )
    self_loops = nodes.select(
        "id", F.col("id").alias("target_id"), F.lit(0.0).alias("chance"), teleport_prob
    )
    return transitions.select("id", "target_id", "chance").unionByName(
        self_loops, allowMissingColumns=True
    )


def _iterate_until_converged(
    transitions: DataFrame,
    scores: DataFrame,
    salting: Salting,
    n_parts: int,
    teleport: float,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Iterate until the scores converge. Only scores and their sums are shuffled, not the cached transitions."""
    score, state = F.col("score"), IterationState()
    for _ in range(math.ceil(max_steps / _CONVERGENCE_CHECK_INTERVAL)):
        agg_exprs = [
            (teleport + F.sum(score * F.col("chance"))).alias("score"),
            F.max(F.when(F.col("jump_chance").isNotNull(), score)).alias("previous"),
            F.max("jump_chance").alias("jump_chance"),
        ]
        for _ in range(_CONVERGENCE_CHECK_INTERVAL):
            # Co-partition the scores with the transitions, or Spark may shuffle the transitions instead.
            salted_scores = salting.replicate(scores.select("id", "score")).repartition(
                n_parts, *salting.join_columns
            )
            contributions = transitions.join(
                salted_scores.hint("shuffle_hash"), salting.join_columns
            )
            scores = contributions.groupBy(F.col("target_id").alias("id")).agg(
                *agg_exprs
            )
        scores = state.keep(scores)
        max_delta, total, mean_teleport_mass = scores.agg(
            F.max(F.abs(score - F.col("previous"))),
            F.sum(score),
            F.avg(score * F.col("jump_chance")),
        ).first()
        # Normalizing by the total can double the relative error.
        if max_delta <= teleport * tolerance / (2 + tolerance):
            return scores.select("id", (score / total).alias("score"))
        # Matching the teleport term to the teleported mass removes the slowest-decaying error component.
        teleport = mean_teleport_mass
    raise ConvergenceError(f"scores were still changing after {max_steps} steps")
