"""Cluster files by word usage with k-means.

On high-dimensional sparse vectors k-means stalls at its initialization, and Spark's implementation
would broadcast vocabulary-sized centroids to every task. The initial assignment is therefore taken
from the corpus's main latent topics. Later iterations use the unhashed words, with the centroids
kept in a DataFrame, so the reported centroids and distances are exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.analytics.search import tf_idf
from lexitally.functions.numbers import DEFAULT_SEED
from lexitally.models.slot_matrix import SlotMatrix, hashed_slot
from lexitally.operators.aggregates import count_by_key
from lexitally.operators.graphs import ConvergenceError
from lexitally.operators.skew import join_lookup
from lexitally.sources.outputs import validate_output_path, write_table
from lexitally.sources.scratch import IterationState, materialize, scratch_scope

_CONVERGENCE_FRACTION = 0.97
_MAX_ITERATIONS = 50
# Squared distances below this are floating-point noise.
_EPSILON = 1e-12


def cluster_files(
    lines: DataFrame,
    output: str,
    k: int = 8,
    min_files: int = 5,
    n_slots: int = 1 << 15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster files by their L2-normalized TF-IDF vectors, using words that occur in at least ``min_files`` files.

    Writes two tables to the new folder ``output``: ``means``, as ``(cluster_no, word, mean)``, and
    ``files``, which is also returned: ``(file_id, cluster_no, distance)`` with the Euclidean distance
    to the file's cluster centroid. No cluster is empty if there are at least ``k`` distinct vectors.

    Words are hashed into ``n_slots`` buckets only for initialization. With a large vocabulary,
    more buckets improve the initial assignment and save iterations.
    """
    validate_output_path(lines, output, replace=False)
    with scratch_scope(lines.sparkSession):
        weights = materialize(tf_idf(lines, min_files).drop("cnt"))
        files = materialize(_initialize_clusters(weights, k, n_slots, seed))
        centroids_state = IterationState()
        files_state = IterationState()
        for _ in range(_MAX_ITERATIONS):
            sizes = dict(count_by_key(files, "cluster_no").collect())
            centroids = centroids_state.keep(
                _compute_centroids(weights, files, sizes, k)
            )
            files = files_state.keep(
                _with_centroid_distances(weights, files, centroids, sizes)
            )
            n_to_reassign, farthest_id, max_squared_distance = files.agg(
                F.count_if(F.col("nearest") != F.col("cluster_no")),
                F.max_by("file_id", F.struct("squared_distance", "file_id")),
                F.zeroifnull(F.max("squared_distance")),
            ).first()
            empty_clusters = sorted(set(range(k)) - set(sizes))
            if n_to_reassign > (1 - _CONVERGENCE_FRACTION) * sum(sizes.values()):
                new_cluster = F.col("nearest")
            elif empty_clusters and max_squared_distance > 0:
                new_cluster = F.when(
                    F.col("file_id") == farthest_id, empty_clusters[0]
                ).otherwise(F.col("cluster_no"))
            else:
                return _write_clusters(files, centroids, output)
            files = files.select(
                "file_id", "norm", "n_words", new_cluster.alias("cluster_no")
            )
    raise ConvergenceError(
        f"files were still changing clusters after {_MAX_ITERATIONS} steps"
    )


def _initialize_clusters(
    weights: DataFrame, k: int, n_slots: int, seed: int
) -> DataFrame:
    """Return ``(file_id, norm, n_words, cluster_no)``, assigning each file to its highest-scoring topic."""
    score = F.col("score")
    matrix = SlotMatrix.build(
        weights, "file_id", hashed_slot("word", n_slots), score, n_slots
    )
    topics = matrix.themes(k, seed)
    projections = matrix.map_rows(lambda block: block.times(topics), "leanings")
    top_topic = (F.array_position("leanings", F.array_max("leanings")) - 1).cast("int")
    files = weights.groupBy("file_id").agg(
        F.sqrt(F.sum(score * score)).alias("norm"), F.count("*").alias("n_words")
    )
    return files.join(
        projections.select("file_id", top_topic.alias("cluster_no")), "file_id"
    )


def _compute_centroids(
    weights: DataFrame, files: DataFrame, sizes: dict[int, int], k: int
) -> DataFrame:
    """Return ``(word, n_files, means)`` with the word's mean weight in each cluster."""
    normalized = F.col("score") / F.col("norm")
    means = [
        F.sum(F.when(F.col("cluster_no") == i, normalized).otherwise(0))
        / sizes.get(i, 1)
        for i in range(k)
    ]
    assigned_weights = join_lookup(weights, files, "file_id", weight="n_words")
    return assigned_weights.groupBy("word").agg(
        F.count("*").alias("n_files"), F.array(*means).alias("means")
    )


def _with_centroid_distances(
    weights: DataFrame, files: DataFrame, centroids: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    """Add each file's ``squared_distance`` to its assigned centroid, and its ``nearest`` cluster."""
    cluster_ids = sorted(sizes) or [0]
    squared_norms = centroids.agg(
        *(F.zeroifnull(F.sum(F.col("means")[i] ** 2)) for i in cluster_ids)
    ).first()
    distances = [
        1
        + squared_norm
        - 2
        * F.sum(F.col("score") * F.col("means")[i])
        / F.sqrt(F.sum(F.col("score") ** 2))
        for i, squared_norm in zip(cluster_ids, squared_norms)
    ]
    file_distances = join_lookup(weights, centroids, "word", weight="n_files").groupBy(
        "file_id"
    )
    file_distances = file_distances.agg(F.array(*distances).alias("distances"))
    current = F.map_from_arrays(F.lit(cluster_ids), "distances")[F.col("cluster_no")]
    best = F.array_min(
        F.arrays_zip("distances", F.lit(cluster_ids).alias("cluster_no"))
    )
    return files.join(file_distances, "file_id").select(
        *files.columns,
        F.when(current > _EPSILON, current).otherwise(0.0).alias("squared_distance"),
        F.when(best["distances"] < current - _EPSILON, best["cluster_no"])
        .otherwise(F.col("cluster_no"))
        .alias("nearest"),
    )


def _write_clusters(files: DataFrame, centroids: DataFrame, output: str) -> DataFrame:
    cluster_means = centroids.select(
        F.posexplode("means").alias("cluster_no", "mean"), "word"
    )
    write_table(
        cluster_means.filter(F.col("mean") > 0).select("cluster_no", "word", "mean"),
        f"{output}/means",
    )
    distances = files.select(
        "file_id", "cluster_no", F.sqrt("squared_distance").alias("distance")
    )
    return materialize(distances, f"{output}/files")
