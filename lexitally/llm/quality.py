"""Train a quality classifier on labeled documents to filter training data.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel over text statistics.
Each task accumulates the normal equations for its labeled rows, so ridge regression needs a single
pass and collects only a fixed-size matrix to the driver. The same matrix yields each example's
leave-one-out score, which is used for isotonic calibration.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName
from lexitally.llm.calibration import Calibration
from lexitally.llm.columns import unique_column_name
from lexitally.llm.text_statistics import STATISTICS, text_statistics
from lexitally.sources.scratch import materialize

MIN_SCORE = 0.7

# Clip z-scores to this magnitude so outliers are scored like the most extreme known examples.
_MAX_Z_SCORE = 6.0
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class FourierFeatures:
    """A map from statistics to features whose dot products approximate a Gaussian kernel."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = np.asarray(statistics.flatten()).reshape(-1, len(self.centre))
        angles = ((values - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        ) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. It is a few kilobytes in size and uses only the document text."""

    features: FourierFeatures
    weights: np.ndarray
    mean_label: float
    calibration: Calibration

    def with_score(
        self, df: DataFrame, statistics: ColumnOrName, output_col: str = "score"
    ) -> DataFrame:
        """Add the calibrated probability of label 1, computed from a ``text_statistics`` column."""

        @F.arrow_udf("double")
        def compute_ridge_score(values: pa.Array) -> pa.Array:
            return pa.array(self.features(values) @ self.weights + self.mean_label)

        # Mark the UDF nondeterministic so predicate pushdown on the score does not evaluate it twice.
        scored = df.withColumn(
            output_col, compute_ridge_score.asNondeterministic()(statistics)
        )
        return scored.withColumn(output_col, self.calibration.chance(F.col(output_col)))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter ``docs`` to rows whose text scores at least ``min_score``, without a shuffle."""
        score_col = unique_column_name(docs, "score")
        return (
            self.with_score(docs, text_statistics("text"), score_col)
            .filter(F.col(score_col) >= min_score)
            .drop(score_col)
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, statistics)`` for every row of ``docs``. Null text is treated as empty."""
    return materialize(
        docs.select("doc_id", text_statistics("text").alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    *,
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of ``compute_document_statistics`` and all ``(doc_id, quality)`` labels.

    Labels other than 0 or 1 and labels with null or unmatched IDs are ignored. Multiple labels for
    an ID are averaged, and all rows with that ID share the result. If all labels are identical, so
    are all scores. With no labels, every score is 1.

    Args:
        n_frequencies: Number of random frequency vectors. Each yields a sine and a cosine feature.
        bandwidth: Kernel bandwidth, in standard deviations computed over all documents.
        ridge: L2 regularization strength.
    """
    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    examples = materialize(
        doc_stats.join(doc_labels, "doc_id").select("statistics", "label")
    )
    mean_label = examples.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    frequencies = (
        np.random.default_rng(seed).normal(size=(len(STATISTICS), n_frequencies))
        / bandwidth
    )
    features = FourierFeatures(*_fit_scaler(doc_stats), frequencies)

    gram_matrix = _compute_gram_matrix(examples, features, mean_label)
    # Avoid inv and solve: OpenBLAS's threaded LU can hang in a process that has forked to start a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix[:-1, :-1])
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ gram_matrix[:-1, -1]

    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, label: pa.Array) -> pa.Array:
        feature_matrix = features(statistics)
        targets = label.to_numpy()
        leverage = np.einsum("ij,ij->i", feature_matrix @ inverse, feature_matrix)
        return pa.array(
            targets - (targets - mean_label - feature_matrix @ weights) / (1 - leverage)
        )

    leave_one_out_scores = examples.select(
        score_leave_one_out("statistics", "label").alias("score"), "label"
    )
    return QualityModel(
        features,
        weights,
        mean_label,
        Calibration.fit(leave_one_out_scores, anchors=(0.0, 1.0)),
    )


def _fit_scaler(doc_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    def aggregate_elementwise(agg_func) -> Column:
        return F.array(
            *(
                F.zeroifnull(agg_func(F.col("statistics")[i]))
                for i in range(len(STATISTICS))
            )
        )

    means, stddevs = doc_stats.agg(
        aggregate_elementwise(F.avg), aggregate_elementwise(F.stddev_pop)
    ).first()
    return np.array(means), np.maximum(stddevs, _MIN_SCALE)


def _compute_gram_matrix(
    examples: DataFrame, features: FourierFeatures, mean_label: float
) -> np.ndarray:
    """Compute ``X'X`` over all examples, where X is the feature matrix with the centered label as its last column."""
    size = 2 * features.frequencies.shape[1] + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((size, size))
        for batch in batches:
            augmented_matrix = np.column_stack(
                [features(batch["statistics"]), batch["label"].to_numpy() - mean_label]
            )
            partial_gram += augmented_matrix.T @ augmented_matrix
        flat_indices = np.flatnonzero(np.triu(partial_gram))
        yield pa.record_batch(
            {"cell": flat_indices, "value": partial_gram.ravel()[flat_indices]}
        )

    partial_sums = examples.mapInArrow(sum_partition, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper_triangle = np.zeros((size, size))
    upper_triangle.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper_triangle + np.triu(upper_triangle, 1).T
