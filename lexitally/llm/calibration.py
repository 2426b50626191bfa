"""Isotonic calibration, which maps a raw score to the probability that the label is 1."""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Binning scores by their arctangent yields fewer than 1,600 bins regardless of their range.
_BINS_PER_RADIAN = 500


class _CalibrationBin(NamedTuple):
    """A range of scores with the same calibrated probability."""

    low: float
    high: float
    n_examples: float
    n_positive: float

    @property
    def chance(self) -> float:
        return self.n_positive / self.n_examples


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing curve: constant within bins, linearly interpolated between them and clamped at both ends."""

    levels: tuple[_CalibrationBin, ...]

    @classmethod
    def fit(cls, examples: DataFrame, anchors: tuple[float, float]) -> "Calibration":
        """Fit the curve with the pool adjacent violators algorithm on a histogram of all ``(score, label)`` rows.

        Two pseudo-examples, with labels 0 and 1, are added at the respective ``anchors``.
        They define the curve when there are few or no real examples.
        """
        agg_exprs = F.min("score"), F.max("score"), F.count("*"), F.sum("label")
        histogram = (
            examples.groupBy(F.floor(F.atan("score") * _BINS_PER_RADIAN))
            .agg(*agg_exprs)
            .collect()
        )
        anchor_bins = [
            _CalibrationBin(score, score, 1, label)
            for label, score in enumerate(anchors)
        ]
        pooled_bins: list[_CalibrationBin] = []
        for current in sorted(
            [*(_CalibrationBin(*row[1:]) for row in histogram), *anchor_bins]
        ):
            while pooled_bins and (
                pooled_bins[-1].chance >= current.chance
                or pooled_bins[-1].high >= current.low
            ):
                previous = pooled_bins.pop()
                counts = (
                    previous.n_examples + current.n_examples,
                    previous.n_positive + current.n_positive,
                )
                current = _CalibrationBin(
                    previous.low, max(previous.high, current.high), *counts
                )
            pooled_bins.append(current)
        return cls(tuple(pooled_bins))

    def chance(self, score: Column) -> Column:
        """Return the calibrated probability, from 0 to 1, for a column of raw scores."""
        segments = [
            [lower.high, upper.low, upper.chance - lower.chance]
            for lower, upper in pairwise(self.levels)
        ]

        def add_segment(acc: Column, segment: Column) -> Column:
            fraction = (score - segment[0]) / (segment[1] - segment[0])
            return acc + segment[2] * F.least(
                F.greatest(fraction, F.lit(0.0)), F.lit(1.0)
            )

        prob = F.aggregate(
            F.lit(segments).cast("array<array<double>>"),
            F.lit(self.levels[0].chance),
            add_segment,
        )
        return F.least(prob, F.lit(1.0))
