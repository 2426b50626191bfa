import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexitally.llm.calibration import Calibration
from lexitally.llm.quality import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
)
from lexitally.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_docs_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df
from tests.support.plans import executed_plan

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(rng: random.Random) -> str:
    words = generate_prose(rng, rng.randint(30, 200)).split()
    repetitive_text = " ".join(sorted(words[:5] * 20))
    return rng.choice(
        [
            "!! ".join(words).upper(),
            "### ".join(words),
            " | ".join(words),
            repetitive_text,
        ]
    )


def test_text_statistics_match_hand_computed_values(spark):
    stats_rows = (
        make_docs_df(spark, ["a a a a\nBcde 12#.", None, "a"])
        .coalesce(1)
        .select(text_statistics("text"))
        .collect()
    )
    log_features = [math.log(1 + 6), math.log(1 + 12 / 6), math.log(1 + 6 / 2)]
    ratios = [1 / 12, 2 / 12, 1 / 12, 1 / 12, 4 / 6, 1 / 6, 3 / 6, 3 / 6, 3 / 6, 1 / 6]
    assert stats_rows[0][0] == pytest.approx([*log_features, *map(math.sqrt, ratios)])
    assert stats_rows[1][0] == [0] * len(STATISTICS)


def test_features_approximate_a_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)) / 2
    )(pa.array(list(points)))
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_calibration_pools_adjacent_violators_and_interpolates(spark):
    examples_df = make_df(
        spark, "score int, label int", [(1, 1), (2, 0), (2, 1), (3, 0), (5, 1)]
    )
    calibration = Calibration.fit(
        examples_df.withColumn("score", F.col("score").cast("double")),
        anchors=(0.0, 6.0),
    )
    probabilities = spark.range(-1, 8).select(calibration.chance(F.col("id"))).collect()
    assert [probability for (probability,) in probabilities] == [
        0,
        0,
        0.5,
        0.5,
        0.5,
        0.75,
        1,
        1,
        1,
    ]


def test_model_matches_ridge_regression_and_classifies_held_out_documents(spark):
    rng = random.Random(0)
    labels = [int(i % 4 > 0) for i in range(500)]
    docs_df = make_docs_df(
        spark,
        [
            (
                generate_prose(rng, rng.randint(30, 400))
                if label
                else generate_low_quality_text(rng)
            )
            for label in labels
        ],
    )
    stats_df = compute_document_statistics(docs_df)
    model = fit_quality_model(
        stats_df, make_df(spark, LABELS_SCHEMA, list(enumerate(labels))[:300])
    )

    features = model.features(
        stats_df.orderBy("doc_id").toArrow()["statistics"].combine_chunks()[:300]
    )
    augmented_features = np.vstack([features, math.sqrt(0.1) * np.eye(256)])
    weights, *_ = np.linalg.lstsq(
        augmented_features, np.append(np.array(labels[:300]) - 0.75, np.zeros(256))
    )
    assert model.weights == pytest.approx(weights, abs=1e-8)

    accepted_df = model.accepted(
        with_conflicting_columns(docs_df.filter("doc_id >= 300"))
    )
    rows = accepted_df.collect()
    assert (
        len({row.doc_id for row in rows} ^ {i for i in range(300, 500) if labels[i]})
        <= 2
    )
    assert list(rows[0][2:]) == CONFLICTING_COLUMN_NAMES
    assert "Exchange" not in executed_plan(accepted_df)


@pytest.mark.parametrize(
    ("labels", "scores"),
    [
        ([], {1.0}),
        ([(0, 0), (1, None), (None, 1), (99, 1), (2, 7)], {0.0}),
        ([(0, 0), (0, 1), (1, 0), (5, 1)], None),
    ],
    ids=["no labels", "one usable label", "contradicting labels"],
)
def test_scores_all_edge_case_rows(spark, labels, scores):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "again"),
        (5, "again"),
        (None, "word " * 500_000),
    ]
    stats_df = compute_document_statistics(
        make_df(spark, DOCS_SCHEMA, rows).coalesce(1)
    )
    scored = (
        fit_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, labels))
        .with_score(stats_df, "statistics")
        .collect()
    )
    assert_rows_equal([row[:1] for row in scored], [row[:1] for row in rows])
    assert all(0 <= row.score <= 1 for row in scored)
    assert scores is None or {row.score for row in scored} == scores
