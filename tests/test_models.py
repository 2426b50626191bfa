"""Test the ML models against brute-force reference implementations and synthetic text with known structure."""

import json
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lexitally.models import clusters, genres
from lexitally.sources.tables import load_table
from tests.support import plain
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import read_rows, make_df

LINES_SCHEMA = "file_id bigint, line string"
LABELS_SCHEMA = "file_id bigint, genre string"
TOPICS = "abcd"


@pytest.fixture(scope="module")
def themed_lines(spark):
    """Generate files that mix common words with topic words prefixed by ``TOPICS[file_id % 4]``."""
    rng = random.Random(5)

    def generate_line(topic: str) -> str:
        return " ".join(
            f"{rng.choice([topic, topic, 'x'])}{rng.randrange(25)}" for _ in range(12)
        )

    rows = [
        (file_id, generate_line(TOPICS[file_id % 4]))
        for file_id in [*range(80)] * 6 + [0] * 240
    ]
    return make_df(spark, LINES_SCHEMA, [*rows, (80, None), (81, "...")])


def naive_bayes_scores(
    counts_by_file: dict[int, Counter], train_labels: dict[int, str]
) -> dict[int, dict[str, float]]:
    genre_word_counts = defaultdict(Counter)
    n_files = Counter(train_labels.values())
    for file_id, genre in train_labels.items():
        genre_word_counts[genre].update(counts_by_file[file_id])
    vocabulary = set().union(*genre_word_counts.values())
    smoothed_totals = {
        genre: counts.total() + len(vocabulary)
        for genre, counts in genre_word_counts.items()
    }

    def score(counts: Counter, genre: str) -> float:
        known_words = counts.keys() & vocabulary
        return math.log(n_files[genre]) + sum(
            counts[w]
            * math.log((genre_word_counts[genre][w] + 1) / smoothed_totals[genre])
            for w in known_words
        )

    return {
        file_id: {genre: score(counts, genre) for genre in genre_word_counts}
        for file_id, counts in counts_by_file.items()
    }


def unit_vectors(
    counts_by_file: dict[int, Counter],
) -> tuple[list[int], list[str], np.ndarray]:
    doc_freqs = Counter(word for counts in counts_by_file.values() for word in counts)
    words = [word for word, n_files in doc_freqs.items() if n_files >= 5]
    idf = np.log([len(counts_by_file) / doc_freqs[word] for word in words])
    vectors = (
        np.array(
            [[counts[word] for word in words] for counts in counts_by_file.values()]
        )
        * idf
    )
    nonzero_mask = vectors.any(axis=1)
    file_ids = [
        file_id
        for file_id, is_nonzero in zip(counts_by_file, nonzero_mask)
        if is_nonzero
    ]
    return (
        file_ids,
        words,
        vectors[nonzero_mask]
        / np.linalg.norm(vectors[nonzero_mask], axis=1, keepdims=True),
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dataset) -> str:
    return (
        str(request.getfixturevalue("sample_data") / "sf0.01")
        if request.param == "sample"
        else awkward_dataset
    )


def test_genre_predictions_match_reference_naive_bayes(spark, data_dir, tmp_path):
    counts_by_file = plain.word_counts_by(read_rows(data_dir, "text_lines"), "file_id")
    labels = {
        row["file_id"]: row["genre"]
        for row in read_rows(data_dir, "file_genres")
        if row["genre"] is not None
    }
    train_labels = {
        file_id: labels[file_id]
        for file_id in counts_by_file
        if file_id in labels and file_id % 5
    }
    scores = naive_bayes_scores(counts_by_file, train_labels)

    tables = (
        load_table(spark, data_dir, name) for name in ("text_lines", "file_genres")
    )
    predictions, accuracy = genres.classify_genres(*tables, f"{tmp_path}/out")
    rows = predictions.collect()
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (file_id, labels.get(file_id), file_id in train_labels)
            for file_id in counts_by_file
        ],
    )
    for row in rows:
        assert scores[row.file_id][row.predicted_genre] == pytest.approx(
            max(scores[row.file_id].values()), abs=0.01
        )
    is_correct = [
        row.genre == row.predicted_genre
        for row in rows
        if row.genre is not None and not row.is_training
    ]
    assert (accuracy.n_held_out, accuracy.share_correct) == (
        len(is_correct),
        pytest.approx(np.mean(is_correct)),
    )
    assert json.loads((tmp_path / "out/accuracy.json").read_text())[
        "n_held_out"
    ] == len(is_correct)


def test_classifier_supports_distinct_genre_per_file(spark, tmp_path):
    lines = make_df(
        spark, LINES_SCHEMA, [(5 * i + 1, f"w{i} w{i}") for i in range(1100)]
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(5 * i + 1, f"genre {i}") for i in range(1100)]
    )
    predictions, _ = genres.classify_genres(lines, labels, f"{tmp_path}/out")
    assert predictions.filter("genre = predicted_genre").count() == 1100


def test_predicted_genre_is_null_without_training_files(spark, tmp_path):
    lines = make_df(spark, LINES_SCHEMA, [(5, "a"), (6, "b")])
    labels = make_df(spark, LABELS_SCHEMA, [(5, "verse"), (6, None)])
    predictions, _ = genres.classify_genres(lines, labels, f"{tmp_path}/out")
    assert_rows_equal(predictions, [(5, "verse", False, None), (6, None, False, None)])


def test_clustering_converges_and_reports_exact_centroid_distances(
    spark, data_dir, tmp_path
):
    file_ids, words, vectors = unit_vectors(
        plain.word_counts_by(read_rows(data_dir, "text_lines"), "file_id")
    )
    rows = clusters.cluster_files(
        load_table(spark, data_dir, "text_lines"), f"{tmp_path}/out"
    ).collect()
    assert sorted(row.file_id for row in rows) == sorted(file_ids)
    _, cluster_ids, distances = map(
        np.array, zip(*sorted(rows, key=lambda row: file_ids.index(row.file_id)))
    )
    assert set(cluster_ids) == set(range(8))

    centroids = np.array([vectors[cluster_ids == i].mean(axis=0) for i in range(8)])
    distance_matrix = np.array(
        [np.linalg.norm(vectors - centroid, axis=1) for centroid in centroids]
    )
    assert distances == pytest.approx(
        distance_matrix[cluster_ids, np.arange(len(vectors))], abs=1e-6
    )
    assert np.mean(distances <= distance_matrix.min(axis=0) + 1e-6) >= 0.95
    # Random assignment to eight clusters would explain about 7/n of the variance.
    assert np.sum(distances**2) <= (1 - 9 / len(vectors)) * np.sum(
        (vectors - vectors.mean(axis=0)) ** 2
    )
    expected_centroids = [
        (i, word, mean)
        for i in range(8)
        for word, mean in zip(words, centroids[i])
        if mean
    ]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/out/means"), expected_centroids)


@pytest.mark.parametrize("n_different", [2, 3])
def test_cluster_count_matches_distinct_vector_count(spark, tmp_path, n_different):
    texts = [
        "a " * 30 + "b " * (30 + file_id % n_different) for file_id in range(12)
    ] + ["other"]
    assignments = clusters.cluster_files(
        make_df(spark, LINES_SCHEMA, list(enumerate(texts))), f"{tmp_path}/out", k=3
    ).collect()
    assert len({row.cluster_no for row in assignments}) == n_different
    assert {row.distance for row in assignments} == {0.0}
