"""Predict a file's genre from its word counts with multinomial naive Bayes.

The model is a table with one row per (word, genre) pair in the training files. Training and prediction
use aggregations and joins, so neither the vocabulary size nor the number of genres is limited.
"""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.aggregates import count_by_key, count_words, sum_counts_by_key
from lexitally.operators.skew import Salting, join_lookup
from lexitally.sources import filesystem
from lexitally.sources.outputs import validate_output_path, write_table
from lexitally.sources.scratch import materialize, scratch_scope

_WEIGHT_RESOLUTION = 1 << 24
# Synthetic features that cannot collide with a word: one occurs once per file, the other once per known token.
_PRIOR, _LENGTH = "#prior", "#length"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Accuracy:
    """The model's accuracy on the held-out labelled files."""

    n_held_out: int
    share_correct: float | None


def classify_genres(
    lines: DataFrame, file_genres: DataFrame, output: str, hold_out_one_in: int = 5
) -> tuple[DataFrame, Accuracy]:
    """Train on labelled files, predict every file's genre with the saved model, and measure accuracy.

    Files whose id is divisible by ``hold_out_one_in`` are held out of training. Writes ``model``,
    ``predictions`` and ``accuracy.json`` to the new folder ``output``. The predictions are
    ``(file_id, genre, is_training, predicted_genre)`` for each file with at least one word.
    """
    spark = lines.sparkSession
    validate_output_path(lines, output, replace=False)
    with scratch_scope(spark):
        counts = materialize(count_words(lines, "file_id"))
        is_training = F.col("genre").isNotNull() & (
            F.col("file_id") % hold_out_one_in != 0
        )
        files = count_by_key(counts, "file_id", name="n_words").join(
            file_genres, "file_id", "left"
        )
        files = materialize(files.withColumn("is_training", is_training))
        train_genre_model(counts, files.filter("is_training"), f"{output}/model")
        predictions = predict_genres(
            counts, files.select("file_id", "genre", "is_training"), f"{output}/model"
        )
        predictions = materialize(predictions, f"{output}/predictions")
    holdout = predictions.filter(F.col("genre").isNotNull() & ~F.col("is_training"))
    is_correct = F.col("genre").eqNullSafe(F.col("predicted_genre"))
    accuracy = Accuracy(
        *holdout.agg(F.count("*"), F.avg(is_correct.cast("int"))).first()
    )
    filesystem.write_metadata_file(
        spark, f"{output}/accuracy.json", json.dumps(asdict(accuracy))
    )
    _log.info("genre model in %s: %s", output, accuracy)
    return predictions, accuracy


def train_genre_model(
    counts: DataFrame, training_files: DataFrame, model_path: str
) -> None:
    """Train on ``(file_id, word, cnt)`` counts and ``(file_id, genre, n_words)`` labels.

    Writes two tables to the new folder ``model_path``: ``words``, as ``(word, genre, cnt)``, and
    ``genres``, as ``(genre, n_files, n_tokens)``.
    """
    labelled = join_lookup(counts, training_files, "file_id", weight="n_words")
    words = materialize(
        sum_counts_by_key(labelled, "word", "genre", count="cnt"), f"{model_path}/words"
    )
    n_tokens = words.groupBy("genre").agg(F.sum("cnt").alias("n_tokens"))
    write_table(
        count_by_key(training_files, "genre", name="n_files").join(n_tokens, "genre"),
        f"{model_path}/genres",
    )


def predict_genres(counts: DataFrame, files: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_genre`` to ``files`` using their ``(file_id, word, cnt)`` counts and a saved model.

    Out-of-vocabulary words are ignored, and a file with only such words gets the most
    frequent genre. A model trained on no files predicts null.
    """
    spark = counts.sparkSession
    words = spark.read.schema("word string, genre string, cnt bigint").parquet(
        f"{model_path}/words"
    )
    genres = spark.read.schema("genre string, n_files bigint, n_tokens bigint").parquet(
        f"{model_path}/genres"
    )
    vocabulary = (
        words.select("word")
        .distinct()
        .join(count_by_key(counts, "word", name="n_files"), "word", "left")
    )
    vocabulary = materialize(vocabulary)

    # Splitting add-one smoothing into numerator and denominator means unseen (word, genre) pairs need no row.
    weights = (
        words.select("word", "genre", F.log1p("cnt").alias("weight"))
        .union(
            genres.select(
                F.lit(_LENGTH), "genre", -F.log(F.col("n_tokens") + vocabulary.count())
            )
        )
        .union(genres.select(F.lit(_PRIOR), "genre", F.log("n_files")))
    )
    known_counts = join_lookup(counts, vocabulary, "word", weight="n_files").select(
        "file_id", "word", "cnt"
    )
    lengths = known_counts.groupBy("file_id").agg(F.lit(_LENGTH), F.sum("cnt"))
    features = materialize(
        known_counts.union(lengths).union(
            files.select("file_id", F.lit(_PRIOR), F.lit(1))
        )
    )

    salting = Salting.find(
        count_by_key(features, "word", name="n_files"), ["word"], "n_files"
    )
    weighted = salting.spread(features).join(
        salting.replicate(weights), salting.join_columns
    )
    # Integer-valued weights sum exactly in any order, so identical files get identical scores.
    score = F.sum(F.col("cnt") * F.rint(F.col("weight") * _WEIGHT_RESOLUTION)).alias(
        "score"
    )
    best = F.max(F.struct("score", "genre"))["genre"].alias("predicted_genre")
    return files.join(
        weighted.groupBy("file_id", "genre").agg(score).groupBy("file_id").agg(best),
        "file_id",
        "left",
    )
