"""Queries that train models on the lines of a dataset folder. Models are saved in scratch space."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.models import clusters, followers, genres
from lexitally.sources.scratch import scratch_folder
from lexitally.sources.tables import load_table, load_text_table


def word_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by their PageRank in the bigram graph."""
    return followers.word_graph_rank(load_text_table(spark, data_dir))


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model of the three most likely next words for each word."""
    model_path = scratch_folder(spark, "next-word")
    followers.train_next_word_model(load_text_table(spark, data_dir), model_path)
    return followers.read_suggestions(spark, model_path)


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the labelled files and predict a genre for every file."""
    lines = load_text_table(spark, data_dir)
    labels = load_table(spark, data_dir, "file_genres")
    predictions, _ = genres.classify_genres(
        lines, labels, scratch_folder(spark, "genres")
    )
    return predictions


def file_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group files into eight clusters by word usage."""
    return clusters.cluster_files(
        load_text_table(spark, data_dir), scratch_folder(spark, "clusters")
    )
