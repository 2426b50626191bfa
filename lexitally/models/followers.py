"""Bigram models built from adjacent words within a line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.aggregates import count_by_key
from lexitally.operators.graphs import page_rank
from lexitally.operators.ordering import top_k_per_group
from lexitally.operators.shares import in_small_shares
from lexitally.operators.tokens import explode_word_pairs
from lexitally.sources.word_tables import read_word_table, write_word_table

_SUGGESTIONS_SCHEMA = (
    "word string, choice int, next_word string, cnt bigint, probability double"
)


def train_next_word_model(lines: DataFrame, output: str, k: int = 3) -> None:
    """Write each word's ``k`` most frequent next words and their probabilities to a new folder."""
    with in_small_shares(lines) as splits:
        bigrams = count_by_key(
            explode_word_pairs(splits).filter(F.col("next_word").isNotNull()),
            "word",
            "next_word",
        )
        totals = bigrams.groupBy("word").agg(F.sum("cnt").alias("followed"))
        # Taking the top k before the join leaves at most k rows per word, however many next words it has.
        top_k = top_k_per_group(
            bigrams, ["word"], [F.desc("cnt"), "next_word"], k, "choice"
        ).join(totals, "word")
        suggestions = top_k.withColumn(
            "probability", F.col("cnt") / F.col("followed")
        ).drop("followed")
        write_word_table(
            suggestions.repartitionByRange("word"), output, then_by=["choice"]
        )


def read_suggestions(
    spark: SparkSession, model_path: str, word: str | None = None
) -> DataFrame:
    """Read the saved suggestions for one lower-cased word, or for all words."""
    return read_word_table(spark, model_path, _SUGGESTIONS_SCHEMA, word)


def word_graph_rank(lines: DataFrame) -> DataFrame:
    """Return ``(word, score)``: PageRank, to within 0.1%, on the word graph weighted by bigram counts."""
    with in_small_shares(lines) as splits:
        edges = count_by_key(explode_word_pairs(splits), "word", "next_word").toDF(
            "node", "target", "weight"
        )
        return page_rank(edges).withColumnRenamed("node", "word")
