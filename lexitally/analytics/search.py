"""Inverted index, TF-IDF keywords and concordances over a ``(file_id, byte_offset, line)`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import ranking_key
from lexitally.functions.text import phrase_at
from lexitally.operators.aggregates import count_by_key, count_words
from lexitally.operators.ordering import running_totals, top_k_per_group
from lexitally.operators.skew import join_lookup
from lexitally.operators.tokens import explode_word_positions, explode_words
from lexitally.operators.word_lists import filter_watch_words
from lexitally.sources.outputs import validate_output_path
from lexitally.sources.scratch import materialize, scratch_scope
from lexitally.sources.word_tables import read_word_table, write_word_table

_POSTINGS_SCHEMA = "word string, file_id bigint, cnt bigint, first_offset bigint, n_files bigint, posting_no bigint"


def build_inverted_index(lines: DataFrame, output: str) -> None:
    """Write an inverted index from words to files to a new directory. Redelivered lines are deduplicated.

    ``posting_no`` ranks a word's files by descending term frequency, then by ``file_id``.
    """
    validate_output_path(lines, output, replace=False)
    words = explode_words(
        lines.select("file_id", "byte_offset", "line").distinct(),
        "file_id",
        "byte_offset",
    )
    postings = words.groupBy("word", "file_id").agg(
        F.count("*").alias("cnt"), F.min("byte_offset").alias("first_offset")
    )
    with scratch_scope(lines.sparkSession):
        ranked = running_totals(
            postings,
            [F.desc("cnt"), "file_id"],
            {"posting_no": F.lit(1)},
            group_by=["word"],
            finals={"n_files": "posting_no"},
        )
        write_word_table(ranked, output, then_by=["posting_no"])


def read_postings(
    spark: SparkSession, index_dir: str, word: str | None = None
) -> DataFrame:
    """Read the stored postings for one lowercased word, or for all words if ``word`` is None."""
    return read_word_table(spark, index_dir, _POSTINGS_SCHEMA, word)


def tf_idf(lines: DataFrame, min_files: int = 1) -> DataFrame:
    """Return ``(file_id, word, cnt, score)`` with the TF-IDF ``score = cnt * ln(N / F)``.

    N is the number of files with words and F is the number containing the word. Words found in
    all N files, or in fewer than ``min_files``, are excluded.
    """
    counts = materialize(count_words(lines, "file_id"))
    total_files = counts.select("file_id").distinct().count()
    doc_freqs = count_by_key(counts, "word", name="n_files").filter(
        F.col("n_files").between(min_files, total_files - 1)
    )
    doc_freqs = doc_freqs.withColumn("idf", F.log(total_files / F.col("n_files")))
    scored = join_lookup(counts, doc_freqs, "word", weight="n_files")
    return scored.select(
        "file_id", "word", "cnt", (F.col("cnt") * F.col("idf")).alias("score")
    )


def file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return each file's top ``k`` words by ``tf_idf``, breaking ties by byte order."""
    top_words = top_k_per_group(
        tf_idf(lines), ["file_id"], [ranking_key("score", 8).desc(), "word"], k
    )
    return top_words.select("file_id", "word_rank", "word", "cnt", "score")


def watch_word_concordance(
    lines: DataFrame, listed_words: DataFrame, context_size: int = 3
) -> DataFrame:
    """Return every occurrence of a watch word, with up to ``context_size`` words on each side.

    Redelivered lines count once. Deduplication runs on the matches to avoid shuffling the full text.
    """
    occurrences = explode_word_positions(lines, "file_id", "byte_offset").withColumns(
        {
            "left_words": phrase_at("words", F.col("pos") - context_size, context_size),
            "right_words": phrase_at("words", F.col("pos") + 1, context_size),
        }
    )
    return filter_watch_words(occurrences.drop("words"), listed_words).distinct()
