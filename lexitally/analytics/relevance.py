"""Okapi BM25 ranked search over files, backed by a stored index."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions.numbers import ranking_key
from lexitally.functions.text import split_words
from lexitally.operators.aggregates import count_by_key
from lexitally.operators.ordering import top_k_per_group
from lexitally.operators.skew import join_lookup
from lexitally.operators.tokens import explode_words
from lexitally.sources import filesystem
from lexitally.sources.outputs import validate_output_path
from lexitally.sources.scratch import materialize
from lexitally.sources.word_tables import read_word_table, write_word_table

_LINES_SCHEMA = "file_id bigint, byte_offset bigint, line string"
_FILES_SCHEMA = "file_id bigint, file_path string, n_words bigint"
_POSTINGS_SCHEMA = "word string, file_id bigint, cnt bigint, first_offset bigint"
# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
_SATURATION, _LENGTH_WEIGHT = 1.2, 0.75
# Maximum number of query terms to push down to the scan, which can then skip most of the index.
_MAX_PUSHDOWN_WORDS = 1000


def build_search_index(lines: DataFrame, index_dir: str) -> None:
    """Index all words of ``(file_path, file_id, byte_offset, line)`` in a new directory, storing the lines too."""
    validate_output_path(lines, index_dir, replace=False)
    stored_lines = materialize(lines, f"{index_dir}/lines")
    occurrences = explode_words(stored_lines, "file_id", "byte_offset").groupBy(
        "word", "file_id"
    )
    postings = occurrences.agg(
        F.count("*").alias("cnt"), F.min("byte_offset").alias("first_offset")
    )
    write_word_table(
        postings.repartitionByRange("word", "file_id"), f"{index_dir}/postings"
    )
    lengths = stored_lines.groupBy("file_id", "file_path").agg(
        F.sum(F.size(split_words("line"))).alias("n_words")
    )
    files = materialize(lengths.filter(F.col("n_words") > 0), f"{index_dir}/files")
    stats = files.agg(
        F.count("*").alias("n_files"), F.avg("n_words").alias("mean_words")
    ).first()
    # This metadata file is written last and read first, so an incomplete index is never used.
    filesystem.write_metadata_file(
        lines.sparkSession, f"{index_dir}/totals.json", json.dumps(stats.asDict())
    )


def search_index(
    spark: SparkSession, index_dir: str, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``(search, hit_no, file_path, score, byte_offset, line)`` for the top ``k`` files per query.

    Each query in the ``search`` column is normalized to its distinct words in byte order. Queries are then
    deduplicated, and those without words are ignored. A file matches if it contains any query term;
    ``line`` is its first matching line. Scores are compared to eight decimals, with ties broken by ``file_path``.
    """
    stats = json.loads(filesystem.read_metadata_file(spark, f"{index_dir}/totals.json"))
    distinct_queries = queries.select(
        F.sort_array(F.array_distinct(split_words("search"))).alias("words")
    ).distinct()
    terms = distinct_queries.select(
        F.array_join("words", " ").alias("search"), F.explode("words").alias("word")
    )
    words = [
        word
        for (word,) in terms.select("word").distinct().take(_MAX_PUSHDOWN_WORDS + 1)
    ]
    pushdown_words = words if len(words) <= _MAX_PUSHDOWN_WORDS else None
    postings = read_word_table(
        spark, f"{index_dir}/postings", _POSTINGS_SCHEMA, pushdown_words
    )

    doc_freq = F.col("n_files")
    idf = F.log(1 + (stats["n_files"] - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = _SATURATION * (
        1 - _LENGTH_WEIGHT + _LENGTH_WEIGHT * F.col("n_words") / stats["mean_words"]
    )
    score = F.sum(idf * (_SATURATION + 1) * F.col("cnt") / (F.col("cnt") + length_norm))
    term_stats = terms.join(count_by_key(postings, "word", name="n_files"), "word")
    matches = join_lookup(postings, term_stats, "word", weight="n_files")
    scored = (
        matches.join(
            spark.read.schema(_FILES_SCHEMA).parquet(f"{index_dir}/files"), "file_id"
        )
        .groupBy("search", "file_id", "file_path")
        .agg(score.alias("score"), F.min("first_offset").alias("byte_offset"))
    )
    hits = materialize(
        top_k_per_group(
            scored,
            ["search"],
            [ranking_key("score", 8).desc(), "file_path"],
            k,
            "hit_no",
        )
    )
    results = hits.join(
        spark.read.schema(_LINES_SCHEMA).parquet(f"{index_dir}/lines"),
        ["file_id", "byte_offset"],
    )
    return results.select(
        "search", "hit_no", "file_path", "score", "byte_offset", "line"
    )
