"""Deterministic salting of duplicate rows, so that hash partitioning spreads them evenly across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.operators.skew import explode_range
from lexitally.sources.scratch import materialize


def number_duplicate_rows(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, repeat_no)`` for each row, numbering rows with the same id and text from 0.

    Output rows are unique and, unlike a random salt, the numbers are stable across task retries.
    Comparisons are null-safe. Texts are shuffled only for duplicate ids and are aggregated to counts
    first, so even a row that makes up a third of the table never has all its copies in one task.
    """
    texts = docs.select("doc_id", "text")
    zero = F.lit(0).cast("bigint")
    duplicate_ids = (
        texts.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select(F.col("doc_id").alias("shared_id"))
    )
    if duplicate_ids.isEmpty():
        return texts.withColumn("repeat_no", zero)
    duplicate_ids = materialize(duplicate_ids)
    ids_match = F.col("doc_id").eqNullSafe(F.col("shared_id"))
    row_counts = materialize(
        texts.join(duplicate_ids, ids_match, "left_semi")
        .groupBy("doc_id", "text")
        .count()
    )
    numbered = explode_range(row_counts, zero, F.col("count") - 1, "repeat_no").drop(
        "count"
    )
    return (
        texts.join(duplicate_ids, ids_match, "left_anti")
        .withColumn("repeat_no", zero)
        .unionByName(numbered)
    )
