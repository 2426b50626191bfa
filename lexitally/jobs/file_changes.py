"""Incremental word counts from a change log of whole-file inserts, updates and deletes.

Changes to a path are resolved last-write-wins by ``changed_at``, then by highest
``change_id``, regardless of batch. The latest change per path is stored, including
tombstones for deletes, so a late-arriving older change cannot restore a deleted file.

Conflicts are resolved against a narrow table. File contents are stored in a second table,
from which each batch reads only the Parquet files containing its changed paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.text import split_words
from lexitally.operators.aggregates import count_term_and_doc_frequency
from lexitally.sources.scratch import materialize
from lexitally.sources.store import Transaction, Store, Table

LATEST_CHANGES = Table(
    "latest_changes",
    "file_path string, change struct<changed_at: timestamp, change_id: bigint>",
    merge={"change": F.max},
)
# A file's text is retracted by inserting it again with sign -1.
FILE_TEXTS = Table(
    "file_texts",
    "file_path string, body string, sign bigint",
    merge={"sign": F.sum},
    drop_zeros=True,
    rows_per_file=10_000,
)
FILE_WORD_COUNTS = Table(
    "file_word_counts",
    "word string, cnt bigint, n_files bigint",
    merge={"cnt": F.sum, "n_files": F.sum},
    drop_zeros=True,
)


def apply_change_log(store: Store, changes: DataFrame) -> None:
    """Apply a change log in ``batch_no`` order, resuming after the last committed batch."""
    for (batch_no,) in (
        changes.select("batch_no").distinct().orderBy("batch_no").toLocalIterator()
    ):
        apply_change_batch(
            store, batch_no, changes.filter(F.col("batch_no") == batch_no)
        )


def apply_change_batch(store: Store, batch_id: int | str, changes: DataFrame) -> None:
    """Apply a batch of changes to ``FILE_WORD_COUNTS`` and its state tables, skipping already applied batch IDs."""

    def merge_changes(txn: Transaction) -> None:
        incoming = changes.withColumn("change", F.struct("changed_at", "change_id"))
        latest_incoming = incoming.groupBy("file_path").agg(
            F.max("change").alias("change")
        )
        paths = changes.select("file_path").distinct()
        stored_changes = txn.look_up(LATEST_CHANGES, paths)
        old_texts = txn.look_up(FILE_TEXTS, paths)
        joined = latest_incoming.join(
            stored_changes.toDF("file_path", "known"), "file_path", "left"
        )
        newer_changes = joined.filter(
            F.col("known").isNull() | (F.col("change") > F.col("known"))
        )
        new_texts = incoming.filter(~F.col("is_deleted")).join(
            newer_changes, ["file_path", "change"], "left_semi"
        )
        insertions = (
            new_texts.select("file_path", "body", F.lit(1).alias("sign"))
            .dropna()
            .distinct()
        )
        retractions = old_texts.join(
            newer_changes, "file_path", "left_semi"
        ).withColumn("sign", F.lit(-1))
        text_deltas = materialize(insertions.unionByName(retractions))
        txn.merge(
            FILE_WORD_COUNTS,
            count_term_and_doc_frequency(
                text_deltas, split_words("body"), "n_files", weight=F.col("sign")
            ),
        )
        txn.merge(FILE_TEXTS, text_deltas)
        txn.merge(LATEST_CHANGES, latest_incoming)

    store.apply(batch_id, merge_changes)
