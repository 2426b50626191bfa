"""Running totals over an entire stream, including late-arriving rows."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions.numbers import checked_bigint, widen_to_decimal
from lexitally.functions.text import split_words
from lexitally.operators.aggregates import count_by_key, count_term_and_doc_frequency
from lexitally.operators.pairs import drop_null_pairs
from lexitally.operators.tokens import explode_tokens, explode_words
from lexitally.sources import filesystem
from lexitally.sources.file_lines import read_listed_files
from lexitally.sources.listing import list_files
from lexitally.sources.scratch import materialize, scratch_scope
from lexitally.sources.store import Transaction, Store, Table
from lexitally.sources.text_files import is_hidden, relative_path
from lexitally.streaming.inputs import read_table_stream
from lexitally.streaming.sink import start_store_sink

WORD_COUNTS = Table("word_counts", "word string, cnt bigint", merge={"cnt": F.sum})
DISTINCT_LINE_COUNTS = Table(
    "distinct_line_counts",
    "word string, cnt bigint, n_lines bigint",
    merge={"cnt": F.sum, "n_lines": F.sum},
)
FOLDER_COUNTS = Table(
    "folder_counts", "folder string, word string, cnt bigint", merge={"cnt": F.sum}
)
PROCESSED_FILES = Table("files_counted", "file_uri string")
HISTOGRAM = Table(
    "histogram",
    "freq bigint, n_words bigint",
    merge={"n_words": F.sum},
    drop_zeros=True,
)
# Totals are stored as decimals so that they can temporarily exceed 64 bits between batches.
WEIGHT_TOTALS = Table(
    "weight_totals",
    "word string, total decimal(38, 0), n_rows bigint",
    merge={"total": F.sum, "n_rows": F.sum},
)
INCOMPLETE_TOKENS = Table("incomplete_tokens", "word string, weight bigint")


def keep_word_counts(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Add each batch's lowercased token counts to ``WORD_COUNTS``. The query itself is stateless."""
    tokens = explode_tokens(lines).withColumn("cnt", F.lit(1))
    return start_store_sink(
        tokens, store, lambda txn, batch: txn.merge(WORD_COUNTS, batch), every
    )


def keep_distinct_line_counts(
    lines: DataFrame,
    store: Store,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Count words into ``DISTINCT_LINE_COUNTS``, deduplicating lines by ``(file_id, byte_offset)``.

    A line may be redelivered at any time, so the streaming state holds a delivery count for every
    line seen. A line is new if all its deliveries are in the current batch. Unlike
    ``dropDuplicates``, this pre-aggregates a heavily duplicated line before any shuffle.
    """

    def count_new_lines(txn: Transaction, batch: DataFrame) -> None:
        is_new = (F.sum("added") == F.max("total")).alias("is_new")
        deduped = batch.groupBy("file_id", "byte_offset").agg(
            is_new, F.first("line", ignorenulls=True).alias("line")
        )
        txn.merge(
            DISTINCT_LINE_COUNTS,
            count_term_and_doc_frequency(
                deduped.filter("is_new"), split_words("line"), "n_lines"
            ),
        )

    deliveries = _with_running_totals(
        lines.select("file_id", "byte_offset", "line"), "file_id", "byte_offset"
    )
    return start_store_sink(deliveries, store, count_new_lines, every, state_partitions)


def keep_frequency_histogram(
    lines: DataFrame,
    store: Store,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Update ``HISTOGRAM`` by moving each token in a batch from its old frequency bucket to its new one.

    Frequencies are held in keyed state, so a batch updates only the words it contains.
    """

    def update_histogram(txn: Transaction, batch: DataFrame) -> None:
        freqs = batch.groupBy("word").agg(
            F.max("total").alias("new"), (F.max("total") - F.sum("added")).alias("old")
        )
        deltas = freqs.select(
            F.stack(F.lit(2), "old", F.lit(-1), "new", F.lit(1)).alias(
                "freq", "n_words"
            )
        )
        txn.merge(HISTOGRAM, deltas.filter(F.col("freq") > 0))

    return start_store_sink(
        _with_running_totals(explode_tokens(lines), "word"),
        store,
        update_histogram,
        every,
        state_partitions,
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    store: Store,
    pause_seconds: float | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Count the words in raw files arriving under a folder into ``FOLDER_COUNTS``, by subfolder.

    Returns once all available files are processed, or polls indefinitely if ``pause_seconds`` is set.
    A file stream on the folder itself would hold every file's name and status on the driver. Instead,
    tasks list the folder and write the new file names to tables under ``arrivals`` in the store, and
    the stream reads those. Processed files are recorded in the same transaction as their counts.
    """
    arrivals_dir = f"{store.root}/arrivals"
    if filesystem.exists(spark, f"{store.root}/_checkpoint") and not filesystem.exists(
        spark, arrivals_dir
    ):
        raise ValueError(
            f"{store.root} does not list the files that it has counted; count into a new store"
        )
    filesystem.make_folder(spark, arrivals_dir)
    subfolder = F.regexp_extract(
        relative_path(spark, "file_uri", folder), "(?s)^(.*)/", 1
    )

    def exclude_processed(files: DataFrame) -> DataFrame:
        return files.join(
            store.read(PROCESSED_FILES).hint("merge"), "file_uri", "left_anti"
        )

    def process_files(txn: Transaction, queued_files: DataFrame) -> None:
        # After a restart, a file may be queued twice, or may have been repaired or deleted in the meantime.
        files = materialize(
            exclude_processed(
                pending_files.join(queued_files.hint("merge"), "file_uri", "left_semi")
            )
        )
        lines = read_listed_files(files.withColumn("folder", subfolder))
        txn.merge(
            FOLDER_COUNTS, explode_words(lines, "folder").withColumn("cnt", F.lit(1))
        )
        txn.merge(PROCESSED_FILES, files.select("file_uri"))

    while True:
        with scratch_scope(spark):
            visible_files = list_files(spark, folder).filter(~is_hidden("file_path"))
            pending_files = materialize(
                exclude_processed(visible_files.select("file_uri", "n_bytes"))
            )
            if not pending_files.isEmpty():
                writer = pending_files.select("file_uri").write.option(
                    "maxRecordsPerFile", files_per_batch or 0
                )
                writer.parquet(filesystem.allocate_temp_folder(arrivals_dir, "files"))
            stream = read_table_stream(
                spark,
                f"{arrivals_dir}/*",
                PROCESSED_FILES.schema,
                1 if files_per_batch else None,
            )
            start_store_sink(stream, store, process_files).awaitTermination()
        if pause_seconds is None:
            return
        time.sleep(pause_seconds)


def keep_weight_totals(
    tokens: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Sum ``weight`` by ``word`` into ``WEIGHT_TOTALS``, routing rows with a null to ``INCOMPLETE_TOKENS``."""

    def add_weights(txn: Transaction, batch: DataFrame) -> None:
        txn.merge(
            INCOMPLETE_TOKENS,
            batch.filter(F.col("word").isNull() | F.col("weight").isNull()),
        )
        pairs = drop_null_pairs(batch, "word", "weight")
        txn.merge(
            WEIGHT_TOTALS,
            pairs.select(
                "word",
                widen_to_decimal("weight").alias("total"),
                F.lit(1).alias("n_rows"),
            ),
        )

    return start_store_sink(tokens, store, add_weights, every)


def read_weight_totals(store: Store) -> DataFrame:
    """``(word, total, n_rows)`` so far. A total beyond 64 bits is an error."""
    return store.read(WEIGHT_TOTALS).withColumn("total", checked_bigint("total"))


def _with_running_totals(stream: DataFrame, *keys: str) -> DataFrame:
    """Union each batch's rows, with ``added`` set to 1, with one running ``total`` row for each of their keys."""
    totals = count_by_key(stream, *keys, name="total")
    return stream.withColumn("added", F.lit(1)).unionByName(
        totals, allowMissingColumns=True
    )
