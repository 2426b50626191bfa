"""Aggregations by event time (``written_at``) that are updated as late lines arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexitally.functions.instants import arrived_late, utc_day, utc_hour
from lexitally.operators.batches import collect_written_days
from lexitally.operators.ordering import top_k_per_group
from lexitally.operators.tokens import explode_words
from lexitally.operators.word_lists import filter_watch_words, remove_stop_words
from lexitally.sources.scratch import materialize
from lexitally.sources.store import Transaction, Store, Table
from lexitally.sources.tables import SCHEMAS
from lexitally.streaming.sink import start_store_sink

HOURLY_COUNTS = Table(
    "hourly_counts",
    "hour_start timestamp, word string, cnt bigint",
    merge={"cnt": F.sum},
    day=lambda: utc_day("hour_start"),
)
REJECTED_LINES = Table("lines_set_aside", f"{SCHEMAS['text_lines']}, reason string")
DAILY_WORDS = Table(
    "daily_words",
    "written_day date, word string, cnt bigint",
    merge={"cnt": F.sum},
    day=lambda: F.col("written_day"),
)
DAILY_TOP_WORDS = Table(
    "daily_top_words", "written_day date, word_rank int, word string, cnt bigint"
)
ALERTS = Table(
    "alerts", "window_start timestamp, word string, cnt bigint", merge={"cnt": F.max}
)
FIRST_OCCURRENCES = Table(
    "first_sightings",
    "word string, sighting struct<first_written: timestamp, file_id: bigint, byte_offset: bigint>",
    merge={"sighting": F.min},
)


def keep_hourly_counts(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count words per UTC hour into ``HOURLY_COUNTS``; undated and late lines go to ``REJECTED_LINES``.

    Lateness is determined from each line's ``written_at`` and ``received_at``. A watermark
    would make the result depend on batch boundaries.
    """

    def update_counts(txn: Transaction, batch: DataFrame) -> None:
        txn.merge(REJECTED_LINES, batch.filter(F.col("reason").isNotNull()))
        on_time = batch.filter(F.col("reason").isNull()).withColumn(
            "hour_start", utc_hour("written_at")
        )
        occurrences = explode_words(on_time, "hour_start").withColumn("cnt", F.lit(1))
        txn.merge(HOURLY_COUNTS, occurrences, collect_written_days(on_time))

    reason = F.when(F.col("written_at").isNull(), "undated").when(
        arrived_late(), "late"
    )
    return start_store_sink(
        lines.withColumn("reason", reason), store, update_counts, every
    )


def keep_daily_top_words(
    lines: DataFrame,
    listed_words: DataFrame,
    store: Store,
    every: str | None = None,
    k: int = 10,
) -> StreamingQuery:
    """Recompute the top ``k`` words in ``DAILY_TOP_WORDS`` for each day in a batch, excluding stop words."""

    def update_top_words(txn: Transaction, batch: DataFrame) -> None:
        days = collect_written_days(batch)
        words = explode_words(
            batch.withColumn("written_day", utc_day("written_at")), "written_day"
        )
        txn.merge(
            DAILY_WORDS,
            remove_stop_words(words, listed_words).withColumn("cnt", F.lit(1)),
            days,
        )
        recomputed = top_k_per_group(
            txn.read(DAILY_WORDS, days=days),
            ["written_day"],
            [F.desc("cnt"), "word"],
            k,
        )
        unchanged = txn.read(DAILY_TOP_WORDS).filter(
            ~F.col("written_day").cast("string").isin(days)
        )
        txn.replace(DAILY_TOP_WORDS, unchanged.unionByName(recomputed))

    return start_store_sink(
        _drop_null_event_times(lines).select("written_at", "line"),
        store,
        update_top_words,
        every,
    )


def keep_watch_word_alerts(
    lines: DataFrame,
    listed_words: DataFrame,
    store: Store,
    every: str | None = None,
    window: str = "6 hours",
    min_count: int = 3,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert a row into ``ALERTS`` for each window in which a watch word reaches ``min_count``.

    Sliding windows start on every UTC hour. The streaming state holds one count per hour and
    watch word, regardless of input volume.
    """
    watch_words = filter_watch_words(
        explode_words(_drop_null_event_times(lines), "written_at"), listed_words
    )
    counts = watch_words.groupBy(F.window("written_at", window, "1 hour"), "word").agg(
        F.count("*").alias("cnt")
    )
    alerts = counts.filter(F.col("cnt") >= min_count).select(
        F.col("window.start").alias("window_start"), "word", "cnt"
    )
    return start_store_sink(
        alerts,
        store,
        lambda txn, batch: txn.merge(ALERTS, batch),
        every,
        state_partitions,
    )


def keep_first_sightings(
    lines: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track each word's earliest occurrence in ``FIRST_OCCURRENCES``, breaking ties by file and offset."""

    def update_first_occurrences(txn: Transaction, batch: DataFrame) -> None:
        # Find the earliest time with a hash aggregate, so only tied rows need sorting by file and offset.
        by_word = explode_words(batch, "written_at").groupBy("word")
        earliest = materialize(by_word.agg(F.min("written_at").alias("written_at")))
        candidate_lines = batch.join(
            earliest.select("written_at").distinct(), "written_at", "left_semi"
        )
        candidates = explode_words(candidate_lines, *order_cols).join(
            earliest, ["word", "written_at"], "left_semi"
        )
        occurrence = F.struct(
            F.col("written_at").alias("first_written"), "file_id", "byte_offset"
        ).alias("sighting")
        txn.merge(FIRST_OCCURRENCES, candidates.select("word", occurrence))

    order_cols = ["written_at", "file_id", "byte_offset"]
    return start_store_sink(
        _drop_null_event_times(lines).select(*order_cols, "line"),
        store,
        update_first_occurrences,
        every,
    )


def read_first_sightings(store: Store) -> DataFrame:
    """Return each word's earliest known occurrence as ``(word, first_written, file_id, byte_offset)``."""
    return store.read(FIRST_OCCURRENCES).select("word", "sighting.*")


def _drop_null_event_times(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("written_at").isNotNull())
