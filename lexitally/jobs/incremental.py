"""Incremental jobs that update stored word counts without reprocessing earlier lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.instants import arrived_late, utc_day
from lexitally.operators.batches import collect_written_days, split_by_arrival_time
from lexitally.operators.tokens import explode_tokens, explode_words
from lexitally.sources.store import Transaction, Store, Table
from lexitally.sources.tables import SCHEMAS

WORD_TOTALS = Table(
    "word_totals",
    "word string, cnt bigint, first_received timestamp, last_received timestamp",
    merge={"cnt": F.sum, "first_received": F.min, "last_received": F.max},
)
# Single-row checkpoint for ``merge_new_lines``: the arrival-time watermark in microseconds and the merged line count.
PROGRESS = Table(
    "progress",
    "merged_until bigint, n_lines bigint",
    merge={"merged_until": F.max, "n_lines": F.sum},
)
DAILY_COUNTS = Table(
    "daily_counts",
    "written_day date, word string, on_time_cnt bigint, late_cnt bigint",
    merge={"on_time_cnt": F.sum, "late_cnt": F.sum},
    day=lambda: F.col("written_day"),
)
UNDATED_LINES = Table("undated_lines", SCHEMAS["text_lines"])


def merge_line_batch(store: Store, batch_id: int | str, lines: DataFrame) -> None:
    """Merge a batch of ``(line, received_at)`` rows into ``WORD_TOTALS``, skipping already applied batch ids."""
    store.apply(batch_id, lambda txn: txn.merge(WORD_TOTALS, _word_occurrences(lines)))


def merge_new_lines(store: Store, lines: DataFrame, n_batches: int = 1) -> None:
    """Merge lines received since the last call from an append-only table into ``WORD_TOTALS``.

    Progress is checkpointed with every batch, so the table may grow between a stop and a restart. Lines
    must be appended in ``received_at`` order: a new line at or before the watermark raises ``ValueError``.
    """
    received_at = F.col("received_at")
    if progress := store.read(PROGRESS).dropna().first():
        watermark = F.timestamp_micros(F.lit(progress.merged_until))
        if lines.filter(received_at <= watermark).count() > progress.n_lines:
            raise ValueError(
                "the table has gained lines that were received before the last merge"
            )
        lines = lines.filter(received_at > watermark)
    for batch in split_by_arrival_time(lines, "received_at", n_batches):

        def merge_batch(txn: Transaction, batch: DataFrame = batch) -> None:
            txn.merge(WORD_TOTALS, _word_occurrences(batch))
            txn.merge(
                PROGRESS,
                batch.select(F.unix_micros(received_at), F.lit(1)).toDF(
                    "merged_until", "n_lines"
                ),
            )

        store.apply(None, merge_batch)


def load_daily_counts(store: Store, delivery_id: int | str, lines: DataFrame) -> None:
    """Merge the daily word counts of a delivery's on-time lines, and store its undated lines separately.

    Counts accumulate across deliveries. A delivery id that was already loaded is skipped.
    """

    def load_delivery(txn: Transaction) -> None:
        txn.merge(UNDATED_LINES, lines.filter(F.col("written_at").isNull()))
        _merge_daily_counts(txn, lines.filter(~arrived_late()))

    store.apply(f"load {delivery_id}", load_delivery)


def backfill_late_lines(store: Store, delivery_id: int | str, lines: DataFrame) -> None:
    """Merge a delivery's late-arriving lines into the days they were written, leaving other days unchanged.

    Counts accumulate across deliveries. A delivery id that was already backfilled is skipped.
    """
    store.apply(
        f"backfill {delivery_id}",
        lambda txn: _merge_daily_counts(txn, lines.filter(arrived_late())),
    )


def replace_days(store: Store, lines: DataFrame, days: Sequence[str]) -> None:
    """Recompute and overwrite the given ISO days from on-time and late ``lines``. Days with no lines are cleared."""
    counts = DAILY_COUNTS.merged(
        _daily_occurrences(
            lines.filter(utc_day("written_at").cast("string").isin(list(days)))
        )
    )
    store.apply(None, lambda txn: txn.replace(DAILY_COUNTS, counts, days))


def read_daily_counts(store: Store, days: list[str] | None = None) -> DataFrame:
    """Return ``(written_day, word, cnt, late_cnt)`` for all days, or read only the given ISO days."""
    total = F.col("on_time_cnt") + F.col("late_cnt")
    return store.read(DAILY_COUNTS, days=days).select(
        "written_day", "word", total.alias("cnt"), "late_cnt"
    )


def _word_occurrences(lines: DataFrame) -> DataFrame:
    timestamp_cols = (
        F.col("received_at").alias(name) for name in ("first_received", "last_received")
    )
    return explode_tokens(lines, "received_at").select(
        "word", F.lit(1).alias("cnt"), *timestamp_cols
    )


def _merge_daily_counts(txn: Transaction, lines: DataFrame) -> None:
    txn.merge(DAILY_COUNTS, _daily_occurrences(lines), collect_written_days(lines))


def _daily_occurrences(lines: DataFrame) -> DataFrame:
    late_flag = arrived_late().cast("int")
    count_cols = (1 - late_flag).alias("on_time_cnt"), late_flag.alias("late_cnt")
    return explode_words(lines, utc_day("written_at").alias("written_day"), *count_cols)
