"""A streaming sink that applies micro-batches to a store with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lexitally.session import default_settings, overridden_settings
from lexitally.sources.store import Transaction, Store

# State grows with the vocabulary or the corpus, so it is kept on disk rather than on the heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count costs a read for every write and is only used for a progress metric.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_store_sink(
    stream: DataFrame,
    store: Store,
    update_fn: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``update_fn(txn, batch)`` with each batch's new or updated rows.

    After a restart Spark may replay its last batch with the same batch ID, and the store skips it
    if already applied. The checkpoint is kept inside the store so that the two stay consistent.

    ``state_partitions`` cannot be changed after the first run, so size it for the stream's
    eventual state. It defaults to the session's number of shuffle partitions.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        if not store.apply(batch_id, lambda txn: update_fn(txn, batch)):
            # Consume the skipped batch, because Spark commits streaming state only for batches that are read.
            batch.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(apply_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    partition_settings = (
        {"spark.sql.shuffle.partitions": str(state_partitions)}
        if state_partitions
        else {}
    )
    with default_settings(store.spark, _ROCKSDB_STATE_SETTINGS), overridden_settings(
        store.spark, partition_settings
    ):
        return writer.option("checkpointLocation", f"{store.root}/_checkpoint").start()
