"""Parquet tables that are updated incrementally, one batch at a time.

Plain Parquet has no ``MERGE``, so a batch writes new folders (segments) and then commits a
small manifest that lists the active segments. A failure before the commit leaves the previous
snapshot readable, and the manifests tell a restarted job which batches it has applied.

A small table is rewritten by each batch. For a large one, the batch's rows are appended as a
new segment, and segments are merged by key on read. A segment is compacted once the newer ones
together reach its size, which limits both the segment count and write amplification. Tables
partitioned by day are compacted per partition, and partitions that a batch does not affect are
neither read nor written.

A store supports a single writer at a time. The writer deletes only the stale folders that it
wrote itself; ``Store.outdated_folders`` lists those left by earlier processes.
"""

import json
import posixpath
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import count
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lexitally.sources import filesystem
from lexitally.sources.scratch import scratch_scope

REWRITE_BYTES = 64 << 20


class _Segment(NamedTuple):
    """An active data folder, relative to the store root. Segments are listed oldest first."""

    table: str
    day: str | None
    folder: str
    n_bytes: int


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        merge: Maps each value column to the aggregate that merges rows with the same key, such as
            ``F.sum``. All other columns form the key. If empty, all rows are kept.
        day: Returns the date expression to partition by. ``None`` for an unpartitioned table.
        drop_zeros: Whether to drop rows whose values all aggregate to zero.
        rows_per_file: Maximum rows per file. Keeps files of wide rows small enough for ``look_up`` to skip most.
    """

    name: str
    schema: str
    merge: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    day: Callable[[], Column] | None = None
    drop_zeros: bool = False
    rows_per_file: int = 0

    def merged(self, df: DataFrame) -> DataFrame:
        """Aggregate rows of this table to one row per key."""
        if not self.merge:
            return df
        keys = [name for name in df.columns if name not in self.merge]
        result = df.groupBy(*keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self.merge.items())
        )
        if self.drop_zeros:
            result = result.filter(" OR ".join(f"{name} != 0" for name in self.merge))
        return result.select(*df.columns)


class Snapshot:
    """A point-in-time view of a store's tables."""

    def __init__(self, spark: SparkSession, root: str, segments: Iterable[_Segment]):
        self._spark = spark
        self._root = root
        self.pieces = list(segments)

    def read(self, table: Table, *, days: Collection[str] | None = None) -> DataFrame:
        """Read a table with one row per key, optionally limited to the ISO dates in ``days``."""
        segments = self._pieces_of(table, days)
        df = self._scan(table, segments)
        is_merged = len(segments) == len({segment.day for segment in segments})
        return df if is_merged else table.merged(df)

    def look_up(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows that match ``keys``, using all of its columns as the join key.

        For a table with ``rows_per_file``, only the key columns are scanned first, and only the
        files that contain a match are read in full.
        """
        segments = self._pieces_of(table, None)
        df = self._scan(table, segments)
        file_name = F.col("_metadata.file_name")
        if segments and table.rows_per_file:
            matches = df.select(*keys.columns, file_name.alias("_file")).join(
                keys, keys.columns, "left_semi"
            )
            df = df.filter(
                file_name.isin(
                    [name for (name,) in matches.select("_file").distinct().collect()]
                )
            )
        return table.merged(
            df.join(keys, keys.columns, "left_semi").select(*df.columns)
        )

    def top_folders(self) -> set[str]:
        """Return the store's top-level folders that this snapshot references."""
        return {
            f"{self._root}/{segment.folder.split('/')[0]}" for segment in self.pieces
        }

    def _pieces_of(
        self, table: Table, days: Collection[str | None] | None
    ) -> list[_Segment]:
        return [
            seg
            for seg in self.pieces
            if seg.table == table.name and (days is None or seg.day in days)
        ]

    def _scan(self, table: Table, segments: list[_Segment]) -> DataFrame:
        if not segments:
            return self._spark.createDataFrame([], table.schema).limit(0)
        return self._spark.read.schema(table.schema).parquet(
            *(f"{self._root}/{seg.folder}" for seg in segments)
        )


class Transaction(Snapshot):
    """A writable snapshot for one batch. Its changes are visible only to itself until committed."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        segments: Iterable[_Segment],
        rewrite_bytes: int,
    ):
        super().__init__(spark, root, segments)
        self._rewrite_bytes = rewrite_bytes
        self.written: set[str] = set()

    def merge(
        self, table: Table, changes: DataFrame, days: Collection[str] = ()
    ) -> None:
        """Upsert ``changes``, combining rows with the same key using the table's aggregates.

        For a table partitioned by day, pass the affected ISO dates as ``days``.
        Only those partitions are considered for compaction.
        """
        to_compact = [
            seg
            for day in (days if table.day else [None])
            for seg in self._due_for_rewrite(table, day)
        ]
        self._write(
            table,
            table.merged(self._scan(table, to_compact).unionByName(changes)),
            in_place_of=to_compact,
        )

    def replace(
        self, table: Table, df: DataFrame, days: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the ISO dates in ``days``, which must cover every row of ``df``."""
        self._write(table, df, in_place_of=self._pieces_of(table, days))

    def _due_for_rewrite(self, table: Table, day: str | None) -> list[_Segment]:
        segments = self._pieces_of(table, [day])
        while segments and segments[0].n_bytes > max(
            self._rewrite_bytes, sum(newer.n_bytes for newer in segments[1:])
        ):
            del segments[0]
        return segments

    def _write(self, table: Table, df: DataFrame, in_place_of: list[_Segment]) -> None:
        path = filesystem.allocate_temp_folder(self._root, table.name)
        self.written.add(path)
        name = posixpath.basename(path)
        df = df.to(StructType.fromDDL(table.schema))
        if table.day is None:
            df.write.option("maxRecordsPerFile", table.rows_per_file).parquet(path)
            folders = {None: name}
        else:
            # Rebalancing writes a small partition as one file and splits a large one across tasks.
            df.withColumn("day", table.day()).hint(
                "rebalance", "day"
            ).write.partitionBy("day").parquet(path)
            days = (
                day_path.rpartition("=")[2]
                for day_path in filesystem.glob(self._spark, f"{path}/day=*")
            )
            folders = {day: f"{name}/day={day}" for day in days}
        replaced = set(in_place_of)
        self.pieces = [segment for segment in self.pieces if segment not in replaced]
        for day, folder in folders.items():
            n_bytes = filesystem.size_in_bytes(self._spark, f"{self._root}/{folder}")
            self.pieces.append(_Segment(table.name, day, folder, n_bytes))


class Store:
    """Tables under one root folder that are updated together atomically, one batch at a time."""

    def __init__(
        self, spark: SparkSession, root: str, rewrite_bytes: int = REWRITE_BYTES
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self._rewrite_bytes = rewrite_bytes
        self._written: set[str] = set()
        self._n_notes = self._count_notes()
        self._last_label, self._current = self._read_note(self._n_notes - 1)

    def read(self, table: Table, *, days: Collection[str] | None = None) -> DataFrame:
        """Read a table as of the last committed batch, optionally limited to the ISO dates in ``days``."""
        return self._current.read(table, days=days)

    def outdated_folders(self) -> list[str]:
        """List folders not referenced by the last two commits. They are safe to delete while no batch is running."""
        n_manifests = self._count_notes()
        (_, previous), (_, current) = map(
            self._read_note, (n_manifests - 2, n_manifests - 1)
        )
        in_use = previous.top_folders() | current.top_folders()
        data_folders = filesystem.glob(self.spark, f"{self.root}/*-{'[0-9a-f]' * 32}")
        return sorted(
            {f"{self.root}/{posixpath.basename(folder)}" for folder in data_folders}
            - in_use
        )

    def apply(
        self, batch_id: int | str | None, update_fn: Callable[[Transaction], object]
    ) -> bool:
        """Run ``update_fn`` in a transaction and commit atomically, unless this batch was already applied.

        Returns whether this call committed. Pass ``None`` as ``batch_id`` for an idempotent update.
        """
        label = "" if batch_id is None else quote(str(batch_id), safe="")
        if label and (
            label == self._last_label
            or filesystem.exists(self.spark, self._mark(label))
        ):
            return False
        previous = self._current
        txn = Transaction(self.spark, self.root, previous.pieces, self._rewrite_bytes)
        try:
            with scratch_scope(self.spark):
                update_fn(txn)
        except Exception:
            self._discard(txn.written)
            raise
        if filesystem.exists(self.spark, self._note(self._n_notes)):
            raise RuntimeError(
                f"another writer has changed {self.root}; open the store again"
            )
        # Only the latest manifest is read on restart, so mark its batch as applied before writing the next one.
        if self._last_label:
            filesystem.make_folder(self.spark, self._mark(self._last_label))
        filesystem.write_metadata_file(
            self.spark, self._note(self._n_notes), json.dumps([label, txn.pieces])
        )
        self._n_notes += 1
        self._last_label = label
        self._current = txn
        self._written |= txn.written
        # Retain the previous snapshot for one more batch, since queries may still be reading it.
        self._discard(self._written - txn.top_folders() - previous.top_folders())
        return True

    def _note(self, version: int) -> str:
        return f"{self.root}/_batches/{version:012d}.json"

    def _mark(self, label: str) -> str:
        return f"{self.root}/_applied/batch-{label}"

    def _count_notes(self) -> int:
        """Count the manifests. Versions are contiguous, so an exponential search needs only a few probes."""

        def is_missing(version: int) -> bool:
            return not filesystem.exists(self.spark, self._note(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _read_note(self, version: int) -> tuple[str, Snapshot]:
        label, segments = (
            json.loads(filesystem.read_metadata_file(self.spark, self._note(version)))
            if version >= 0
            else ("", [])
        )
        return label, Snapshot(self.spark, self.root, map(_Segment._make, segments))

    def _discard(self, folders: set[str]) -> None:
        for folder in folders:
            filesystem.remove_temp_folder(self.spark, folder)
        self._written -= folders
