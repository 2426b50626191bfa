"""Data skew handling for when one word, file or feed accounts for a large share of the rows."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.session import shuffle_partitions
from lexitally.sources.scratch import materialize

_SALT_COL = "_salt"
_RANGE_CHUNK_SIZE = 4096
_MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class CommonKeys:
    """Hashes of a table's 1,000 most frequent keys. Any other key accounts for under 0.1% of the rows."""

    hashes: tuple[int, ...]

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "CommonKeys":
        """Find the most frequent values of the ``key`` column."""
        counts_df = df.groupBy(F.xxhash64(key).alias("key_hash")).count()
        return cls(
            tuple(
                row.key_hash
                for row in counts_df.orderBy(F.desc("count"), "key_hash").take(
                    _MAX_HOT_KEYS
                )
            )
        )

    def holds(self, key: str) -> Column:
        """Return a predicate that is true when the ``key`` column matches one of the frequent keys."""
        if not self.hashes:
            return F.lit(False)
        # Column.isin would make several calls to the JVM for each value.
        return F.expr(f"xxhash64(`{key}`) IN ({', '.join(map(str, self.hashes))})")


@dataclass(frozen=True)
class Salting:
    """A salting plan that splits hot join keys into buckets that are joined independently.

    Attributes:
        hot: Maps each salt bucket count (a power of two) to the hashes of the keys that use it.
    """

    keys: tuple[str, ...]
    hot: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @classmethod
    def find(cls, lookup_df: DataFrame, keys: Sequence[str], weight: str) -> "Salting":
        """Find the hot keys, whose ``weight`` (row count) exceeds half the average partition size.

        The number of hot keys is less than twice the partition count, which bounds the collect.
        """
        total_weight = lookup_df.agg(F.sum(weight)).first()[0] or 0
        threshold = total_weight / (2 * shuffle_partitions(lookup_df.sparkSession))
        hot_keys = defaultdict(list)
        for key_hash, n_rows in (
            lookup_df.filter(F.col(weight) > threshold)
            .select(F.xxhash64(*keys), weight)
            .collect()
        ):
            hot_keys[2 ** math.ceil(math.log2(n_rows / threshold))].append(key_hash)
        return cls(tuple(keys), hot_keys)

    @property
    def join_columns(self) -> list[str]:
        """The join keys for the outputs of ``spread`` and ``replicate``."""
        return [*self.keys, _SALT_COL] if self.hot else list(self.keys)

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row of a hot key to one salt bucket by hashing all its columns."""
        if not self.hot:
            return df
        return df.withColumn(
            _SALT_COL, F.pmod(F.hash(*df.columns), self._slices_of_key())
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row of a hot key to all of its salt buckets."""
        if not self.hot:
            return lookup_df
        return lookup_df.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), self._slices_of_key() - 1))
        )

    def _slices_of_key(self) -> Column:
        cases = (
            F.when(F.xxhash64(*self.keys).isin(hashes), n_buckets)
            for n_buckets, hashes in self.hot.items()
        )
        return F.coalesce(*cases, F.lit(1))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], weight: str
) -> DataFrame:
    """Inner-join ``df`` to a lookup table with one row per key, using null-safe equality.

    The lookup is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``.
    Otherwise both sides are shuffled and hot keys are salted. Hot keys are detected from
    the lookup's ``weight`` column, which should be proportional to each key's row count.
    """
    salting = Salting((on,) if isinstance(on, str) else tuple(on))
    if not _fits_broadcast(lookup_df):
        # Spark greatly overestimates the size of aggregates; materializing gives the actual size.
        lookup_df = materialize(lookup_df)
    if _fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        salting = Salting.find(lookup_df, salting.keys, weight)
    aliases = {name: f"_lookup_{name}" for name in salting.join_columns}
    join_condition = reduce(
        and_, (F.col(left).eqNullSafe(F.col(right)) for left, right in aliases.items())
    )
    joined_df = salting.spread(df).join(
        salting.replicate(lookup_df).withColumnsRenamed(aliases), join_condition
    )
    return joined_df.drop(_SALT_COL, *aliases.values())


def explode_range(df: DataFrame, first: Column, last: Column, name: str) -> DataFrame:
    """Explode each row into one row per integer ``name`` from ``first`` to ``last``, inclusive.

    The range must not be empty. Long ranges are split across partitions and expanded in
    small chunks to bound each task's memory use.
    """
    n_partitions = shuffle_partitions(df.sparkSession)
    step = F.greatest(
        F.ceil((last - first + 1) / n_partitions), F.lit(_RANGE_CHUNK_SIZE)
    )
    subranges_df = df.withColumn(
        "_from", F.explode(F.sequence(first.cast("bigint"), last, step))
    )
    subranges_df = subranges_df.withColumn(
        "_to", F.least(F.col("_from") + step - 1, last)
    )
    subranges_df = subranges_df.repartition(n_partitions, *df.columns, "_from")
    chunks_df = subranges_df.withColumn(
        "_chunk", F.explode(F.sequence("_from", "_to", F.lit(_RANGE_CHUNK_SIZE)))
    )
    values = F.sequence(
        "_chunk", F.least(F.col("_chunk") + _RANGE_CHUNK_SIZE - 1, "_to")
    )
    return chunks_df.select(*df.columns, F.explode(values).alias(name))


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
