"""Bloom filtering before a shuffle, to drop most rows whose key has no match in another table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName

_MAX_ROWS = 1 << 20


@dataclass(frozen=True)
class Sieve:
    """A Bloom filter stored as a bounded-size DataFrame, where each key sets two bits in one row.

    There are no false negatives. The false positive rate grows with the number of keys.
    """

    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: ColumnOrName) -> "Sieve":
        """Build a Bloom filter from the keys of ``df``."""
        bucket, bitmask = _place(key)
        return cls(
            df.groupBy(bucket.alias("_row_no")).agg(F.bit_or(bitmask).alias("_bits"))
        )

    def sift(self, df: DataFrame, key: ColumnOrName) -> DataFrame:
        """Keep rows whose ``key`` might be in the filter. Its type must match the keys used to build the filter."""
        bucket, bitmask = _place(key)
        might_contain = (bucket == F.col("_row_no")) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )
        return df.join(F.broadcast(self.rows), might_contain, "left_semi")


def _place(key: ColumnOrName) -> tuple[Column, Column]:
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("bigint")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (52, 58)
    )
    first_mask, second_mask = (
        F.call_function("shiftleft", one, position) for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(_MAX_ROWS)), first_mask.bitwiseOR(second_mask)
