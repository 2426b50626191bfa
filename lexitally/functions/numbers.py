"""Strict integer parsing, exact sums and deterministic pseudo-random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, as_column

# Default seed for all random values, and the modulus that yields weights from -9 to 9.
DEFAULT_SEED = 895
WEIGHT_MODULUS = 10

_SAMPLING_RESOLUTION = 1 << 40


def parse_integer(
    text: ColumnOrName, integer_type: str = "int", *, signed: bool = False
) -> Column:
    """Parse ASCII digits as ``integer_type``, returning null for invalid input.

    Leading zeros are allowed, as is a minus sign if ``signed``. Unlike a cast, this rejects
    padding, plus signs and fractions. Values that overflow the type return null.
    """
    text = as_column(text)
    pattern = r"\A-?\d+\z" if signed else r"\A\d+\z"
    return F.when(text.rlike(pattern), text.try_cast(integer_type))


def widen_to_decimal(value: ColumnOrName) -> Column:
    """Cast a 64-bit integer to decimal so it can be summed in any order without intermediate overflow."""
    return as_column(value).cast("decimal(38, 0)")


def checked_bigint(value: ColumnOrName) -> Column:
    """Cast a widened sum back to bigint, raising on overflow regardless of ANSI mode."""
    value = as_column(value)
    overflow = F.raise_error(
        F.concat(F.lit("total beyond 64 bits: "), value.cast("string"))
    )
    return F.when(value.isNotNull(), F.coalesce(value.try_cast("bigint"), overflow))


def exact_sum(value: ColumnOrName) -> Column:
    """Aggregate 64-bit integers into an exact sum, raising only if the final total overflows."""
    return checked_bigint(F.sum(widen_to_decimal(value)))


def ranking_key(score: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that compares scores to ``decimals`` places, so floating-point noise does not break ties."""
    return F.rint(as_column(score) * 10.0**decimals)


def signed_mod(dividend: ColumnOrName, modulus: Column | int) -> Column:
    """Return the remainder with the sign of the dividend: -13 mod 10 is -3."""
    return as_column(dividend) % modulus


def seeded_hash(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a deterministic 64-bit hash of the seed and key columns.

    Unlike ``rand``, it is unaffected by partitioning, row order and task retries.
    """
    return F.xxhash64(F.lit(seed).cast("bigint"), *key_cols)


def random_weight(seed: int, *key_cols: ColumnOrName) -> Column:
    """Return a deterministic weight from -9 to 9: 0 with probability 10%, each other integer with 5%."""
    return signed_mod(seeded_hash(seed, *key_cols), WEIGHT_MODULUS)


def is_sampled(fraction: float, seed: int, *key_cols: ColumnOrName) -> Column:
    """Return true for a ``fraction`` of keys, using deterministic hash-based sampling."""
    return F.pmod(seeded_hash(seed, *key_cols), F.lit(_SAMPLING_RESOLUTION)) < int(
        fraction * _SAMPLING_RESOLUTION
    )
