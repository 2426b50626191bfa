"""Row-level transformations of key/value pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.functions.numbers import DEFAULT_SEED, random_weight
from lexitally.functions.text import ascii_lower, ascii_upper


def drop_null_pairs(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """Drop rows with a null key or value."""
    return pairs.filter(F.col(key).isNotNull() & F.col(value).isNotNull())


def lower_key(pairs: DataFrame, key: str = "word") -> DataFrame:
    """Lower-case the ASCII letters of the key and pass everything else through."""
    return pairs.withColumn(key, ascii_lower(key))


def upper_key(pairs: DataFrame, key: str = "word") -> DataFrame:
    """Upper-case the ASCII letters of the key and pass everything else through."""
    return pairs.withColumn(key, ascii_upper(key))


def swap_key_value(
    pairs: DataFrame, key: str = "word", value: str = "cnt", new_key: str = "freq"
) -> DataFrame:
    """Swap the key and value columns, renaming the value to ``new_key``. Duplicates are preserved."""
    return pairs.select(F.col(value).alias(new_key), key)


def with_unit_weight(df: DataFrame) -> DataFrame:
    """Add a constant ``weight`` of 1 so the rows can be summed with weighted rows."""
    return df.withColumn("weight", F.lit(1).cast("bigint"))


def with_random_weight(
    df: DataFrame, *id_cols: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add a pseudorandom ``weight`` from -9 to 9, determined only by the seed and ``id_cols``."""
    return df.withColumn("weight", random_weight(seed, *id_cols))
