"""Dataset queries that apply the column functions to the tables in a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.functions import numbers, text
from lexitally.sources.tables import load_table, load_text_table


def split_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's token count and its tokens as a pipe-delimited string."""
    lines = load_text_table(spark, data_dir).withColumn(
        "tokens", text.split_tokens("line")
    )
    return lines.select(
        "file_id",
        "byte_offset",
        F.size("tokens").alias("n_tokens"),
        F.array_join("tokens", "|").alias("tokens"),
    )


def parse_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each tab-separated field of the stored runs as a 32-bit integer, or null if invalid."""
    fields = F.posexplode(F.split("line", "\t")).alias("field_no", "field")
    run_fields = load_table(spark, data_dir, "count_lines").select(
        "run_id", "line_no", fields
    )
    return run_fields.withColumn("num", numbers.parse_integer("field"))


def signed_mod(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weight's signed remainder, in the range -9 to 9."""
    tokens = load_table(spark, data_dir, "weighted_tokens")
    return tokens.withColumn(
        "remainder", numbers.signed_mod("weight", numbers.WEIGHT_MODULUS)
    )
