"""Input table schemas, loaders and the tokenizer path for corpus preparation."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.sources.tables import load_text_table, table_path

SCHEMAS = {
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return load_text_table(spark, data_dir, "documents")


def is_held_out() -> Column:
    """Return a predicate that selects the 25% of document ids held out for classifier evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the training split, excluding held-out documents."""
    return load(spark, data_dir, "labels").filter(~is_held_out())


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the path of the byte-level BPE vocabulary. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
