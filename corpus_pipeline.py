"""Five-stage pipeline that turns raw documents into packed training sequences, materializing each stage.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the dataset directory containing the auxiliary tables. All stages except the last preserve
the columns of ``docs``, including any extra ones. Empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.decontamination import drop_contaminated
from lexitally.llm.line_dedup import without_template_lines
from lexitally.llm.packing import pack_documents
from lexitally.llm.quality import compute_document_statistics, fit_quality_model
from lexitally.llm.simhash import drop_near_duplicates
from lexitally.llm.tables import (
    load,
    load_documents,
    load_training_labels,
    tokenizer_file,
)
from lexitally.sources.scratch import IterationState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier fitted on the training labels. Null text is treated as empty."""
    return fit_quality_model(
        compute_document_statistics(docs), load_training_labels(spark, sf_dir)
    ).accepted(docs)


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring template lines, drop documents with no other lines, and recompute ``n_chars``."""
    return without_template_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the lowest id. Null ids sort last."""
    return drop_near_duplicates(docs, radius=3, shingle_words=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that contain a benchmark passage, since the answer often appears nearby."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to a dataset's documents, writing each result to shared scratch space as Parquet."""
    docs = load_documents(spark, sf_dir)
    state = IterationState()
    for _, stage in STAGES:
        docs = state.keep(stage(spark, docs, sf_dir))
    return docs
