"""Queries that apply the corpus operators to the tables in a dataset directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.llm.decontamination import find_benchmark_passages
from lexitally.llm.embedding_dedup import group_similar_vectors
from lexitally.llm.licenses import scan_licenses
from lexitally.llm.line_dedup import drop_template_lines
from lexitally.llm.packing import pack_documents
from lexitally.llm.pii import replace_personal_data
from lexitally.llm.quality import (
    MIN_SCORE,
    compute_document_statistics,
    fit_quality_model,
)
from lexitally.llm.simhash import group_near_duplicates
from lexitally.llm.substring_dedup import remove_repeated_passages
from lexitally.llm.tables import (
    is_held_out,
    load,
    load_documents,
    load_training_labels,
    tokenizer_file,
)
from lexitally.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.lexitally.surrogates.secret"
_PUBLIC_DEMO_KEY = "for trials only"


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template occurs in five or more documents, keeping them only in the first document."""
    cleaned = drop_template_lines(load_documents(spark, data_dir))
    count_columns = "n_lines", F.size("dropped").alias("n_dropped")
    return cleaned.select(
        "doc_id", F.col("clean_text").alias("text"), *count_columns, "dropped"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 2,048 tokens, with a checksum of each piece's token ids."""
    pieces = pack_documents(load_documents(spark, data_dir), tokenizer_file())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams in each document, and hash the matching item ids."""
    return find_benchmark_passages(
        load_documents(spark, data_dir), load(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's vectors linked by a cosine similarity of at least 0.93, and keep one per group."""
    return group_similar_vectors(load(spark, data_dir, "embeddings"))


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by SimHash fingerprints within a Hamming distance of three."""
    groups = group_near_duplicates(load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document declares and their most restrictive category."""
    scanned = scan_licenses(load_documents(spark, data_dir))
    return scanned.select("doc_id", "licenses", "license_category", "sentence_ids")


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest match in ``URL_RULES``, falling back to a model learned from them."""
    classified = classify_urls(load(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_chance"
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labels of 75% of the documents, then score every document."""
    features = compute_document_statistics(load_documents(spark, data_dir))
    scored = fit_quality_model(
        features, load_training_labels(spark, data_dir)
    ).with_score(features, "statistics")
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and credentials with surrogates.

    Set the secret key through ``SURROGATE_KEY_SETTING``. Otherwise a public demo key is used,
    which lets anyone verify a guess of the original value.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, _PUBLIC_DEMO_KEY).encode()
    replaced = replace_personal_data(load_documents(spark, data_dir), key)
    n_replaced = F.size("replacements").alias("n_replaced")
    return replaced.select(
        "doc_id", F.col("clean_text").alias("text"), n_replaced, "replacements"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every repeated 35-word passage, and report a hash of each document's remaining words."""
    normalized_text = F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    cleaned = remove_repeated_passages(load_documents(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )
