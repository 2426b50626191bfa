"""Validate the dataset queries on sample data against SQL, brute-force results or held-out labels."""

import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexitally.catalog import equivalent_sql
from lexitally.llm import queries
from lexitally.llm.__main__ import main
from tests.llm.test_simhash import brute_force_simhash_clusters as simhash_groups
from tests.support.comparison import assert_matches_sql, assert_rows_equal
from tests.support.datasets import read_rows


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_decontamination,
        queries.embedding_near_dedup,
        queries.substring_dedup,
    ],
)
def test_query_matches_equivalent_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)


def test_results_are_correct_after_stage_retries(
    spark, data_dir, vocabulary, as_if_large, losing_shuffle_output
):
    assert_matches_sql(
        queries.substring_dedup(spark, data_dir),
        equivalent_sql(queries.substring_dedup),
        data_dir,
    )
    assert_rows_equal(
        queries.best_fit_packing(spark, data_dir),
        queries.best_fit_packing(spark, data_dir).collect(),
    )


def test_fingerprints_are_sixteen_hex_digits(spark, data_dir, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in simhash_groups(texts, radius=3)
    ]
    assert_rows_equal(queries.simhash_near_dedup(spark, data_dir), expected)


def test_checksums_match_reference_tokenizer(spark, data_dir, texts, vocabulary):
    encodings = Tokenizer.from_file(vocabulary).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    chunks = queries.best_fit_packing(spark, data_dir).collect()
    assert all(
        row.ids_crc32 == zlib.crc32(token_ids[row.doc_id][row.start :][: row.length])
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))
    assert (
        len({row.sequence_id for row in chunks})
        <= 1.03 * sum(row.length for row in chunks) / 2048
    )


def test_quality_is_predicted_for_held_out_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    scored = queries.quality_classifier(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    held_out_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_replaces_all_email_addresses_and_preserves_plain_prose(spark, data_dir, texts):
    anonymised = {
        row.doc_id: row.text
        for row in queries.pii_surrogates(spark, data_dir).collect()
    }
    emails = [
        (doc_id, email)
        for doc_id, text in texts.items()
        for email in re.findall(r"\S+@\S+", text)
    ]
    assert emails and not any(email in anonymised[doc_id] for doc_id, email in emails)
    assert all(
        anonymised[doc_id] == text
        for doc_id, text in texts.items()
        if not re.search("[0-9]", text)
    )


def test_license_scan_cli_detects_all_notices(spark, data_dir, texts, tmp_path):
    main(["license_scan", data_dir, f"{tmp_path}/out"])
    detected = {
        row.doc_id: row.licenses
        for row in spark.read.parquet(f"{tmp_path}/out").collect()
        if row.licenses
    }
    assert detected.keys() == {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)license|rights res", text)
    }
    assert detected and not any("Unknown" in licenses for licenses in detected.values())
