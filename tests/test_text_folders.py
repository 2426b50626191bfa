"""Tests for ingesting raw files as lines with byte offsets, and for the downstream indexing and search jobs."""

import bz2
import codecs
import gzip
import math
import re
from collections import Counter

import pytest

from lexitally.analytics.search import read_postings
from lexitally.cli import main
from lexitally.jobs import queries
from lexitally.sources import file_content, listing
from lexitally.sources.file_lines import read_listed_files
from lexitally.sources.text_files import read_text_with_offsets
from tests.support import plain
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import BOM, read_rows, write_files


def lines_with_offsets(path: str, content: bytes) -> list[tuple[str, int, str]]:
    if content and path.endswith((".gz", ".bz2")):
        content = (
            gzip.decompress(content)
            if path.endswith(".gz")
            else bz2.decompress(content)
        )
    offsets = [0, *(line_end.end() for line_end in re.finditer(b"\r\n|\r|\n", content))]
    lines = plain.lines(
        content.removeprefix(codecs.BOM_UTF8).decode("utf-8", "replace")
    )
    return [(path, offset, line) for offset, line in zip(offsets, lines)]


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dataset) -> str:
    return (
        str(request.getfixturevalue("sample_data") / "sf0.01")
        if request.param == "sample"
        else awkward_dataset
    )


@pytest.fixture
def all_lines(data_dir) -> list[tuple[str, int, str]]:
    files = [
        row
        for row in read_rows(data_dir, "input_files")
        if row["file_path"].rpartition("/")[2][0] not in "_."
    ]
    return [
        line
        for row in files
        for line in lines_with_offsets(row["file_path"], row["file_bytes"])
    ]


def test_ingested_lines_are_keyed_by_file_and_offset(spark, data_dir, all_lines):
    lines_df = queries.ingest_text_folder(spark, data_dir)
    assert (
        lines_df.schema.simpleString()
        == "struct<file_path:string,file_id:bigint,byte_offset:bigint,line:string>"
    )
    assert_rows_equal(lines_df.drop("file_id"), all_lines)
    paths, ids = zip(*lines_df.select("file_path", "file_id").distinct().collect())
    assert len(set(paths)) == len(set(ids)) == len(ids)


@pytest.mark.parametrize("split_bytes", [1, 2, 5])
def test_lines_are_independent_of_split_boundaries(
    spark, tmp_path, monkeypatch, split_bytes
):
    monkeypatch.setattr(file_content, "_CHUNK_BYTES", 3)
    content = f"{BOM}a\r\nb\r\r\n\n{BOM}é😀 a long line\n\rlast".encode()
    files = {
        "plain": content,
        "packed.bz2": bz2.compress(content[:5]) + bz2.compress(content[5:]),
    }
    lines_df = read_listed_files(
        listing.list_files(spark, write_files(tmp_path, files)), split_bytes
    )
    expected = [line for file in files.items() for line in lines_with_offsets(*file)]
    assert_rows_equal(lines_df.select("file_path", "byte_offset", "line"), expected)


def test_large_directory_tree_is_listed_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "_ENTRIES_PER_PASS", 3)
    monkeypatch.setattr(listing, "_ENTRIES_PER_PAGE", 2)
    files = {f"{i % 2}/{i % 3}/{i % 5}/{i}": b"x" * i for i in range(40)}
    files_df = listing.list_files(spark, write_files(tmp_path, files))
    assert_rows_equal(
        files_df.select("file_path", "n_bytes"),
        [(path, len(content)) for path, content in files.items()],
    )


def test_file_id_is_stable_when_files_are_added(spark, tmp_path):
    rows = read_text_with_offsets(
        spark, write_files(tmp_path / "one", {"x/b": b"b"})
    ).collect()
    assert (
        rows[0]
        in read_text_with_offsets(
            spark, write_files(tmp_path / "two", {"x/a": b"a", "x/b": b"b"})
        ).collect()
    )


def test_search_results_match_reference_bm25(spark, data_dir, all_lines):
    term_freqs = plain.word_counts_by(
        [{"path": path, "line": line} for path, _, line in all_lines], "path"
    )
    doc_freqs = Counter(term for counts in term_freqs.values() for term in counts)
    avg_doc_length = sum(counts.total() for counts in term_freqs.values()) / len(
        term_freqs
    )

    def bm25_score(counts: Counter, term: str) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * 2.2
            * counts[term]
            / (counts[term] + 0.3 + 0.9 * counts.total() / avg_doc_length)
        )

    watchlist = [
        row["word"]
        for row in read_rows(data_dir, "listed_words")
        if row["list_name"] == "watch"
    ]
    expected = []
    for terms in {frozenset(plain.words(entry)) for entry in watchlist}:
        matching_paths = [
            path for path in term_freqs if terms & term_freqs[path].keys()
        ]
        scores = {
            path: sum(bm25_score(term_freqs[path], term) for term in terms)
            for path in matching_paths
        }
        for rank, path in enumerate(
            sorted(scores, key=lambda path: (-round(scores[path], 8), path))[:10], 1
        ):
            first_match = next(
                line
                for line in all_lines
                if line[0] == path and terms & set(plain.words(line[2]))
            )
            expected.append(
                (" ".join(sorted(terms)), rank, path, scores[path], *first_match[1:])
            )
    assert expected
    assert_rows_equal(queries.search_text_folder(spark, data_dir), expected)


def test_search_uses_index_without_reading_source_files(spark, tmp_path, capsys):
    input_dir = write_files(
        tmp_path / "in", {"a": b"nothing\nthe red fox", "b": b"red\n"}
    )
    main(["index-text-folder", input_dir, f"{tmp_path}/index"])
    write_files(tmp_path / "in", {"a": b"changed"})
    main(["search-index", f"{tmp_path}/index", "Red fox, red", "--k=1"])
    query, rank, path, _, offset, line = capsys.readouterr().out.split("\t")
    assert (query, rank, path, offset, line) == (
        "fox red",
        "1",
        "a",
        "8",
        "the red fox\n",
    )


def test_inverted_index_builds_directly_from_text_folder(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a": b"x\nfox\nfox", "b": b"fox"})
    main(["build-inverted-index", input_dir, f"{tmp_path}/index"])
    assert_rows_equal(
        read_postings(spark, f"{tmp_path}/index", "fox").select("cnt", "first_offset"),
        [(2, 2), (1, 0)],
    )
