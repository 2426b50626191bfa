"""Test reading, word counting and auditing for folders of raw files."""

from collections import Counter
from io import BytesIO
from itertools import accumulate

import pytest
from pyspark.errors import AnalysisException

from lexitally.jobs import audits, counting
from lexitally.jobs import queries as job_queries
from lexitally.sources import file_content
from lexitally.sources.file_tables import unpack_files
from lexitally.sources.queries import text_scan
from lexitally.sources.text_files import read_text
from lexitally.streaming.queries import stream_folder_word_count
from tests.support import plain
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import (
    CORRUPT_FILES,
    HIDDEN_FILES,
    READABLE_FILES,
    make_lines_df,
    read_rows,
    make_df,
    write_files,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dataset) -> str:
    return (
        str(request.getfixturevalue("sample_data") / "sf0.001")
        if request.param == "sample"
        else awkward_dataset
    )


@pytest.fixture
def lines_by_file(data_dir) -> dict[str, list[str]]:
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_rows(data_dir, "input_files")
    }
    visible_paths = [
        path for path in files if not path.rpartition("/")[2].startswith(("_", "."))
    ]
    return {path: plain.file_lines(path, files[path]) for path in visible_paths}


def test_scan_returns_all_lines_of_visible_files(spark, data_dir, lines_by_file):
    assert_rows_equal(
        text_scan(spark, data_dir),
        [(path, line) for path, lines in lines_by_file.items() for line in lines],
    )


def test_folder_word_count(spark, data_dir, lines_by_file):
    tokens = [
        token.lower()
        for lines in lines_by_file.values()
        for line in lines
        for token in plain.tokens(line)
    ]
    assert_rows_equal(
        job_queries.folder_word_count(spark, data_dir), Counter(tokens).items()
    )


def test_running_totals_reset_per_file(spark, data_dir, lines_by_file):
    expected = []
    for path, lines in lines_by_file.items():
        counts = Counter(
            sorted(token.upper() for line in lines for token in plain.tokens(line))
        )
        expected += [
            (path, word, total)
            for word, total in zip(counts, accumulate(counts.values()))
        ]
    assert_rows_equal(job_queries.folder_cumulative_counts(spark, data_dir), expected)


def test_streaming_word_count_per_folder(spark, data_dir, lines_by_file):
    counts = Counter(
        (path.rpartition("/")[0], word)
        for path, lines in lines_by_file.items()
        for word in plain.words(" ".join(lines))
    )
    assert_rows_equal(
        stream_folder_word_count(spark, data_dir),
        [(*key, cnt) for key, cnt in counts.items()],
    )


@pytest.mark.parametrize(
    ("source", "expected"),
    [("a/1.txt", "1"), ("a", "12"), ("*/*.txt", "13"), ("", "1234")],
)
def test_read_text_accepts_file_folder_or_glob(spark, tmp_path, source, expected):
    write_files(
        tmp_path,
        {
            "a/1.txt": b"1",
            "a/2.log": b"2",
            "b/3.txt": b"3",
            "b/_c/4.txt": b"4",
            "b/_c/_5": b"5",
        },
    )
    assert_rows_equal(read_text(spark, f"{tmp_path}/{source}").select("line"), expected)


def test_missing_source_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_text(spark, f"{tmp_path}/absent")


@pytest.mark.parametrize("name", CORRUPT_FILES)
def test_corrupt_archive_fails_the_job(spark, configure, tmp_path, name):
    configure("spark.sql.files.ignoreCorruptFiles", "true")
    source = write_files(
        tmp_path / "in", {name: CORRUPT_FILES[name], "fine.txt": b"fine"}
    )
    with pytest.raises(Exception, match=name):
        counting.word_count(spark, source, f"{tmp_path}/out")
    assert not (tmp_path / "out/_SUCCESS").exists()


def test_parquet_input_requires_parquet_source_format(spark, tmp_path):
    make_lines_df(spark, "two words").write.parquet(f"{tmp_path}/table")
    with pytest.raises(Exception, match="holds Parquet files"):
        counting.word_count(spark, f"{tmp_path}/table", f"{tmp_path}/junk")
    counts = counting.word_count(
        spark, f"{tmp_path}/table", f"{tmp_path}/out", source_format="parquet"
    )
    assert_rows_equal(counts, [("two", 1), ("words", 1)])


@pytest.mark.parametrize("path", ["../outside", "a/../../outside"])
def test_unpack_files_rejects_path_traversal(spark, tmp_path, path):
    with pytest.raises(Exception, match="not a path inside"):
        unpack_files(
            make_df(spark, "file_path string, file_bytes binary", [(path, b"x")]),
            f"{tmp_path}/in",
        )
    assert not (tmp_path / "outside").exists()


def test_audit_reports_on_every_file(spark, tmp_path):
    files = READABLE_FILES | HIDDEN_FILES | CORRUPT_FILES
    statuses = {
        **dict.fromkeys(
            [*CORRUPT_FILES, "drop/.cut.gz", "drop/_cut.bz2", "inbox/_part=1.gz"],
            "damaged",
        ),
        **dict.fromkeys(
            ["inbox/empty.txt", "inbox/empty.gz", "inbox/only-mark", "inbox/_SUCCESS"],
            "empty",
        ),
        "inbox/latin.txt": "bad_encoding",
    }
    expected = []
    for path, file_bytes in files.items():
        status = statuses.get(path, "ok")
        n_lines = (
            None if status == "damaged" else len(plain.file_lines(path, file_bytes))
        )
        expected.append((path, path in HIDDEN_FILES, len(file_bytes), status, n_lines))
    files_df = make_df(
        spark, "file_path string, file_bytes binary", list(files.items())
    )
    assert_rows_equal(audits.audit_file_table(files_df), expected)
    assert_rows_equal(
        audits.audit_folder(spark, write_files(tmp_path, files)), expected
    )


def test_table_and_folder_audits_match_reference_line_counts(
    spark, data_dir, lines_by_file
):
    report = job_queries.audit_input_files(spark, data_dir).collect()
    visible_line_counts = [
        (row.file_path, row.n_lines) for row in report if not row.hidden
    ]
    assert_rows_equal(
        visible_line_counts,
        [(path, len(lines)) for path, lines in lines_by_file.items()],
    )
    assert_rows_equal(job_queries.audit_input_folder(spark, data_dir), report)


@pytest.mark.parametrize("chunk_bytes", [3, 4, 5, 7])
def test_inspect_content_is_independent_of_chunk_boundaries(monkeypatch, chunk_bytes):
    monkeypatch.setattr(file_content, "_CHUNK_BYTES", chunk_bytes)
    content = "\N{BYTE ORDER MARK}ab\r\n\r\né😀\r\r\nx".encode()
    assert file_content.inspect_content("a", len(content), BytesIO(content)) == (
        "ok",
        5,
    )
    assert file_content.inspect_content(
        "a", len(content), BytesIO(content + b"\xc3")
    ) == ("bad_encoding", 5)
