import pytest

from lexitally.sources.kv_text import (
    read_kv_text,
    read_rejects,
    split_kv_lines,
    split_writable,
    write_kv_text,
)
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import (
    BOM,
    MIN_LONG,
    SCRIPT_A,
    WIDE_Z,
    make_lines_df,
    make_df,
    read_output_text,
    write_files,
)

PAIRS_SCHEMA = "word string, n bigint"


def write(spark, rows, output_dir, **options) -> None:
    write_kv_text(
        make_df(spark, PAIRS_SCHEMA, rows), str(output_dir), "word", "n", **options
    )


def test_lines_split_on_first_tab(spark):
    lines_df = make_lines_df(
        spark, "a\t2", "\t-3", "solo", "k\tx\ty", "", "é😀\t007", None
    )
    numeric_rows = [("a", "2", 2), ("", "-3", -3), ("é😀", "007", 7)]
    assert_rows_equal(
        split_kv_lines(lines_df),
        [*numeric_rows, ("solo", "", None), ("k", "x\ty", None), ("", "", None)],
    )


def test_output_is_not_quoted_or_escaped(spark, tmp_path):
    write(spark, [('"a" \\', MIN_LONG), ("", 3)], tmp_path / "out", order_by=["word"])
    assert read_output_text(tmp_path / "out") == f'\t3\n"a" \\\t{MIN_LONG}\n'


def test_key_with_leading_bom_round_trips(spark, tmp_path):
    rows = [(f"{BOM}{i}", i) for i in range(30)]
    write(spark, rows, tmp_path / "out")
    assert_rows_equal(read_kv_text(spark, f"{tmp_path}/out", PAIRS_SCHEMA), rows)


def test_text_keys_sort_by_utf8_bytes_across_files(spark, tmp_path):
    keys = ["", "10", "2", "A", "B", "a", WIDE_Z, SCRIPT_A]
    write(
        spark,
        [(key, 1) for key in reversed(keys)],
        tmp_path / "out",
        order_by=["word"],
        files=4,
    )
    assert len(list(tmp_path.glob("out/part-*"))) == 4
    assert read_output_text(tmp_path / "out") == "".join(f"{key}\t1\n" for key in keys)


def test_unwritable_rows_are_saved_as_rejects_with_reason(spark, tmp_path):
    invalid = [
        (None, 1, "null_key"),
        ("a", None, "null_value"),
        ("a\tb", 1, "tab_in_key"),
        ("a\r", 1, "line_break_in_key"),
    ]
    writable_df, rejects_df = split_writable(
        make_df(spark, PAIRS_SCHEMA, [("ok", 1), *(row[:2] for row in invalid)]),
        "word",
        "n",
    )
    write_kv_text(writable_df, f"{tmp_path}/out", "word", "n", rejects=rejects_df)
    assert read_output_text(tmp_path / "out") == "ok\t1\n"
    assert_rows_equal(read_rejects(spark, f"{tmp_path}/out"), invalid)


def test_unwritable_row_raises_without_reject_handling(spark, tmp_path):
    with pytest.raises(Exception, match="line_break_in_key"):
        write(spark, [("a\nb", 1)], tmp_path / "out")
    assert not (tmp_path / "out/_SUCCESS").exists()


def test_no_success_marker_if_writing_rejects_fails(spark, tmp_path):
    with pytest.raises(Exception, match="disk full"):
        write(
            spark,
            [("a", 1)],
            tmp_path / "out",
            rejects=spark.sql("SELECT string(raise_error('disk full'))"),
        )
    assert not (tmp_path / "out/_SUCCESS").exists()


def test_read_raises_on_value_type_mismatch(spark, tmp_path):
    with pytest.raises(Exception, match="n is not a valid bigint: 1.5"):
        read_kv_text(
            spark, write_files(tmp_path, {"part": b"a\t1.5\n"}), PAIRS_SCHEMA
        ).collect()


def test_existing_output_raises_unless_replace_is_set(spark, tmp_path):
    write(spark, [("old", 1)], tmp_path / "out")
    with pytest.raises(FileExistsError):
        write(spark, [("new", 2)], tmp_path / "out")
    assert read_output_text(tmp_path / "out") == "old\t1\n"
    write(spark, [("new", 2)], tmp_path / "out", replace=True)
    assert read_output_text(tmp_path / "out") == "new\t2\n"


@pytest.mark.parametrize(
    "output", ["my data", "my data/in", "my data/in/part", "my data/in/../in/", "link"]
)
def test_overwrite_raises_if_output_path_contains_input(spark, tmp_path, output):
    pairs_df = read_kv_text(
        spark, write_files(tmp_path / "my data/in", {"part": b"a\t1\n"}), PAIRS_SCHEMA
    )
    (tmp_path / "link").symlink_to(tmp_path / "my data")
    with pytest.raises(ValueError, match="holds the input"):
        write_kv_text(pairs_df, f"{tmp_path}/{output}", "word", "n", replace=True)
    assert_rows_equal(pairs_df, [("a", 1)])


def test_overwrite_succeeds_if_output_only_shares_name_prefix_with_input(
    spark, tmp_path
):
    write_files(tmp_path, {"data-in/part": b"a\t1\n", "data/stale": b""})
    write_kv_text(
        read_kv_text(spark, f"{tmp_path}/data-in", PAIRS_SCHEMA),
        f"{tmp_path}/data",
        "word",
        "n",
        replace=True,
    )
    assert read_output_text(tmp_path / "data") == "a\t1\n"
