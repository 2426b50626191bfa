"""Small test datasets. All data is synthetic, including the corrupt files."""

import bz2
import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession

from lexitally.sources.tables import SCHEMAS

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
MAX_LONG = 2**63 - 1
MIN_LONG = -(2**63)
BOM = "\N{BYTE ORDER MARK}"
# WIDE_Z sorts before SCRIPT_A in UTF-8, but after it in UTF-16.
WIDE_Z = "\N{FULLWIDTH LATIN SMALL LETTER Z}"
SCRIPT_A = "\N{MATHEMATICAL SCRIPT SMALL A}"

EDGE_CASE_LINES = [
    None,
    "",
    " ",
    "...",
    " a, B!!",
    "Straße café İstanbul \N{KELVIN SIGN}elvin ſharp",
    "a😀b\tc\N{LINE SEPARATOR}d\N{NO-BREAK SPACE}E\n",
    "-3.14 007 1E3 0X1F 8d 2147483647 2147483648 00000000000000000012 ４２",
    "ab12 a345 Abc xY, Ab-C",
    "ha ha ha ha ha ha ha ha ha ha ha ha ha ha",
    "x" * 3000,
]
EDGE_CASE_KEYS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "10",
    "2",
    '"q"',
    "b\\s",
    "t\tab",
    "l\nf",
    "c\rr",
    "é",
    WIDE_Z,
    SCRIPT_A,
]

READABLE_FILES = {
    "inbox/ends.txt": f"{BOM}One\r\ntwo\rThree\n\nfour".encode(),
    "inbox/a b+c%20[d].txt": b"one, two\n",
    "inbox/empty.txt": b"",
    "inbox/empty.gz": b"",
    "inbox/only-mark": BOM.encode(),
    "inbox/latin.txt": b"caf\xe9 one \xe2\x82 \xed\xa0\x80x\n",
    "inbox/separators": "a\N{LINE SEPARATOR}b\x0bc\x0cd\x85e\n".encode(),
    "drop/two-members.txt.gz": gzip.compress(f"{BOM}one tw".encode())
    + gzip.compress(b"o\n7\n"),
    "drop/two members%41.bz2": bz2.compress(b"Three\r") + bz2.compress(b"\n...\n"),
    "drop/k=v/nested": b"one, two\n",
    "_underscored/visible.txt": b"five\n",
    "top.txt": b"\n",
    # Paths that Spark's built-in reader skips, treats as compressed or cannot open.
    "drop/_inner/deep.txt": b"six key\n",
    "drop/.inner/more/deeper.gz": gzip.compress(b"ha, seven\n"),
    "drop/_k=v/entered": b"eight\n",
    "drop/_metadata/entered": b"nine\n",
    "drop/upload._COPYING_": b"ten\n",
    "drop/part._COPYING_/inside": b"w4\nw5 key\n",
    "drop/plain.deflate": b"eleven\n",
    "drop/plain.zst": b"twelve\n",
    "drop/PLAIN.GZ": b"thirteen\n",
    "drop/log 10:30.txt": b"fourteen\n",
    "10:30/in?a#folder": b"fifteen\n",
}
HIDDEN_FILES = {
    "inbox/_SUCCESS": b"",
    "inbox/_draft=1": b"hidden\n",
    "inbox/_part=1.gz": b"not compressed",
    "inbox/.notes": b"hidden\n",
    "drop/.cut.gz": gzip.compress(b"hidden\n" * 50)[:20],
    "drop/_cut.bz2": bz2.compress(b"hidden\n" * 50)[:20],
}
_SAMPLE_TEXT = " ".join(f"w{i * 7919 % 10007}" for i in range(3000)).encode()


def _make_bz2_with_corrupt_second_member(byte_offset: int) -> bytes:
    member = bytearray(bz2.compress(b"two\nthree\n"))
    member[byte_offset] ^= 0xFF
    return bz2.compress(b"one\n") + member


CORRUPT_FILES = {
    "second-header.bz2": _make_bz2_with_corrupt_second_member(0),
    "second-block-marker.bz2": _make_bz2_with_corrupt_second_member(5),
    "second-body.bz2": _make_bz2_with_corrupt_second_member(30),
    "cut.gz": gzip.compress(_SAMPLE_TEXT)[:500],
    "no-trailer.gz": gzip.compress(_SAMPLE_TEXT)[:-3],
    "plain.gz": b"not compressed\n",
    "cut.bz2": bz2.compress(_SAMPLE_TEXT)[:500],
    "no-trailer.bz2": bz2.compress(_SAMPLE_TEXT)[:-3],
    "second-member-cut.bz2": bz2.compress(_SAMPLE_TEXT)
    + bz2.compress(_SAMPLE_TEXT)[:8],
    "plain.bz2": b"not compressed\n",
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(**offset: float) -> datetime:
    """Return ``START`` plus an offset given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def make_lines_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a DataFrame with a single ``line`` column."""
    return make_df(spark, "line string", [(text,) for text in texts])


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it needs no Python worker."""
    return spark.createDataFrame(_make_arrow_table(schema, rows))


def write_parquet(path: Path, table_name: str, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the named table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(_make_arrow_table(SCHEMAS[table_name], rows), path)
    return str(path)


def write_dataset(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a dataset directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_parquet(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_rows(data_dir: str | Path, table_name: str) -> list[dict]:
    """Read the rows of a dataset table without Spark."""
    return pyarrow.parquet.read_table(
        Path(data_dir, f"{table_name}.parquet")
    ).to_pylist()


def write_files(base_dir: Path, files: dict[str, bytes]) -> str:
    """Write files at the given paths relative to ``base_dir``."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


def read_output_text(output_dir: Path) -> str:
    """Assert that ``_SUCCESS`` exists and return the part files concatenated in name order."""
    assert (output_dir / "_SUCCESS").exists()
    return b"".join(
        part.read_bytes() for part in sorted(output_dir.glob("part-*"))
    ).decode()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a full dataset with nulls, duplicates, ties, boundary values and a hot key on a third of the rows."""
    rng = random.Random(7)
    keys = EDGE_CASE_KEYS + [""] * 7 + [None, f"{BOM}mark"]
    files = READABLE_FILES | HIDDEN_FILES
    texts = [
        None,
        "",
        "\n",
        "a\n\n",
        "a\r\nB\rc\n...\n a",
        "a\r\n",
        "\r\r",
        "a a\N{LINE SEPARATOR}a",
        "a\n\n",
    ]
    return {
        "text_lines": _generate_text_lines(rng),
        "input_files": [
            (path, content, at(days=9 * i))
            for i, (path, content) in enumerate(files.items())
        ],
        "file_changes": _generate_file_changes(rng),
        "documents": [
            (i, text, rng.choice(["en", None]), "made-up", None)
            for i, text in enumerate(texts)
        ],
        "count_lines": _generate_count_lines(rng),
        "weighted_tokens": [
            (f"{BOM}mark", 1),
            # Both totals fit in 64 bits, but partial sums can overflow depending on summation order.
            *(
                ("extreme", weight)
                for weight in (MAX_LONG, MAX_LONG, MIN_LONG, MIN_LONG, 5)
            ),
            *(("tie", weight) for weight in (-(2**53) - 1, 2**53 + 1)),
            *(
                (rng.choice(keys), rng.choice([None, *range(-9, 10)]))
                for _ in range(300)
            ),
        ],
        "shard_counts": [
            (
                rng.choice(["s", "s", "S", "", "t u"]),
                rng.choice(keys),
                rng.choice([None, 0, 1, 1, -5, 2**31 - 1]),
            )
            for _ in range(300)
        ],
        "number_tokens": [
            (
                rng.choice([None, 1, 1, 1, 0, -7, 2, 10, 2**31 - 1, -(2**31)]),
                rng.choice([None, 1, 9]),
            )
            for _ in range(200)
        ],
        "file_genres": [
            (file_id, rng.choice([None, "verse", "news", "News"]))
            for file_id in range(-2, 20)
        ],
        "listed_words": [
            *(
                (word, "stop")
                for word in ("w0", "W0", "w1 ", None, "", "\N{KELVIN SIGN}ey")
            ),
            *(
                (word, "watch")
                for word in ("W3", "w3", "ha", "key", "w4 w5", None, "never")
            ),
            ("w2", "other"),
        ],
    }


def _make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def _generate_sentence(rng: random.Random) -> str:
    words = (f"w{int(rng.paretovariate(0.6)) - 1}" for _ in range(rng.randint(1, 12)))
    return "".join(
        rng.choice([word, word, word.upper()]) + rng.choice([" ", " ", ", "])
        for word in words
    )


def _generate_text_lines(rng: random.Random) -> list[tuple]:
    boilerplate = [
        " ".join(f"s{i}" for i in range(15)),
        "w0 key of the s3 s4 s5 w1",
        "red fox",
        "fox den",
    ]
    delays = [timedelta(minutes=minutes) for minutes in (1, 1, 1, -30, 60, 4000)] + [
        timedelta(hours=1, microseconds=1)
    ]
    rows = []
    for offset, line in enumerate(
        EDGE_CASE_LINES * 5
        + boilerplate * 6
        + [_generate_sentence(rng) for _ in range(300)]
    ):
        written_at = rng.choice(
            [at(hours=rng.randrange(240)), at(days=rng.randrange(10), microseconds=-1)]
        )
        feed = rng.choice(["hot", "hot", "hot", "Hot", None, "", WIDE_Z, SCRIPT_A])
        file_id = rng.choice([1, rng.randrange(-2, 16), rng.randrange(-2, 16)])
        received_at = written_at + rng.choice(delays)
        rows.append(
            (
                file_id,
                offset << 30,
                feed,
                line,
                written_at if offset % 19 else None,
                received_at,
            )
        )
    pre_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=timezone.utc)
    rows += [
        (90, 0, "silent", None, START, START),
        (91, 0, "one word", "key key key", pre_epoch, pre_epoch),
    ]
    return rows + rng.choices(rows, k=40)


def _generate_file_changes(rng: random.Random) -> list[tuple]:
    rows = [
        (
            change_id,
            rng.choice(["hot", "hot", "Hot", *"abcdefg"]),
            at(hours=rng.randrange(5)),
            rng.choice([1, 2, 5]),
            rng.random() < 0.3,
            rng.choice(
                [
                    None,
                    "",
                    _generate_sentence(rng),
                    f"{_generate_sentence(rng)}\nonly{change_id}",
                ]
            ),
        )
        for change_id in rng.sample(range(1000), 60)
    ]
    return rows + rng.choices(rows, k=10)


def _generate_count_lines(rng: random.Random) -> list[tuple]:
    malformed = [
        None,
        "",
        "solo",
        "a\t",
        "a\t 1",
        "a\t1 ",
        "a\t+1",
        "a\t-1",
        "a\t1.0",
        "a\t1\t2",
        "a\t1\n",
        f"a\t{2**63}",
    ]
    runs = {
        -4: ["\t3", "10\t2", "2\t007", "a\t0"],
        5: malformed + ["a\t４", f"a\t{MIN_LONG}"],
        2**40: [f"big\t{2**62}", f"{BOM}mark\t1"],
    }
    for run_id in (1, 2, 9):
        lines = [
            f"{rng.choice(EDGE_CASE_KEYS)}\t{rng.choice([1, 1, 0, 2, 10, 2**40])}"
            for _ in range(60)
        ] + malformed
        runs[run_id] = rng.sample(lines, len(lines))
    # Wide gaps in the line numbers make even short runs span several blocks of lines.
    return [
        (run_id, i * 20_000, line)
        for run_id, lines in runs.items()
        for i, line in enumerate(lines)
    ]
