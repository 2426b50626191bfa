import struct
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexitally.functions import instants, numbers, text
from tests.support import plain
from tests.support.datasets import MAX_LONG, MIN_LONG, START, at, make_df

TOKEN_CASES = {
    "a b": ["a", "b"],
    "a, b": ["a", "", "b"],
    " a": ["", "a"],
    "a b!!": ["a", "b"],
    "": [""],
    None: [],
    "...": [],
    " ": [],
    "don't": ["don", "t"],
    "x_y-z": ["x", "y", "z"],
    "-3.14": ["", "3", "14"],
    "a\tb\n": ["a", "b"],
    "café au": ["caf", "", "au"],
    "Straße": ["Stra", "e"],
    "a😀b": ["a", "b"],
    "日本語": [],
}


def evaluate(spark, expression, values, dtype="string") -> list:
    df = make_df(spark, f"value {dtype}", [(value,) for value in values]).select(
        expression
    )
    return df.toArrow().column(0).to_pylist()


def test_split_tokens_drops_only_trailing_empty_strings(spark):
    assert evaluate(spark, text.split_tokens("value"), TOKEN_CASES) == list(
        TOKEN_CASES.values()
    )


def test_case_is_folded_only_after_splitting(spark):
    lines = ["Straße \N{KELVIN SIGN}m İx"]
    assert evaluate(spark, text.split_words("value", F.upper), lines) == [
        ["STRA", "E", "M", "X"]
    ]
    assert evaluate(spark, text.split_words("value", F.lower), lines) == [
        ["stra", "e", "m", "x"]
    ]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("aZ09 ,\r\n") | st.characters(codec="utf-8"), max_size=20
        ),
        min_size=30,
    )
)
def test_splitting_matches_python_reference(spark, texts):
    splits = [
        split("value")
        for split in (
            text.split_tokens,
            text.split_words,
            text.split_lines,
            text.split_numbers,
        )
    ]
    expected = [
        [
            plain.tokens(value),
            plain.words(value),
            plain.lines(value),
            list(filter(str.isdigit, plain.words(value))),
        ]
        for value in texts
    ]
    assert evaluate(spark, F.array(*splits), texts) == expected


def test_ascii_case_folding_preserves_non_ascii_letters(spark):
    values = ["aB", "Éßİ\N{KELVIN SIGN}é aB", None]
    assert evaluate(spark, text.ascii_lower("value"), values) == [
        "ab",
        "Éßİ\N{KELVIN SIGN}é ab",
        None,
    ]
    assert evaluate(spark, text.ascii_upper("value"), values) == [
        "AB",
        "Éßİ\N{KELVIN SIGN}é AB",
        None,
    ]


def test_case_folding_ignores_the_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert evaluate(spark, text.unicode_lower("value"), ["IŞIK", "İ"]) == [
            "işik",
            "İ".lower(),
        ]
        assert evaluate(spark, text.split_tokens("value", F.upper), ["ié i"]) == [
            ["I", "", "I"]
        ]
    finally:
        locale.setDefault(original_locale)


def test_parse_integer_accepts_only_ascii_digits_in_range(spark):
    valid = {"007": 7, "2147483647": 2147483647, "00000000000000000012": 12}
    invalid = [
        "",
        "2147483648",
        "12AB",
        "1E3",
        "0X1F",
        "0B11",
        " 1",
        "1\n",
        "+1",
        "-1",
        "1.0",
        "４",
        None,
    ]
    assert evaluate(spark, numbers.parse_integer("value"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_signed_integer_handles_bigint_bounds(spark):
    parsed = numbers.parse_integer("value", "bigint", signed=True)
    values = [str(MIN_LONG), str(MAX_LONG), "-0", str(MIN_LONG - 1), "-", "--1"]
    assert evaluate(spark, parsed, values) == [MIN_LONG, MAX_LONG, 0, None, None, None]


def test_signed_mod_preserves_sign(spark):
    assert evaluate(
        spark, numbers.signed_mod("value", 10), [-13, 13, MIN_LONG], "bigint"
    ) == [-3, 3, -8]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_sum_raises_only_if_total_overflows(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert evaluate(
        spark, numbers.exact_sum("value"), [MAX_LONG, MAX_LONG, -MAX_LONG], "bigint"
    ) == [MAX_LONG]
    with pytest.raises(Exception, match="beyond 64 bits"):
        evaluate(spark, numbers.exact_sum("value"), [MAX_LONG, 1], "bigint")


def test_random_weights_are_deterministic_and_biased_toward_zero(spark):
    row_ids = range(20_000)
    weights = evaluate(spark, numbers.random_weight(895, "value"), row_ids, "bigint")
    assert weights == [
        plain.random_weight(895, struct.pack("<q", row_id)) for row_id in row_ids
    ]
    frequencies = {
        weight: count / len(weights) for weight, count in Counter(weights).items()
    }
    assert frequencies == pytest.approx(
        {weight: 0.05 if weight else 0.1 for weight in range(-9, 10)}, abs=0.007
    )


def test_day_and_hour_truncation_uses_utc(spark):
    timestamps = [at(microseconds=-1), START, at(hours=23, minutes=59)]
    assert evaluate(spark, instants.utc_day("value"), timestamps, "timestamp") == [
        date(2025, 3, d) for d in (2, 3, 3)
    ]
    assert evaluate(spark, instants.utc_hour("value"), timestamps, "timestamp") == [
        at(hours=-1),
        START,
        at(hours=23),
    ]


def test_delay_of_exactly_one_hour_is_not_late(spark):
    received_at = [at(hours=-1), at(hours=1), at(hours=1, microseconds=1)]
    assert evaluate(
        spark, instants.arrived_late(F.lit(START), "value"), received_at, "timestamp"
    ) == [False, False, True]
