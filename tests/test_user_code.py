import math
from collections import defaultdict

import numpy as np
import pytest

from lexitally.operators import user_code
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_lines_df, make_df

SCHEMA = "shard int, word string, value bigint"
ROWS = [
    (i % 2, ["hot", None, f"w{i % 40}"][i % 3], (i * i % 50 + 1) * 6)
    for i in range(900)
]


@pytest.fixture
def small_batches(configure, monkeypatch):
    """Reduce batch sizes so that every large group spans multiple batches."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.execution.arrow.maxBytesPerBatch", "100")
    monkeypatch.setattr(user_code, "_ROWS_PER_FOLD", 10)


def values_by_key() -> dict[tuple, list[int]]:
    groups = defaultdict(list)
    for *key, value in ROWS:
        groups[tuple(key)].append(value)
    return groups


def test_flat_map_emits_zero_or_more_typed_rows(spark):
    def explode_chars(row):
        return [(char, [i], i / 2, None) for i, char in enumerate(row.line or "")]

    lines_df = make_lines_df(spark, "ab", "", None, "ab")
    result_df = user_code.flat_map(
        lines_df, explode_chars, "a string, b array<int>, c double, d date"
    )
    assert_rows_equal(result_df, [("a", [0], 0.0, None), ("b", [1], 0.5, None)] * 2)


@pytest.mark.parametrize(
    ("result", "schema"),
    [
        (("1",), "n int"),
        ((1.5,), "n int"),
        ((True,), "n int"),
        ((2**31,), "n int"),
        ((None,), "n int not null"),
        ((1,), "s string"),
        ((b"x",), "s string"),
        (([1.5],), "a array<int>"),
        (("xy",), "a array<string>"),
        (({"k": 1.5},), "m map<string, int>"),
        (((1.5,),), "s struct<n: int>"),
        ((1, 2), "n int"),
        ("x", "s string"),
    ],
)
def test_flat_map_rejects_output_schema_mismatch(spark, result, schema):
    with pytest.raises(Exception, match="the rule"):
        user_code.flat_map(
            make_lines_df(spark, "a"), lambda _: [result], schema
        ).collect()


def test_reduce_groups_calls_reducer_once_per_key_with_all_values(spark, small_batches):
    def emit_group(key, values):
        yield *key, len(values), list(values)

    schema = "shard int, word string, n bigint, all array<bigint>"
    result_df = user_code.reduce_groups(
        make_df(spark, SCHEMA, ROWS), ["shard", "word"], "value", emit_group, schema
    )
    assert_rows_equal(
        result_df,
        [
            (*key, len(values), sorted(values))
            for key, values in values_by_key().items()
        ],
    )


def test_reduce_groups_allows_partially_consumed_values(spark, small_batches):
    def take_first(key, values):
        yield *key, next(iter(values))

    result_df = user_code.reduce_groups(
        make_df(spark, SCHEMA, ROWS), ["shard", "word"], "value", take_first, SCHEMA
    )
    assert_rows_equal(
        result_df, [(*key, min(values)) for key, values in values_by_key().items()]
    )


@pytest.mark.parametrize(
    ("pairwise", "whole"), [(np.add, sum), (np.gcd, lambda values: math.gcd(*values))]
)
def test_combine_by_key_aggregates_each_row_exactly_once(
    spark, small_batches, pairwise, whole
):
    def merge(left, right):
        return {"value": pairwise(left["value"], right["value"])}

    result_df = user_code.combine_by_key(
        make_df(spark, SCHEMA, ROWS), ["shard", "word"], merge
    )
    assert_rows_equal(
        result_df, [(*key, whole(values)) for key, values in values_by_key().items()]
    )


@pytest.mark.parametrize("vectorized", [True, False])
def test_combine_by_key_supports_sets_lists_strings_structs_and_nulls(
    spark, small_batches, vectorized
):
    combiners = {
        "union": lambda left, right: sorted({*left, *right}),
        "top_two": lambda left, right: sorted(left + right)[-2:],
        "longest": lambda left, right: max(left, right, key=len),
        "range": lambda left, right: {
            "low": min(left["low"], right["low"]),
            "high": max(left["high"], right["high"]),
        },
        "least_odd": lambda left, right: min({left, right} - {None}, default=None),
    }

    def merge(left, right):
        apply = map if vectorized else lambda func, *args: func(*args)
        return {
            name: apply(func, left[name], right[name])
            for name, func in combiners.items()
        }

    def compute_expected(values: list[int]) -> tuple:
        min_odd = min((value for value in values if value % 2), default=None)
        longest = "x" * max(value % 9 for value in values)
        return (
            sorted(set(values)),
            sorted(values)[-2:],
            longest,
            (min(values), max(values)),
            min_odd,
        )

    init_exprs = ["array(value)"] * 2 + [
        "repeat('x', pmod(value, 9))",
        "named_struct('low', value, 'high', value)",
    ]
    input_df = make_df(spark, SCHEMA, ROWS).selectExpr(
        "shard", "word", *init_exprs, "if(value % 2 = 0, NULL, value)"
    )
    keys = ["shard", "word"]
    result_df = user_code.combine_by_key(
        input_df.toDF(*keys, *combiners), keys, merge, vectorized=vectorized
    )
    assert_rows_equal(
        result_df,
        [(*key, *compute_expected(values)) for key, values in values_by_key().items()],
    )


@pytest.mark.parametrize(
    "run",
    [
        lambda df, func: user_code.flat_map(df, func, SCHEMA),
        lambda df, func: user_code.reduce_groups(df, ["word"], "value", func, SCHEMA),
        lambda df, func: user_code.combine_by_key(df, ["word"], func),
    ],
    ids=["flat_map", "reduce_groups", "combine_by_key"],
)
def test_user_function_error_fails_the_job(spark, run):
    def fail(*_):
        raise RuntimeError("the rule gave up")

    with pytest.raises(Exception, match="the rule gave up"):
        run(make_df(spark, SCHEMA, ROWS), fail).collect()
