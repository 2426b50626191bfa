"""Operators that apply user-defined Python functions to rows, groups and partial aggregates.

Use these for logic that cannot be written as column expressions. Rows are transferred in Arrow
batches, memory stays bounded regardless of group size, and an exception in user code fails the job.
"""

import datetime
import decimal
import numbers
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, repeat, starmap
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000
_ROWS_PER_FOLD = 200_000

# Arrow silently coerces some values, such as 1.5 to an integer, so types are validated first.
_PYTHON_TYPES = (
    (pa.types.is_integer, numbers.Integral),
    (pa.types.is_floating, numbers.Real),
    (pa.types.is_decimal, decimal.Decimal),
    (pa.types.is_string, str),
    (pa.types.is_binary, (bytes, bytearray)),
    (pa.types.is_timestamp, datetime.datetime),
    (pa.types.is_date, datetime.date),
    (pa.types.is_map, dict),
    (pa.types.is_list, (list, tuple, set, np.ndarray)),
    (pa.types.is_struct, (dict, tuple)),
)


@dataclass(frozen=True)
class GroupValues:
    """A single-pass iterable over the values of one key, in ascending order.

    Iterate over it to get every value, or over ``runs`` to get each distinct one as ``(value, count)``.
    """

    n_values: int
    runs: Iterator[tuple[Any, int]]

    def __len__(self) -> int:
        return self.n_values

    def __iter__(self) -> Iterator[Any]:
        return chain.from_iterable(starmap(repeat, self.runs))


RowFunction = Callable[[Any], Iterable[tuple]]
GroupFunction = Callable[[tuple, GroupValues], Iterable[tuple]]
Partials = Mapping[str, Any]
MergeFunction = Callable[[Partials, Partials], Partials]


def flat_map(df: DataFrame, func: RowFunction, schema: str) -> DataFrame:
    """Call ``func`` on each row as a named tuple; it returns zero or more tuples matching ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    input_cols = df.columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", input_cols, rename=True)._make
        return _to_batches(
            chain.from_iterable(map(func, map(make_row, _to_tuples(batches)))),
            arrow_schema,
        )

    return df.mapInArrow(map_partition, schema)


def reduce_groups(
    df: DataFrame, keys: Sequence[str], value: str, func: GroupFunction, schema: str
) -> DataFrame:
    """Call ``func(key, values)`` once per key; it returns zero or more tuples matching ``schema``.

    Duplicate values are pre-aggregated into counts, so only a hot key's distinct values are
    shuffled, and those are streamed from Spark's sorter, which spills to disk. The distinct
    values of a key must still pass through one call: if the function can work on partial
    aggregates, ``combine_by_key`` scales better.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    runs_df = df.groupBy(*keys, value).agg(F.count("*").alias("_times"))
    window = (
        Window.partitionBy(*keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    runs_df = runs_df.select(
        value, "_times", F.sum("_times").over(window), *keys
    ).sortWithinPartitions(*keys, value)

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            func(tuple(key), GroupValues(n_values, (run[:2] for run in group_runs)))
            for (n_values, *key), group_runs in groupby(
                _to_tuples(batches), lambda run: run[2:]
            )
        )
        return _to_batches(chain.from_iterable(results), arrow_schema)

    return runs_df.mapInArrow(reduce_partition, schema)


def combine_by_key(
    df: DataFrame, keys: Sequence[str], merge: MergeFunction, *, vectorized: bool = True
) -> DataFrame:
    """Reduce to one row per key with an associative, commutative merge function.

    All non-key columns are values and may have any type. ``merge(left, right)`` receives two
    mappings from value column to NumPy array and merges them element-wise. Numeric and boolean
    columns without nulls are passed as typed arrays, and all others as object arrays. With
    ``vectorized=False``, the function receives and returns mappings of single Python values.

    The merge runs both before and after the shuffle, so hot keys are combined map-side.
    """
    reduce_table = partial(
        _reduce_by_key, keys=list(keys), merge=merge, vectorized=vectorized
    )

    def combine_map_side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches):
            yield from reduce_table(table).to_batches()

    def reduce_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last key of a table may continue in the next one, so carry its partial aggregate over.
        carryover: list[pa.Table] = []
        for table in _coalesce_batches(batches):
            reduced = reduce_table(pa.concat_tables([*carryover, table]))
            yield from reduced[:-1].to_batches()
            carryover = [reduced[-1:]]
        for last_row in carryover:
            yield from last_row.to_batches()

    partials_df = df.mapInArrow(combine_map_side, df.schema)
    return (
        partials_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(reduce_sorted, df.schema)
    )


def _to_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_batches(
    results: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while rows := list(islice(results, _ROWS_PER_BATCH)):
        if not _all_of_type(rows, (tuple, list)) or set(map(len, rows)) != {
            len(schema)
        }:
            raise TypeError(f"the rule must give tuples of {', '.join(schema.names)}")
        columns = [
            _to_array(values, field) for values, field in zip(zip(*rows), schema)
        ]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _to_array(values: Sequence, field: pa.Field) -> pa.Array:
    error_message = f"the rule gave a value that does not fit column {field.name} of type {field.type}"
    if not _matches_field_type(values, field):
        raise TypeError(error_message)
    try:
        return pa.array(values, field.type)
    except (pa.ArrowException, OverflowError) as error:
        raise TypeError(f"{error_message}: {error}") from error


def _matches_field_type(values: Sequence, field: pa.Field) -> bool:
    """Return whether the values, including nested ones, match the Arrow field's type and nullability."""
    expected_type = next(
        (
            python_type
            for predicate, python_type in _PYTHON_TYPES
            if predicate(field.type)
        ),
        object,
    )
    if not _all_of_type(values, (expected_type, type(None))) or (
        not field.nullable and any(v is None for v in values)
    ):
        return False
    non_null_values = (value for value in values if value is not None)
    if pa.types.is_map(field.type):
        return _matches_field_type(
            [entry for value in non_null_values for entry in value.items()],
            field.type.field(0),
        )
    if pa.types.is_list(field.type):
        return _matches_field_type(
            list(chain.from_iterable(non_null_values)), field.type.value_field
        )
    if pa.types.is_struct(field.type):
        field_names = [subfield.name for subfield in field.type]
        records = [
            map(value.get, field_names) if isinstance(value, dict) else value
            for value in non_null_values
        ]
        return all(map(_matches_field_type, zip(*records), field.type))
    return True


def _all_of_type(values: Iterable, expected_types: tuple) -> bool:
    return all(
        issubclass(actual_type, expected_types)
        for actual_type in set(map(type, values))
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce small batches into tables large enough to hold many rows per key."""
    pending, n_rows = [], 0
    for batch in batches:
        pending.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_FOLD:
            yield pa.Table.from_batches(pending)
            pending, n_rows = [], 0
    if n_rows:
        yield pa.Table.from_batches(pending)


def _reduce_by_key(
    table: pa.Table, keys: list[str], merge: MergeFunction, vectorized: bool
) -> pa.Table:
    """Tree-reduce to one row per key, in first-seen order. Each pass merges pairs of rows, halving every group."""
    value_cols = [name for name in table.column_names if name not in keys]
    indexed_keys = table.select(keys).append_column(
        "_row", pa.array(np.arange(len(table)))
    )
    groups = indexed_keys.group_by(keys, use_threads=False).aggregate(
        [("_row", "list"), ("_row", "min")]
    )
    groups = groups.sort_by("_row_min")
    group_indices = groups["_row_list"].combine_chunks()
    row_order = group_indices.flatten().to_numpy()
    group_sizes = group_indices.value_lengths().to_numpy()
    values = {
        name: _to_numpy(table[name], vectorized)[row_order] for name in value_cols
    }
    while group_sizes.max() > 1:
        pos_in_group = np.arange(group_sizes.sum()) - np.repeat(
            np.cumsum(group_sizes) - group_sizes, group_sizes
        )
        right_idx = np.flatnonzero(pos_in_group % 2)
        operands = [
            {name: column[idx] for name, column in values.items()}
            for idx in (right_idx - 1, right_idx)
        ]
        merged = merge(*operands) if vectorized else _merge_row_by_row(merge, operands)
        for name, column in values.items():
            if column.dtype == object:
                column[right_idx - 1] = np.fromiter(
                    merged[name], object, len(right_idx)
                )
            else:
                column[right_idx - 1] = np.asarray(merged[name]).astype(
                    column.dtype, casting="safe"
                )
        values = {
            name: column[pos_in_group % 2 == 0] for name, column in values.items()
        }
        group_sizes = (group_sizes + 1) // 2
    for name, column in values.items():
        if column.dtype == object:
            values[name] = _to_array(column.tolist(), table.field(name))
    return pa.table(
        {**{key: groups[key] for key in keys}, **values}, schema=table.schema
    )


def _to_numpy(column: pa.ChunkedArray, allow_native_dtype: bool) -> np.ndarray:
    is_primitive = (
        pa.types.is_integer(column.type)
        or pa.types.is_floating(column.type)
        or pa.types.is_boolean(column.type)
    )
    if allow_native_dtype and is_primitive and not column.null_count:
        return column.to_numpy()
    # np.fromiter prevents NumPy from converting equal-length lists into a 2D array.
    return np.fromiter(column.to_pylist(maps_as_pydicts="strict"), object, len(column))


def _merge_row_by_row(merge: MergeFunction, operands: list[Partials]) -> Partials:
    merged = list(
        map(
            merge,
            *(
                [dict(zip(operand, row)) for row in zip(*operand.values())]
                for operand in operands
            ),
        )
    )
    return {name: [row[name] for row in merged] for name in operands[0]}
