"""Chains of row-level transformations, optionally before and after a single aggregation.

Chains are lazy and only build a DataFrame. Spark pipelines adjacent steps in the same task
without materializing intermediate results, and schema mismatches are caught before any row is read.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType


class StepMismatchError(TypeError):
    """Raised when a step's required input column is missing or has the wrong type."""


@dataclass(frozen=True)
class Step:
    """A row-level transformation with its required input schema and step-specific settings.

    Attributes:
        transform: Called as ``transform(df, **settings)``.
        needs: The required input columns as a DDL string, such as ``"word string, cnt bigint"``.
    """

    transform: Callable[..., DataFrame]
    needs: str
    settings: Mapping[str, Any] = field(default_factory=dict)

    def __call__(self, df: DataFrame) -> DataFrame:
        actual_types = dict(df.dtypes)
        for required_field in StructType.fromDDL(self.needs):
            if (
                actual_types.get(required_field.name)
                != required_field.dataType.simpleString()
            ):
                step_name = getattr(self.transform, "__name__", repr(self.transform))
                raise StepMismatchError(
                    f"step {step_name} needs {self.needs}, but gets {df.schema.simpleString()}"
                )
        return df.transform(self.transform, **self.settings)


@dataclass(frozen=True)
class Stage:
    """A single aggregation with optional row-level steps before and after it.

    The steps in ``after`` only receive final aggregates, never partial ones.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, Column]
    before: Sequence[Step] = ()
    after: Sequence[Step] = ()

    def __call__(self, df: DataFrame) -> DataFrame:
        grouped = chain(df, self.before).groupBy(*self.keys)
        aggregated_df = grouped.agg(
            *(aggregate.alias(name) for name, aggregate in self.aggregates.items())
        )
        return chain(aggregated_df, self.after)


def chain(
    df: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply steps in order, passing each step's output to the next."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)
