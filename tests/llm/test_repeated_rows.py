from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally.llm.packing import pack_documents
from lexitally.llm.repeated_rows import number_duplicate_rows
from lexitally.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import DOCS_SCHEMA, make_docs_df, with_conflicting_columns
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_df
from tests.support.plans import executed_plan

SKEWED_ROWS = [(None, "the same few words")] * 3000 + [
    (i, f"text {i} of others") for i in range(3000)
]


def max_partition_fraction(df) -> float:
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    assert row_counts.total() == len(SKEWED_ROWS)
    return max(row_counts.values()) / row_counts.total()


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_rows_are_numbered_from_zero(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    counts = {
        (1, "a"): 5000,
        (1, "b"): 1,
        (2, "a"): 1,
        (3, None): 1,
        (None, "a"): 2,
        (None, None): 3,
    }
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, list(Counter(counts).elements())),
        "count",
        "repeat_no",
    )
    assert_rows_equal(
        number_duplicate_rows(docs_df),
        [(*row, i) for row, count in counts.items() for i in range(count)],
    )


def test_texts_with_distinct_ids_are_not_shuffled(spark):
    assert "hashpartitioning" not in executed_plan(
        number_duplicate_rows(make_docs_df(spark, ["a", "a", None]))
    )


def test_packing_balances_skewed_rows_across_partitions(spark, as_if_large, vocabulary):
    assert (
        max_partition_fraction(
            pack_documents(make_df(spark, DOCS_SCHEMA, SKEWED_ROWS), vocabulary)
        )
        < 0.25
    )


def test_substring_dedup_balances_skewed_rows_across_partitions(spark, as_if_large):
    cleaned_df = remove_repeated_passages(
        make_df(spark, DOCS_SCHEMA, SKEWED_ROWS), 4, shard_bytes=1000
    )
    assert max_partition_fraction(cleaned_df) < 0.25
