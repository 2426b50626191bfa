import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexitally.operators import ordering
from lexitally.operators.skew import Salting, explode_range, join_lookup
from lexitally.operators.tokens import explode_lines
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import MAX_LONG, make_df


@pytest.mark.parametrize("group_by", [[], ["shard"]])
def test_running_totals_carry_across_range_partitions(spark, as_if_large, group_by):
    rng = random.Random(1)
    shards = ["hot"] * 20 + [None] * 10 + list("abcdefgxyz")
    rows = [(rng.choice(shards), key, rng.randint(-9, 9)) for key in range(2000)]
    sums, expected = Counter(), []
    for shard, key, value in reversed(rows):
        sums[shard if group_by else None] += value
        expected.append((shard, key, value, sums[shard if group_by else None]))
    result = ordering.running_totals(
        make_df(spark, "shard string, key int, value int", rows),
        [F.desc("key")],
        {"running": "value"},
        group_by=group_by,
        finals={"total": "running"},
    )
    assert_rows_equal(
        result, [(*row, sums[row[0] if group_by else None]) for row in expected]
    )
    max_partition_rows = (
        result.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < len(rows) / 4


def test_running_sum_fails_only_when_a_result_overflows(spark):
    schema = "word string, weight bigint"
    in_range_df = make_df(
        spark, schema, [("a", -MAX_LONG), ("b", MAX_LONG), ("b", MAX_LONG)]
    )
    assert_rows_equal(
        ordering.running_sum_by_key(in_range_df, "word", "weight"),
        [("a", -MAX_LONG), ("b", MAX_LONG)],
    )
    with pytest.raises(Exception, match="beyond 64 bits"):
        ordering.running_sum_by_key(
            make_df(spark, schema, [("a", MAX_LONG), ("b", 1)]), "word", "weight"
        ).collect()


def test_rows_are_numbered_without_gaps(spark, as_if_large, configure):
    configure("spark.sql.files.maxRecordsPerFile", "40")
    values = [i * i % 37 for i in range(500)]
    numbered = ordering.with_row_number(
        make_df(spark, "value int", [(value,) for value in values]), [F.desc("value")]
    )
    assert_rows_equal(numbered, enumerate(sorted(values, reverse=True), start=1))


def test_explode_range_distributes_large_range_across_partitions(spark):
    ranges = make_df(
        spark,
        "name string, first bigint, last bigint",
        [("long", -5, 100_000), ("one", 3, 3)],
    )
    values = explode_range(ranges, F.col("first"), F.col("last"), "value").withColumn(
        "task", F.spark_partition_id()
    )
    assert_rows_equal(
        values.select("name", "value"),
        [("one", 3), *(("long", value) for value in range(-5, 100_001))],
    )
    assert values.select("task").distinct().count() >= 4


def test_explode_lines_splits_documents_into_numbered_lines(spark):
    documents = make_df(
        spark, "doc_id int, text string", [(1, "a\r\n\nb\n"), (2, ""), (3, None)]
    )
    assert_rows_equal(
        explode_lines(documents, "doc_id"), [(1, 0, "a"), (1, 1, ""), (1, 2, "b")]
    )


class TestLookupJoin:
    ROWS = [(["hot", None, f"k{i % 200}"][i % 3], i) for i in range(3000)]
    SIZES = Counter(key for key, _ in ROWS if key != "k5")

    @pytest.fixture
    def sides(self, spark):
        lookup_df = make_df(spark, "key string, size bigint", list(self.SIZES.items()))
        return make_df(spark, "key string, no int", self.ROWS), lookup_df

    @pytest.mark.parametrize("threshold", ["10m", "-1"])
    def test_broadcast_and_shuffle_joins_return_the_same_rows(
        self, sides, configure, threshold
    ):
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        joined = join_lookup(*sides, "key", weight="size")
        assert_rows_equal(
            joined,
            [
                (key, row_id, self.SIZES[key])
                for key, row_id in self.ROWS
                if key in self.SIZES
            ],
        )
        assert (
            "Broadcast" in joined._jdf.queryExecution().executedPlan().toString()
        ) == (threshold == "10m")

    def test_salting_splits_hot_keys_below_average_partition_size(self, sides):
        skewed_df, lookup_df = sides
        salting = Salting.find(lookup_df, ["key"], "size")
        assert sum(map(len, salting.hot.values())) == 2
        max_bucket_rows = (
            salting.spread(skewed_df)
            .groupBy(*salting.join_columns)
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
        assert max_bucket_rows < len(self.ROWS) / 8
