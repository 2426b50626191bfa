"""Order-dependent results must not change when Spark recomputes part of a job."""

import pytest

from lexitally.analytics.queries import word_rank_coverage
from lexitally.catalog import equivalent_sql
from lexitally.jobs.queries import sort_by_int_key
from lexitally.operators.queries import running_sum_by_shard
from tests.support.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "query", [running_sum_by_shard, word_rank_coverage, sort_by_int_key]
)
def test_result_is_correct_after_stage_retries(
    spark, sample_data, as_if_large, losing_shuffle_output, query
):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)
