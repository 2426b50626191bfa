"""Test the physical plan properties that determine how queries scale to a large corpus."""

import re

import pytest

from lexitally.analytics import queries as analytics
from lexitally.analytics import search
from lexitally.operators import queries as operators
from lexitally.operators.aggregates import count_tokens, frequency_histogram
from lexitally.plans import queries as plans
from lexitally.sources.tables import load_table, load_text_table
from tests.support.plans import executed_nodes, executed_plan

SINGLE_PASS_QUERIES = [
    plans.map_chain,
    plans.post_reduce_chain,
    plans.multi_stage_aggregation,
    analytics.top_words,
    analytics.good_turing_histogram,
    analytics.case_variants,
    analytics.feed_vocabulary_profile,
    analytics.rank_frequency_fit,
    analytics.vocabulary_by_feed_and_day,
    analytics.trending_words,
    analytics.vocabulary_growth,
    analytics.ngram_counts,
    analytics.watch_word_concordance,
    analytics.approx_heavy_words,
]


def test_histogram_reads_one_column_and_shuffles_only_partial_counts(
    spark, awkward_dataset
):
    plan = executed_plan(
        frequency_histogram(count_tokens(load_text_table(spark, awkward_dataset)))
    )
    assert "ReadSchema: struct<line:string>" in plan
    assert len(re.findall("^Exchange", plan, re.M)) == plan.count("partial_count") == 2


@pytest.mark.parametrize("query", SINGLE_PASS_QUERIES)
def test_text_is_scanned_and_tokenized_once_without_python_udfs(
    spark, awkward_dataset, query
):
    plan = executed_plan(query(spark, awkward_dataset))
    assert len(re.findall("^FileScan.*line:string", plan, re.M)) == 1
    assert plan.count("regexp_replace(line") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


def test_window_group_limit_is_applied_before_the_shuffle(spark, awkward_dataset):
    assert re.search(
        "WindowGroupLimit.*Partial",
        executed_plan(analytics.file_keywords(spark, awkward_dataset)),
    )


def test_null_filters_are_pushed_down(spark, awkward_dataset):
    plan = executed_plan(operators.sum_by_key(spark, awkward_dataset))
    assert "PushedFilters: [IsNotNull(word), IsNotNull(weight)]" in plan


def test_single_row_group_is_repartitioned_across_cores(spark, sample_data):
    documents = load_text_table(spark, str(sample_data / "sf0.1"), "documents")
    n_nonempty_partitions = (
        documents.selectExpr("spark_partition_id()").distinct().count()
    )
    assert 2 * n_nonempty_partitions >= spark.sparkContext.defaultParallelism


def test_word_lookup_avoids_full_index_scan(spark, awkward_dataset, tmp_path):
    search.build_inverted_index(
        load_table(spark, awkward_dataset, "text_lines"), f"{tmp_path}/index"
    )
    all_postings = search.read_postings(spark, f"{tmp_path}/index").collect()
    postings = search.read_postings(spark, f"{tmp_path}/index", "fox")
    (scan,) = (
        node for node in executed_nodes(postings) if node.nodeName().startswith("Scan")
    )
    assert scan.metrics().apply("numOutputRows").value() < len(all_postings) / 10
    assert (
        postings.collect() == [row for row in all_postings if row.word == "fox"] != []
    )
