"""Queries that apply chains and stages to the text lines in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexitally.operators.aggregates import count_by_key, count_tokens
from lexitally.operators.tokens import explode_words
from lexitally.plans import steps
from lexitally.plans.chains import Stage, Step, chain
from lexitally.plans.stages import materialize_stage, run_stages
from lexitally.sources.tables import load_text_table


def map_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normalized tokens: upper-cased, digit-masked and at least three characters long."""
    map_steps = [
        steps.split_into_tokens(),
        steps.fold_case(F.upper),
        steps.mask_digits("#"),
        steps.drop_short_words(3),
    ]
    return count_by_key(chain(load_text_table(spark, data_dir), map_steps), "word")


def post_reduce_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary, keyed by count, of upper-cased words that contain a letter and occur at least five times."""
    vocabulary_stage = Stage(
        before=[steps.split_into_tokens(), steps.fold_case(F.upper)],
        keys=["word"],
        aggregates={"cnt": F.count("*")},
        after=[
            steps.drop_words_without_letters(),
            steps.drop_rare_words(5),
            steps.swap_word_and_count(),
        ],
    )
    return vocabulary_stage(load_text_table(spark, data_dir))


def multi_stage_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct words and their tokens by document frequency (number of files), in three stages."""
    split_step = Step(
        lambda lines_df: explode_words(lines_df, "file_id"),
        "file_id bigint, line string",
    )
    stages = [
        Stage(["file_id", "word"], {"cnt": F.count("*")}, before=[split_step]),
        Stage(["word"], {"n_files": F.count("*"), "cnt": F.sum("cnt")}),
        Stage(["n_files"], {"n_words": F.count("*"), "n_tokens": F.sum("cnt")}),
    ]
    return run_stages(load_text_table(spark, data_dir), stages)


def staged_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the word counts through intermediate text files, preserving types and the empty word."""
    return materialize_stage(count_tokens(load_text_table(spark, data_dir)), "text")
