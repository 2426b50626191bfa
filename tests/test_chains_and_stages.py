from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lexitally.plans import steps
from lexitally.plans.chains import Stage, Step, StepMismatchError, chain
from lexitally.plans.stages import materialize_stage, run_stages
from lexitally.sources import filesystem, scratch
from tests.support.comparison import assert_rows_equal
from tests.support.datasets import make_lines_df, write_files


@pytest.fixture
def histogram_stages(spark) -> list[Stage]:
    return [
        Stage(["word"], {"cnt": F.count("*")}, before=[steps.split_into_tokens()]),
        Stage(["cnt"], {"n_words": F.count("*")}),
    ]


def test_order_of_steps_matters(spark):
    lines_df = make_lines_df(spark, "ab12 a345")
    split = steps.split_into_tokens()
    mask = steps.mask_digits("$")
    drop = steps.drop_short_words(3)
    assert_rows_equal(chain(lines_df, [split, mask, drop]), [("ab$",)])
    assert_rows_equal(chain(lines_df, [split, drop, mask]), [("ab$",), ("a$",)])


def test_settings_are_isolated_per_step(spark):
    def append_suffix(df, suffix="?"):
        return df.select(F.concat("line", F.lit(suffix)).alias("line"))

    append_steps = [
        Step(append_suffix, "line string", settings)
        for settings in ({"suffix": "1"}, {}, {"suffix": "2"})
    ]
    assert_rows_equal(chain(make_lines_df(spark, "a"), append_steps), [("a1?2",)])


@pytest.mark.parametrize(
    "columns", [["raise_error('read') AS line"], ["'7' AS cnt"], ["7 AS cnt"]]
)
def test_schema_mismatch_raises_before_reading_rows(spark, columns):
    with pytest.raises(StepMismatchError, match="needs cnt bigint"):
        chain(spark.range(1).selectExpr(*columns), [steps.drop_rare_words(2)])


def test_post_aggregation_steps_receive_final_totals(spark):
    lines_df = make_lines_df(spark, *["a"] * 8, "b").repartition(8)
    stage = Stage(
        ["word"],
        {"cnt": F.count("*")},
        [steps.split_into_tokens()],
        [steps.drop_rare_words(8)],
    )
    assert_rows_equal(stage(lines_df), [("a", 8)])


@pytest.mark.parametrize("stored_as", [None, "parquet", "text"])
def test_materializing_stages_does_not_change_result(
    spark, histogram_stages, new_scratch_folders, stored_as
):
    result_df = run_stages(
        make_lines_df(spark, "a, 7 a", ""), histogram_stages, stored_as
    )
    assert result_df.dtypes == [("cnt", "bigint"), ("n_words", "bigint")]
    assert_rows_equal(result_df, [(1, 1), (2, 2)])
    assert all(folder.name.startswith("result") for folder in new_scratch_folders())


def test_failed_stage_aborts_run_and_removes_scratch_folders(
    spark, histogram_stages, new_scratch_folders
):
    count_stage, histogram_stage = histogram_stages
    failing_stage = Stage(
        ["word"], {"cnt": F.max(F.raise_error("stage two").cast("bigint"))}
    )
    with pytest.raises(Exception, match="stage two"):
        run_stages(
            make_lines_df(spark, "a"),
            [count_stage, failing_stage, histogram_stage],
            "parquet",
        )
    assert not new_scratch_folders()


def test_text_materialization_requires_key_value_pairs(spark):
    with pytest.raises(ValueError, match="cannot hand on"):
        materialize_stage(make_lines_df(spark, "a"), "text")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch.scratch_folder(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(cluster_session)


def test_unmanaged_folders_are_not_removed(spark, tmp_path):
    assert not filesystem.remove_temp_folder(
        spark, write_files(tmp_path, {"kept": b""})
    )
    assert (tmp_path / "kept").exists()
