"""Running totals, row numbers and rankings that avoid shuffling a whole group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, as_column
from lexitally.functions.numbers import checked_bigint, widen_to_decimal
from lexitally.operators.aggregates import count_by_key
from lexitally.operators.pairs import drop_null_pairs
from lexitally.session import shuffle_partitions
from lexitally.sources.outputs import sort_globally, read_with_row_numbers
from lexitally.sources.scratch import materialize, scratch_folder

_RANGE_COL = "_range"


def running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, ColumnOrName],
    *,
    group_by: Sequence[str] = (),
    finals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums per group. ``order_by`` must be unique within a group.

    A plain window would sort each group in a single task. Instead, the rows are range
    partitioned, and each partition is summed independently and then offset by the totals
    of the preceding ones. Each output partition holds one sorted range.

    Args:
        sums: Maps each output column to the non-null value to sum up to and including the current row.
        finals: Maps each additional output column to the running sum whose group total it holds.
    """
    # Range boundaries are sampled, so materialize the partitions to keep them consistent across both uses.
    sort_cols = [*group_by, *order_by]
    ranged_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    value_cols = {name: as_column(value) for name, value in sums.items()}
    ranged_df = materialize(
        ranged_df.withColumns({**value_cols, _RANGE_COL: F.spark_partition_id()})
    )

    range_window = Window.partitionBy(_RANGE_COL, *group_by).orderBy(*order_by)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    output_cols = {
        name: F.sum(name).over(running_window) + F.zeroifnull(f"_before.{name}")
        for name in sums
    }
    for total_name, name in (finals or {}).items():
        output_cols[total_name] = F.sum(name).over(full_window) + F.zeroifnull(
            f"_elsewhere.{name}"
        )

    # Safe to broadcast: at most two rows per range, regardless of the number of groups.
    offsets_df = F.broadcast(_compute_range_offsets(ranged_df, group_by, list(sums)))
    partitioned_df = ranged_df.repartitionById(
        shuffle_partitions(df.sparkSession), _RANGE_COL
    )
    joined_df = partitioned_df.join(
        offsets_df, F.struct(_RANGE_COL, *group_by) == F.col("_piece"), "left"
    )
    return joined_df.withColumns(output_cols).drop(_RANGE_COL, *offsets_df.columns)


def running_sum_by_key(
    pairs: DataFrame, key: str, value: str, *, group_by: Sequence[str] = ()
) -> DataFrame:
    """Return ``(*group_by, key, running_sum)`` with the exact cumulative sum of values in key order.

    Pairs with a null key or value are ignored, and a 64-bit overflow raises an error.
    """
    totals_df = (
        drop_null_pairs(pairs, key, value)
        .groupBy(*group_by, key)
        .agg(F.sum(widen_to_decimal(value)).alias("running_sum"))
    )
    running_df = running_totals(
        totals_df, [key], {"running_sum": "running_sum"}, group_by=group_by
    )
    return running_df.withColumn("running_sum", checked_bigint("running_sum"))


def running_count_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return ``(key, n_rows, running_n)`` with the row count and cumulative count for each non-null key."""
    counts_df = count_by_key(df.filter(F.col(key).isNotNull()), key, name="n_rows")
    return running_totals(counts_df, [key], {"running_n": "n_rows"})


def cumulative_counts(counts_df: DataFrame, *group_by: str) -> DataFrame:
    """Accumulate ``(*group_by, word, cnt)`` into ``(*group_by, word, running_cnt)``, in byte order of word."""
    renamed_df = counts_df.withColumnRenamed("cnt", "running_cnt")
    return running_totals(
        renamed_df, ["word"], {"running_cnt": "running_cnt"}, group_by=group_by
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "row_no"
) -> DataFrame:
    """Prepend a global, 1-based row number column. Tied rows get consecutive numbers."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "sorted")
    sort_globally(df, order_by).write.parquet(folder)
    return read_with_row_numbers(spark, folder, df.schema, name)


def with_next_key(df: DataFrame, key: str, name: str) -> DataFrame:
    """Add the next higher value of a unique key (a global ``lead``), or null for the highest key."""
    numbered_df = with_row_number(df, [key], "_place")
    lead_df = numbered_df.select(
        (F.col("_place") - 1).alias("_place"), F.col(key).alias(name)
    )
    return numbered_df.join(lead_df, "_place", "left").drop("_place")


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "word_rank",
) -> DataFrame:
    """Return the top ``k`` rows of each group with their 1-based rank.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task
    shuffles at most ``k`` rows per group.
    """
    if not group_by:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(name, row_number).filter(F.col(name) <= k)


def _compute_range_offsets(
    ranged_df: DataFrame, group_by: Sequence[str], sum_cols: list[str]
) -> DataFrame:
    """For each range and group that may span ranges, sum the group over preceding ranges and over all others."""
    subtotals_df = ranged_df.groupBy(_RANGE_COL, *group_by).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    if group_by:
        # Only the first and last groups of a range can cross a partition boundary.
        subtotal = F.struct(*group_by, *sum_cols)
        bounds_df = subtotals_df.groupBy(_RANGE_COL).agg(
            F.array_distinct(F.array(F.min(subtotal), F.max(subtotal))).alias("_ends")
        )
        subtotals_df = bounds_df.select(_RANGE_COL, F.inline("_ends"))

    def sum_excluding_current_row(window):
        return F.struct(
            *((F.sum(name).over(window) - F.col(name)).alias(name) for name in sum_cols)
        )

    group_window = Window.partitionBy(*group_by)
    return subtotals_df.select(
        F.struct(_RANGE_COL, *group_by).alias("_piece"),
        sum_excluding_current_row(group_window.orderBy(_RANGE_COL)).alias("_before"),
        sum_excluding_current_row(group_window).alias("_elsewhere"),
    )
