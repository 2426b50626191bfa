"""Reports on word usage over time, grouped by the UTC date of ``written_at``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.instants import utc_day
from lexitally.functions.numbers import widen_to_decimal
from lexitally.operators.aggregates import count_words
from lexitally.operators.tokens import explode_words

# Grains of the cube over feed and day, indexed by Spark's grouping ID.
_GRAINS = ["feed_day", "feed", "day", "all"]


def vocabulary_by_feed_and_day(lines: DataFrame) -> DataFrame:
    """Return the token count and exact vocabulary size per feed and day, per feed, per day and overall.

    ``grain`` identifies the aggregation level and distinguishes a null feed or day from a rolled-up column.
    """
    counts = count_words(
        lines.withColumn("written_day", utc_day("written_at")), "feed", "written_day"
    )
    # Flag each word's first row in each group so that a plain count can replace a
    # distinct count, which would shuffle every word once per grain.
    first_occurrence_flags = {
        "first_in_feed": _is_first_occurrence(within=["feed"], order=["written_day"]),
        "first_in_day": _is_first_occurrence(within=["written_day"], order=["feed"]),
        "first_of_all": _is_first_occurrence(within=[], order=["feed", "written_day"]),
    }
    # All three windows share one shuffle, and each word has at most one row per feed and day.
    # Sorting first improves shuffle compression.
    flagged = (
        counts.sortWithinPartitions("feed", "word")
        .repartition("word")
        .withColumns(first_occurrence_flags)
    )
    grain_index = F.grouping_id().cast("int")
    words_by_grain = [
        F.count("*"),
        F.count_if("first_in_feed"),
        F.count_if("first_in_day"),
        F.count_if("first_of_all"),
    ]
    aggregates = flagged.cube("feed", "written_day").agg(
        F.get(F.lit(_GRAINS), grain_index).alias("grain"),
        F.sum("cnt").alias("n_tokens"),
        F.zeroifnull(F.get(F.array(*words_by_grain), grain_index)).alias("n_words"),
    )
    return aggregates.filter(F.col("n_words") > 0).select(
        "grain", "feed", "written_day", "n_tokens", "n_words"
    )


def trending_words(
    lines: DataFrame, lookback_days: int = 7, min_count: int = 5, min_lift: int = 3
) -> DataFrame:
    """Return words whose daily token share is at least ``min_lift`` times their share in the lookback window.

    The prior count uses add-one smoothing so that new words have a finite ``lift``.
    """
    counts = count_words(_filter_dated_lines(lines), "written_day")

    def lookback_window(*partition_cols: str) -> Window:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(F.unix_date("written_day"))
            .rangeBetween(-lookback_days, -1)
        )

    # Each window partition and the broadcast table contain at most one row per calendar day.
    daily_totals = counts.groupBy("written_day").agg(F.sum("cnt").alias("tokens"))
    daily_totals = daily_totals.withColumn(
        "prior_tokens", F.sum("tokens").over(lookback_window())
    ).withColumnRenamed("written_day", "day")
    words = counts.withColumn(
        "prior_cnt", F.zeroifnull(F.sum("cnt").over(lookback_window("word")))
    )
    observed = widen_to_decimal("cnt") * F.col("prior_tokens")
    expected = widen_to_decimal("tokens") * (F.col("prior_cnt") + 1)
    return (
        words.filter(F.col("cnt") >= min_count)
        .join(F.broadcast(daily_totals), F.col("written_day").eqNullSafe(F.col("day")))
        .filter(observed >= min_lift * expected)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .select("written_day", "word", "cnt", "prior_cnt", "lift")
    )


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Return daily counts of tokens and first-seen words, with running totals of both."""
    words = explode_words(_filter_dated_lines(lines), "written_day")
    # Compute each word's first day and each day's token count in a single pass.
    summaries = words.groupingSets(
        [["word"], ["written_day"]], "word", "written_day"
    ).agg(F.min("written_day").alias("first_day"), F.count("*").alias("cnt"))
    daily_totals = summaries.groupBy(F.col("first_day").alias("written_day")).agg(
        F.sum(F.when(F.col("word").isNull(), F.col("cnt"))).alias("n_tokens"),
        F.count("word").alias("new_words"),
    )
    # An unpartitioned window is safe because only one row per calendar day remains.
    cumulative_window = Window.orderBy("written_day")
    return daily_totals.withColumns(
        {
            "total_tokens": F.sum("n_tokens").over(cumulative_window),
            "total_words": F.sum("new_words").over(cumulative_window),
        }
    )


def _is_first_occurrence(within: list[str], order: list[str]) -> Column:
    return F.row_number().over(Window.partitionBy("word", *within).orderBy(*order)) == 1


def _filter_dated_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("written_at").isNotNull()).withColumn(
        "written_day", utc_day("written_at")
    )
