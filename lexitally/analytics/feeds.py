"""Reports that profile and compare the feeds in a ``(feed, line)`` table.

Feed names are matched exactly. Unless stated otherwise, null is treated as a separate feed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.numbers import ranking_key, widen_to_decimal
from lexitally.functions.text import split_words
from lexitally.operators.aggregates import count_words, frequency_histogram
from lexitally.operators.ordering import top_k_per_group
from lexitally.operators.similarity import shared_word_products
from lexitally.operators.skew import explode_range, join_lookup
from lexitally.operators.tokens import explode_words
from lexitally.operators.word_lists import remove_stop_words
from lexitally.sources.scratch import materialize


def top_words_per_feed(
    lines: DataFrame, listed_words: DataFrame, k: int = 20
) -> DataFrame:
    """Return each feed's ``k`` most frequent words, excluding stop words, with their distinct file counts.

    Files are counted in a second pass, for the top words only. That is cheaper than
    shuffling a row for every word of every file.
    """
    counts = remove_stop_words(count_words(lines, "feed"), listed_words)
    top_words = top_k_per_group(counts, ["feed"], [F.desc("cnt"), "word"], k)
    tokens = join_lookup(
        explode_words(lines, "feed", "file_id"),
        materialize(top_words),
        ["feed", "word"],
        weight="cnt",
    )
    return tokens.groupBy("feed", "word_rank", "word", "cnt").agg(
        F.count_distinct("file_id").alias("n_files")
    )


def feed_vocabulary_profile(lines: DataFrame) -> DataFrame:
    """Return per-feed counts of lines, tokens, distinct words and words seen once, plus entropy in bits per word."""
    # The outer explode keeps a row for lines without words, so one pass counts both lines and words.
    has_line = F.col("line").isNotNull().alias("has_line")
    positions = lines.select(
        "feed", has_line, F.posexplode_outer(split_words("line")).alias("pos", "word")
    )
    line_count = F.count_if(F.col("has_line") & (F.zeroifnull("pos") == 0))
    counts = positions.groupBy("feed", "word").agg(
        F.count("word").alias("cnt"), line_count.alias("n_lines")
    )
    cnt = F.col("cnt")
    n_tokens = F.sum("cnt")
    n_words = F.count("word")
    entropy = F.log2(n_tokens) - F.try_divide(F.sum(cnt * F.log2(cnt)), n_tokens)
    return counts.groupBy("feed").agg(
        F.sum("n_lines").alias("n_lines"),
        n_tokens.alias("n_tokens"),
        n_words.alias("n_words"),
        F.count_if(cnt == 1).alias("n_once"),
        F.when(n_words == 1, 0.0).otherwise(entropy).alias("entropy_bits"),
    )


def feed_keywords(lines: DataFrame, k: int = 20) -> DataFrame:
    """Return each feed's ``k`` most overrepresented words, by log-likelihood ratio against all other feeds."""
    counts = materialize(count_words(lines, "feed"))
    feed_totals = counts.groupBy("feed").agg(
        F.sum("cnt").alias("feed_tokens"), F.count("*").alias("n_words")
    )
    word_totals = counts.groupBy("word").agg(
        F.sum("cnt").alias("all_cnt"), F.count("*").alias("n_feeds")
    )
    joined = join_lookup(
        join_lookup(counts, feed_totals, "feed", weight="n_words"),
        word_totals,
        "word",
        weight="n_feeds",
    )

    cnt = F.col("cnt")
    rest_cnt = F.col("all_cnt") - F.col("cnt")
    feed_tokens = F.col("feed_tokens")
    rest_tokens = F.col("all_tokens") - F.col("feed_tokens")
    expected_rate = F.col("all_cnt") / F.col("all_tokens")
    feed_term = cnt * F.log(cnt / feed_tokens / expected_rate)
    rest_term = F.when(
        rest_cnt > 0, rest_cnt * F.log(rest_cnt / rest_tokens / expected_rate)
    ).otherwise(0)
    scored = (
        joined.withColumn("all_tokens", counts.agg(F.sum("cnt")).scalar())
        .filter(
            widen_to_decimal(cnt) * rest_tokens
            > widen_to_decimal(rest_cnt) * feed_tokens
        )
        .withColumns({"rest_cnt": rest_cnt, "score": 2 * (feed_term + rest_term)})
    )
    top_words = top_k_per_group(
        scored, ["feed"], [ranking_key("score", 6).desc(), "word"], k
    )
    return top_words.select("feed", "word_rank", "word", "cnt", "rest_cnt", "score")


def feed_similarity(lines: DataFrame, listed_words: DataFrame) -> DataFrame:
    """Compute word-count cosine similarity for each pair of non-null feeds that share a word, excluding stop words."""
    counts = remove_stop_words(
        count_words(lines.filter(F.col("feed").isNotNull()), "feed"), listed_words
    )
    dot_products = shared_word_products(materialize(counts), "feed").toDF(
        "feed_a", "feed_b", "shared_words", "product"
    )
    dot_products = materialize(dot_products)
    norms = dot_products.filter(F.col("feed_a") == F.col("feed_b")).select(
        "feed_a", F.sqrt("product")
    )
    cosine = F.col("product") / (F.col("norm_a") * F.col("norm_b"))
    return (
        dot_products.filter(F.col("feed_a") != F.col("feed_b"))
        .join(norms.toDF("feed_a", "norm_a"), "feed_a")
        .join(norms.toDF("feed_b", "norm_b"), "feed_b")
        .select("feed_a", "feed_b", "shared_words", cosine.alias("cosine"))
    )


def rank_frequency_fit(lines: DataFrame) -> DataFrame:
    """Fit ``ln(count) = intercept - exponent * ln(rank)`` for each feed with at least two distinct counts.

    Words with equal counts occupy a contiguous rank range in any order, so the points can be derived
    from the frequency histogram, which has fewer than sqrt(2N) rows for N tokens. The
    vocabulary itself is never sorted.
    """
    by_feed = Window.partitionBy("feed")
    rank_ranges = frequency_histogram(count_words(lines, "feed"), "feed").withColumns(
        {
            "last_rank": F.sum("n_words").over(by_feed.orderBy(F.desc("freq"))),
            "n_counts": F.count("*").over(by_feed),
        }
    )
    first_rank = F.col("last_rank") - F.col("n_words") + 1
    points = explode_range(
        rank_ranges.filter(F.col("n_counts") > 1),
        first_rank,
        F.col("last_rank"),
        "rank",
    )
    return (
        points.select("feed", F.log("freq").alias("y"), F.log("rank").alias("x"))
        .groupBy("feed")
        .agg(
            F.count("*").alias("n_words"),
            (-F.regr_slope("y", "x")).alias("exponent"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r_squared"),
        )
    )
