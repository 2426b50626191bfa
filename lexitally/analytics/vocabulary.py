"""Corpus-level vocabulary reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexitally.functions.text import (
    keep_case,
    split_lines,
    split_tokens,
    split_unicode_words,
    unicode_lower,
)
from lexitally.operators.aggregates import (
    count_by_key,
    count_term_and_doc_frequency,
    count_words,
    frequency_histogram,
)
from lexitally.operators.ordering import running_totals, top_k_per_group
from lexitally.operators.skew import join_lookup
from lexitally.operators.word_lists import remove_stop_words
from lexitally.sources.scratch import materialize


def document_word_count(documents: DataFrame) -> DataFrame:
    """Return ``(word, cnt, n_docs)``, tokenizing each ``text`` line by line. Empty tokens are counted."""
    tokens = F.flatten(
        F.transform(split_lines("text"), lambda line: split_tokens(line, F.lower))
    )
    return count_term_and_doc_frequency(documents, tokens, "n_docs")


def unicode_word_count(documents: DataFrame) -> DataFrame:
    """Return ``(lang, word, cnt)`` using a tokenizer that keeps accented and non-Latin words intact.

    No Unicode normalization is applied, so composed and decomposed forms are counted separately.
    """
    spellings = documents.select(
        "lang", F.explode(split_unicode_words("text")).alias("word")
    )
    return count_by_key(
        spellings.withColumn("word", unicode_lower("word")), "lang", "word"
    )


def top_words(lines: DataFrame, listed_words: DataFrame, k: int = 100) -> DataFrame:
    """Remove stop words and return the ``k`` most frequent words with their ``share`` of the remaining tokens."""
    counts = remove_stop_words(count_words(lines), listed_words)
    share = F.col("cnt") / counts.agg(F.sum("cnt")).scalar()
    top_k = top_k_per_group(counts, [], [F.desc("cnt"), "word"], k)
    return top_k.select("word_rank", "word", "cnt", share.alias("share"))


def word_rank_coverage(lines: DataFrame) -> DataFrame:
    """Return each word's frequency rank and ``coverage``, the cumulative token share up to that rank."""
    ranked = running_totals(
        count_words(lines),
        [F.desc("cnt"), "word"],
        {"word_rank": F.lit(1), "running_cnt": "cnt"},
        finals={"n_tokens": "running_cnt"},
    )
    return ranked.withColumn("coverage", F.col("running_cnt") / F.col("n_tokens")).drop(
        "n_tokens"
    )


def good_turing_histogram(lines: DataFrame) -> DataFrame:
    """Return the frequency histogram with running word counts, token shares and Good-Turing frequencies.

    The ``token_share`` at frequency 1 estimates the probability that the next word is unseen.
    ``adjusted_freq`` is null when no word has frequency ``freq + 1``.
    """
    freq, n_words = F.col("freq"), F.col("n_words")
    # N tokens yield fewer than sqrt(2N) distinct frequencies, so an unpartitioned window is safe.
    freq_window = Window.orderBy("freq")
    unbounded_window = freq_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return frequency_histogram(count_words(lines)).withColumns(
        {
            "running_words": F.sum(n_words).over(freq_window),
            "token_share": freq
            * n_words
            / F.sum(freq * n_words).over(unbounded_window),
            "adjusted_freq": (freq + 1)
            * F.sum(n_words).over(freq_window.rangeBetween(1, 1))
            / n_words,
        }
    )


def word_dispersion(lines: DataFrame) -> DataFrame:
    """Return ``(word, cnt, n_files, clumping)``, measuring how unevenly each word is spread across files.

    ``clumping`` is the deviation of proportions (Gries, 2008): the fraction of a word's
    occurrences that would have to move for its distribution to be proportional to file size.
    """
    counts = materialize(count_words(lines, "file_id"))
    file_totals = counts.groupBy("file_id").agg(
        F.sum("cnt").alias("file_tokens"), F.count("*").alias("n_words")
    )
    word_totals = counts.groupBy("word").agg(
        F.sum("cnt").alias("word_tokens"), F.count("*").alias("n_files")
    )
    joined = join_lookup(
        join_lookup(counts, file_totals, "file_id", weight="n_words"),
        word_totals,
        "word",
        weight="n_files",
    )
    excess = (
        F.col("cnt") / F.col("word_tokens")
        - F.col("file_tokens") / counts.agg(F.sum("cnt")).scalar()
    )
    return (
        joined.withColumn("excess", F.greatest(excess, F.lit(0.0)))
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_files"),
            F.sum("excess").alias("clumping"),
        )
    )


def case_variants(lines: DataFrame) -> DataFrame:
    """Return the variant count and most frequent variant for each word with multiple case variants.

    Ties are broken by byte order.
    """
    spellings = count_words(lines, fold=keep_case).withColumnRenamed("word", "spelling")
    words = spellings.groupBy(F.lower("spelling").alias("word")).agg(
        F.sum("cnt").alias("cnt"),
        F.count("*").alias("n_spellings"),
        F.min_by("spelling", F.struct(-F.col("cnt"), "spelling")).alias("top_spelling"),
        F.max("cnt").alias("top_cnt"),
    )
    return words.filter(F.col("n_spellings") > 1)
