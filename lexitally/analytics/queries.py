"""Entry points that run each report on a dataset directory. Any data they write goes to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from lexitally.analytics import (
    collocations,
    feeds,
    phrases,
    search,
    sketches,
    spelling,
    timeline,
    vocabulary,
)
from lexitally.sources.scratch import scratch_folder
from lexitally.sources.tables import load_table, load_text_table


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each token's total count and document frequency."""
    return vocabulary.document_word_count(load_text_table(spark, data_dir, "documents"))


def unicode_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per language without splitting accented or non-Latin words."""
    return vocabulary.unicode_word_count(load_text_table(spark, data_dir, "documents"))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent words, excluding stop words."""
    return vocabulary.top_words(
        load_text_table(spark, data_dir), load_table(spark, data_dir, "listed_words")
    )


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by frequency and report their coverage of the corpus."""
    return vocabulary.word_rank_coverage(load_text_table(spark, data_dir))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most frequent known word at edit distance 1 for each rare word."""
    return spelling.spelling_suggestions(load_text_table(spark, data_dir))


def good_turing_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency histogram with Good-Turing estimates for unseen vocabulary."""
    return vocabulary.good_turing_histogram(load_text_table(spark, data_dir))


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how evenly each word is distributed across files."""
    return vocabulary.word_dispersion(load_text_table(spark, data_dir))


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spelling variants merged by case folding."""
    return vocabulary.case_variants(load_text_table(spark, data_dir))


def top_words_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's 20 most frequent words, excluding stop words."""
    return feeds.top_words_per_feed(
        load_text_table(spark, data_dir), load_table(spark, data_dir, "listed_words")
    )


def feed_vocabulary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's vocabulary size and diversity."""
    return feeds.feed_vocabulary_profile(load_text_table(spark, data_dir))


def feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's top 20 keywords by log-likelihood ratio."""
    return feeds.feed_keywords(load_text_table(spark, data_dir))


def feed_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between the word frequencies of feeds."""
    return feeds.feed_similarity(
        load_text_table(spark, data_dir), load_table(spark, data_dir, "listed_words")
    )


def rank_frequency_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to each feed's word frequencies by rank."""
    return feeds.rank_frequency_fit(load_text_table(spark, data_dir))


def vocabulary_by_feed_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report token count and vocabulary size per feed and day, with subtotals."""
    return timeline.vocabulary_by_feed_and_day(load_text_table(spark, data_dir))


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words whose daily frequency spikes relative to the preceding week."""
    return timeline.trending_words(load_text_table(spark, data_dir))


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily vocabulary growth against corpus size."""
    return timeline.vocabulary_growth(load_text_table(spark, data_dir))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring bigrams and trigrams."""
    return collocations.ngram_counts(load_text_table(spark, data_dir))


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score co-occurring word pairs by lift."""
    return collocations.word_cooccurrence(load_text_table(spark, data_dir))


def collocation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently adjacent words into connected components."""
    return collocations.collocation_groups(load_text_table(spark, data_dir))


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find maximal frequent phrases."""
    return phrases.frequent_phrases(load_table(spark, data_dir, "text_lines"))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write an inverted index from words to files, and return its postings."""
    index_dir = scratch_folder(spark, "index")
    search.build_inverted_index(load_table(spark, data_dir, "text_lines"), index_dir)
    return search.read_postings(spark, index_dir)


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top five keywords by TF-IDF."""
    return search.file_keywords(load_text_table(spark, data_dir))


def watch_word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a watch word with its surrounding context."""
    return search.watch_word_concordance(
        load_text_table(spark, data_dir), load_table(spark, data_dir, "listed_words")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per feed and overall from stored sketches."""
    return sketches.estimate_vocabulary_sizes(_build_feed_sketches(spark, data_dir))


def approx_vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary overlap of each pair of feeds from stored sketches."""
    return sketches.estimate_vocabulary_overlap(_build_feed_sketches(spark, data_dir))


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (about 0.1% of tokens or more) without computing exact counts for every word."""
    return sketches.find_heavy_hitters(load_text_table(spark, data_dir))


def approx_listed_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a bounded-size count-min sketch of the corpus and use it to estimate counts for the listed words."""
    sketch_dir = scratch_folder(spark, "count-sketch")
    sketches.store_count_sketch(load_text_table(spark, data_dir), sketch_dir)
    return sketches.estimate_word_counts(
        load_table(spark, data_dir, "listed_words"), sketch_dir
    )


def approx_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of word frequency in each feed."""
    return sketches.frequency_quantiles(load_text_table(spark, data_dir))


def sampled_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate word counts from a deterministic 10% sample of the lines."""
    return sketches.sampled_word_count(load_table(spark, data_dir, "text_lines"))


def _build_feed_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    sketch_dir = scratch_folder(spark, "vocabulary-sketches")
    sketches.store_vocabulary_sketches(load_text_table(spark, data_dir), sketch_dir)
    return sketches.read_vocabulary_sketches(spark, sketch_dir)
