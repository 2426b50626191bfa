"""Sentence-based license detection (German et al., 2010), without Python UDFs.

Sentences are normalized and mapped to the IDs of known license sentences. The sequence of IDs is
then matched against ordered rules. Everything runs as a single projection, with no shuffle.
"""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, as_column
from lexitally.llm.license_rules import (
    CATEGORIES,
    CUES,
    NEGATION_PATTERN,
    RULES,
    SENTENCE_PATTERNS,
    UNKNOWN_GRANT_PATTERN,
)

NO_LICENSE = "none"

# Sentences end at terminal punctuation (except the period in "v. 2.0") or at a line with no words.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[^\p{L}\d\n]*+\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect the licenses declared anywhere in each document and add the following columns.

    - ``sentence_ids``: IDs of the recognized license sentences, in order of appearance;
    - ``licenses``: the distinct matched licenses, in the same order, using SPDX identifiers where
      available. A grant of an unrecognized license is reported as ``Unknown``;
    - ``license_category``: the most restrictive of their ``CATEGORIES``, or ``none``.

    Matching ignores case, punctuation, line wrapping and comment markers. Rows are processed
    independently, regardless of ID. Null or empty text yields no licenses.
    """
    return (
        docs.withColumn("sentence_ids", sentence_ids("text"))
        .withColumn("licenses", matched_licenses("sentence_ids"))
        .withColumn("license_category", _strictest_category("licenses"))
    )


def keep_licensed(
    docs: DataFrame,
    categories: Collection[str] = (NO_LICENSE, "public_domain", "permissive"),
) -> DataFrame:
    """Filter ``docs`` to rows whose most restrictive license category is in ``categories``."""
    return docs.filter(
        _strictest_category(matched_licenses(sentence_ids("text"))).isin(*categories)
    )


def sentence_ids(text: ColumnOrName) -> Column:
    """Return the IDs of the license sentences in ``text``. A sentence naming two licenses yields both IDs."""
    sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(CUES)
    )
    non_negated = F.filter(
        F.transform(sentences, _normalise_sentence),
        lambda sentence: ~sentence.rlike(NEGATION_PATTERN),
    )
    return F.when(
        as_column(text).rlike(CUES),
        F.flatten(F.transform(non_negated, _match_sentence_ids)),
    ).otherwise(F.array())


def matched_licenses(identifiers: ColumnOrName) -> Column:
    """Apply ``RULES`` to an array of sentence IDs and return the distinct matching licenses."""
    sequence = F.array_join(identifiers, " ")
    for rule_index, rule in enumerate(RULES):
        sequence = F.regexp_replace(
            sequence, rf"\b(?:{rule.sentences})\b", f"[{rule_index}]"
        )
    license_names = F.lit([rule.license for rule in RULES])
    matched_indices = F.regexp_extract_all(sequence, F.lit(r"\[(\d+)\]"))
    return F.array_distinct(
        F.transform(matched_indices, lambda index: license_names[index.cast("int")])
    )


def _normalise_sentence(sentence: Column) -> Column:
    words = F.trim(F.regexp_replace(sentence, r"\P{Alnum}+", " "))
    lowercased = F.translate(words, string.ascii_uppercase, string.ascii_lowercase)
    return F.replace(lowercased, F.lit("licenc"), F.lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    matched_ids = F.concat_ws(
        " ",
        *(
            F.when(sentence.rlike(pattern), name)
            for name, pattern in SENTENCE_PATTERNS.items()
        ),
    )
    fallback = F.when(sentence.rlike(UNKNOWN_GRANT_PATTERN), "UNKNOWN").otherwise("")
    return F.regexp_extract_all(
        F.regexp_replace(matched_ids, "^$", fallback), F.lit(r"\w+"), 0
    )


def _strictest_category(licenses: ColumnOrName) -> Column:
    rank_by_license = {rule.license: CATEGORIES.index(rule.category) for rule in RULES}
    rank_map = F.map_from_arrays(
        F.lit(list(rank_by_license)), F.lit(list(rank_by_license.values()))
    )
    max_rank = F.array_max(F.transform(licenses, lambda name: rank_map[name]))
    return F.coalesce(F.get(F.lit(list(CATEGORIES)), max_rank), F.lit(NO_LICENSE))
