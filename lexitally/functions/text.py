"""Column functions for splitting text into lines, tokens and words.

The library uses two tokenization rules. Both treat every code point other than an
ASCII letter or digit as a delimiter, and fold case only after splitting, so
that a letter such as ``ß`` is never converted to ASCII.

*Tokens* are the substrings between delimiters, including empty strings except at
the end of a line. *Words* are the non-empty tokens.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexitally.functions.columns import ColumnOrName, as_column

CaseFold = Callable[[Column], Column]

# In Java, \p{Alnum} matches the ASCII letters and digits, [a-zA-Z0-9].
_LETTER_OR_DIGIT = r"\p{Alnum}"
_DELIMITER_OTHER_THAN_SPACE = r"[^\p{Alnum} ]"
_ALL_DIGIT_WORD = r"(?<!\p{Alnum})\d++(?!\p{Alpha})"
_UNICODE_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def keep_case(text: Column) -> Column:
    """Return the text unchanged, as a no-op alternative to ``F.lower`` and ``F.upper``."""
    return text


def split_tokens(line: ColumnOrName, fold: CaseFold = keep_case) -> Column:
    """Split a line into tokens: ``' a, B!!'`` becomes ``['', 'a', '', 'B']``.

    An empty line yields one empty token. A null or delimiter-only line yields no tokens.
    """
    line = as_column(line)
    has_tokens = (line == "") | line.rlike(_LETTER_OR_DIGIT)
    tokens = F.split(fold(F.rtrim(_delimiters_to_spaces(line))), " ")
    return F.when(has_tokens, tokens).otherwise(F.array())


def split_words(text: ColumnOrName, fold: CaseFold = F.lower) -> Column:
    """Split text into maximal runs of ASCII letters and digits. Null input returns null."""
    return F.array_remove(F.split(fold(_delimiters_to_spaces(text)), " "), "")


def split_numbers(text: ColumnOrName) -> Column:
    """Extract digit-only words as strings."""
    return F.regexp_extract_all(text, F.lit(_ALL_DIGIT_WORD), 0)


def split_unicode_words(text: ColumnOrName) -> Column:
    """Extract maximal runs of Unicode letters, marks and decimal digits, preserving case."""
    return F.regexp_extract_all(text, F.lit(_UNICODE_WORD), 0)


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines, as if it were read from a file.

    LF, CR and CRLF are all line terminators, and an unterminated final line is included.
    Null or empty input returns an empty array.
    """
    text = as_column(text)
    body = (
        F.when(text.endswith("\r\n"), F.left(text, F.length(text) - 2))
        .when(
            text.endswith("\n") | text.endswith("\r"), F.left(text, F.length(text) - 1)
        )
        .otherwise(text)
    )
    for line_end in ("\r\n", "\r"):
        body = F.replace(body, F.lit(line_end), F.lit("\n"))
    return F.when(text != "", F.split(body, "\n")).otherwise(F.array())


def phrase_at(words: ColumnOrName, start: ColumnOrName, length: int) -> Column:
    """Return the space-separated n-gram of ``length`` words at zero-based index ``start``.

    Out-of-bounds positions are skipped.
    """
    # Inside a lambda, slice would copy the whole array for every phrase.
    return F.concat_ws(
        " ", *(F.get(words, as_column(start) + offset) for offset in range(length))
    )


def has_line_break(text: ColumnOrName) -> Column:
    """Return true if the text contains a CR or LF and so cannot be written as a single line."""
    return as_column(text).contains("\n") | as_column(text).contains("\r")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return _fold_ascii(text, F.lower, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return _fold_ascii(text, F.upper, string.ascii_lowercase, string.ascii_uppercase)


def unicode_lower(text: ColumnOrName) -> Column:
    """Lowercase using Unicode's default case mapping. Plain ``lower`` depends on the JVM locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def _fold_ascii(
    text: ColumnOrName, fold: CaseFold, from_chars: str, to_chars: str
) -> Column:
    # translate is slow, so use it only for text containing non-ASCII characters.
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, fold(as_column(text))).otherwise(
        F.translate(text, from_chars, to_chars)
    )


def _delimiters_to_spaces(text: ColumnOrName) -> Column:
    # The result is pure ASCII with a single delimiter character, so case folding and
    # splitting both take the JVM's fast paths.
    return F.regexp_replace(text, _DELIMITER_OTHER_THAN_SPACE, " ")
