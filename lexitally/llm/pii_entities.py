"""Detect PII and credentials in text. Runs in Python workers."""

import ipaddress
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from lexitally.llm.person_names import (
    KIND_OF_GIVEN_NAME,
    NAME_KINDS,
    SURNAME,
    TITLES,
    UNGENDERED,
)

_TITLE = "|".join(TITLES)
_GIVEN_NAME = "|".join(name.capitalize() for name in KIND_OF_GIVEN_NAME)
_NAME = rf"(?!(?:{_TITLE})\b)\p{{Lu}}(?:['’]\p{{Lu}})?\p{{Ll}}\p{{L}}*+(?:-\p{{Lu}}\p{{L}}++)?"
_CASED = r"\p{Lu}\p{Ll}"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SECRET_WORD = r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)"

# A group named after the entity kind captures the span to replace, excluding country codes and key prefixes.
_PATTERNS = (
    rf"(?<![._%+-])[._%+-]*+(?P<email>[{_CASED}0-9._%+-]++@(?:[\p{{L}}0-9-]++\.)+[{_CASED}]{{2,}})",
    r"(?:AKIA|ASIA)(?P<secret>[0-9A-Z]{16})",
    r"(?:gh[pousr]_|xox[abpr]-|[sr]k_(?:live|test)_|sk-|AIza|Bearer )(?P<secret>[0-9A-Za-z_.-]{19,}[0-9A-Za-z])",
    rf"""{_SECRET_WORD}["']?[ \t]*+[=:][ \t]*+["'](?P<secret>[^\s"']{{6,}}+)(?=["'])""",
    rf"""{_SECRET_WORD}(?:=|[ \t]*+[=:][ \t]*+(?=[^\s0-9]{{0,64}}+[0-9]))(?P<secret>[^\s"'&,;()<>]{{5,}}[0-9A-Za-z])""",
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?)",
    r"(?<![0-9]\.)(?P<card>[2-6][0-9]{12,18}|[2-6][0-9]{3}(?:[ -][0-9]{4}){3}|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})",
    r"(?P<ssn>(?!000|666|9)[0-9]{3}-[0-9]{2}-[0-9]{4})",
    rf"(?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.[0-9])",
    r"(?<!:)(?P<ipv6>[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4})",
    r"(?:\+1[ .-]?)?(?P<phone>(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})",
    r"\+1[ .-]?(?P<phone>[0-9]{3} ?[0-9]{3}[ -]?[0-9]{4})",
    r"\+(?:[2-9][0-9]{0,2}[ .-]|7|[2-9][0-9])(?P<phone>\(?[0-9](?:[ .()-]{0,2}[0-9]){6,11})",
    rf"(?P<title>{_TITLE})\.? (?:(?P<given>{_NAME}) )?(?P<surname>{_NAME})",
    rf"(?=\p{{Lu}})(?P<given>{_GIVEN_NAME})(?: (?P<given>{_GIVEN_NAME}))?(?: \p{{Lu}}\.)? (?P<surname>{_NAME})",
)
# Word boundary checks only consider letters from scripts that separate words with spaces.
_WORD_CHARACTER = f"[{_CASED}0-9]"
_ENTITY_REGEX = regex.compile(
    rf"(?<!{_WORD_CHARACTER})(?:{'|'.join(_PATTERNS)})(?!{_WORD_CHARACTER})"
)
_CAPITALISED_WORD_REGEX = regex.compile(r"(?<!\w)\p{Lu}(?:['’-]\p{Lu}|\p{L})++")
# Any line with an entity matches this prefilter. Arrow finds the few candidate lines much faster than Python.
_PREFILTER_PATTERN = (
    rf"[0-9@=:_]|A[KS]IA|AIza|sk-|xox|Bearer |(?:{_TITLE})\.? |(?:{_GIVEN_NAME}) "
)


@dataclass(frozen=True, order=True)
class Mention:
    """An entity occurrence at ``text[start:end]``. All mentions of an entity share the same kind and canonical value."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the row index, text and sorted mentions for each text with mentions. Entities cannot span lines."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_candidate = pc.match_substring_regex(
        lines.flatten(), _PREFILTER_PATTERN
    ).to_numpy(zero_copy_only=False)
    row_offsets = lines.offsets.to_numpy()
    for row_index in np.unique(
        pc.list_parent_indices(lines).to_numpy()[is_candidate]
    ).tolist():
        text = texts[row_index].as_py()
        line_offsets = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
        candidate_lines = np.flatnonzero(
            is_candidate[row_offsets[row_index] : row_offsets[row_index + 1]]
        )
        matches = (
            match
            for i in candidate_lines
            for match in _ENTITY_REGEX.finditer(
                text, line_offsets[i], line_offsets[i + 1]
            )
        )
        if mentions := [
            mention for match in matches for mention in _extract_mentions(match)
        ]:
            yield row_index, text, _with_bare_names(text, mentions)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    return (
        sum(
            sum(divmod(int(digit) << position % 2, 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the IBAN checksum modulo 97, which is 1 when the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _extract_mentions(match: "regex.Match") -> Iterator[Mention]:
    if match["surname"]:
        for name, span in zip(match.captures("given"), match.spans("given")):
            kind = KIND_OF_GIVEN_NAME.get(
                name.lower(), TITLES.get(match["title"], UNGENDERED)
            )
            yield Mention(*span, kind, name.lower())
        yield Mention(*match.span("surname"), SURNAME, match["surname"].lower())
    elif value := _canonicalize(match.lastgroup, match[match.lastgroup]):
        yield Mention(*match.span(match.lastgroup), match.lastgroup, value)


def _canonicalize(kind: str, raw_value: str) -> str | None:
    """Return an entity's canonical value, or a falsy value if the match fails validation."""
    alphanumeric = "".join(filter(str.isalnum, raw_value))
    if kind == "card":
        return alphanumeric if luhn_remainder(alphanumeric) == 0 else None
    if kind == "iban":
        return alphanumeric if iban_remainder(alphanumeric) == 1 else None
    if kind == "ipv6":
        try:
            return str(ipaddress.IPv6Address(raw_value))
        except ValueError:
            return None
    return {"email": raw_value.lower(), "phone": alphanumeric, "ssn": alphanumeric}.get(
        kind, alphanumeric and raw_value
    )


def _with_bare_names(text: str, mentions: list[Mention]) -> list[Mention]:
    """Add standalone capitalized mentions of given names and surnames detected elsewhere in the text."""
    kind_by_name = {
        mention.value: mention.kind
        for mention in reversed(mentions)
        if mention.kind in NAME_KINDS
    }
    if not kind_by_name:
        return mentions
    gaps = zip(
        [0, *(mention.end for mention in mentions)],
        [*(mention.start for mention in mentions), len(text)],
    )
    words = (
        (word.span(), word[0].lower())
        for start, end in gaps
        for word in _CAPITALISED_WORD_REGEX.finditer(text, start, end)
    )
    return sorted(
        mentions
        + [
            Mention(*span, kind_by_name[name], name)
            for span, name in words
            if name in kind_by_name
        ]
    )
