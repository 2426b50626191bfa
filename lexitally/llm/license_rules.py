"""Sentence patterns and matching rules for identifying license notices."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)

# Short names use explicit lookarounds because \b treats an underscore as a word character.
_LICENSE_WORDS = (
    r"licen[cs]|copyright|rights[\W_]++reserved|public[\W_]++domain|commons|cc[\W_]*+(?:by|0)"
    r"|permission|redistribut|advertising|endorse|misrepresented"
    r"|gpl|apache|bsd|(?<![a-z0-9])(?:mpl|isc)(?![a-z0-9])"
)
# Prefilter: only sentences containing one of these keywords are matched. To avoid false negatives,
# every alternative of every sentence pattern must contain one, regardless of punctuation.
CUES = rf"(?i){_LICENSE_WORDS}|later"

# A license must be granted, not merely mentioned. Sentences that negate the grant are skipped.
GRANT_PATTERN = r"(?:^license|\b(?:under|subject to|governed by|covered by|license identifier)) (?:\w++ ){0,14}?"
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|available|covered|in the public)\b"
UNKNOWN_GRANT_PATTERN = (
    rf"\blicensed under\b|\blicense identifier\b|{GRANT_PATTERN}license\b"
)


def _gnu_pattern(full_name: str, short_name: str, version: str) -> str:
    return rf"{GRANT_PATTERN}(?:{full_name} public license|\b{short_name})(?: (?:\w++ ){{0,10}}?version | ?v ?| ){version}\b"


def _creative_commons_pattern(terms: str, short_terms: str) -> str:
    name = rf"creative commons attribution{terms}|cc by{short_terms}"
    return rf"{GRANT_PATTERN}(?:{name})\b(?! (?:n[cd]|sa|non ?commercial|no ?deriv\w*|share ?alike)\b)"


_GPL_GENERAL_PATTERN = "(?<!lesser )(?<!library )(?<!affero )general"

# Patterns match normalized sentences: lowercased, with each run of punctuation and whitespace collapsed to one space.
SENTENCE_PATTERNS = {
    "MIT_PERMISSION": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_KEEP_NOTICE": r"the above copyright notice and this permission notice shall be included in all copies",
    "ISC_PERMISSION": r"permission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "ISC_KEEP_NOTICE": r"provided that the above copyright notice and this permission notice appear in all copies",
    "BSD_PERMISSION": r"redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": r"redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": r"all advertising materials mentioning features or use of this software must display",
    "BSD_NO_ENDORSEMENT": r"be used to endorse or promote products derived from this software without specific",
    "ZLIB_PERMISSION": r"permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": r"the origin of this software must not be misrepresented",
    "UNENCUMBERED": rf"free and unencumbered software released into the public domain|{GRANT_PATTERN}unlicense\b",
    "CC_ZERO": rf"{GRANT_PATTERN}(?:cc ?0|creative commons zero)\b",
    "PUBLIC_DOMAIN": r"\b(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain\b",
    "MIT": rf"{GRANT_PATTERN}mit(?: style)? license\b|(?:^license|license identifier|licensed under)(?: \w++){{0,5}}? mit\b",
    "ISC": rf"{GRANT_PATTERN}isc\b",
    "APACHE_2": rf"{GRANT_PATTERN}apache (?:software )?(?:license )?(?:version |v ?)?2\b",
    "BSD_3": rf"{GRANT_PATTERN}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "BSD_2": rf"{GRANT_PATTERN}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "MPL_2": rf"{GRANT_PATTERN}(?:mozilla public license|mpl) (?:version |v ?)?2\b",
    "AGPL_3": _gnu_pattern("affero general", "agpl", "3"),
    "LGPL_2_1": _gnu_pattern("lesser general", "lgpl", "2 1"),
    "LGPL_3": _gnu_pattern("lesser general", "lgpl", "3"),
    "GPL_2": _gnu_pattern(_GPL_GENERAL_PATTERN, "gpl", "2"),
    "GPL_3": _gnu_pattern(_GPL_GENERAL_PATTERN, "gpl", "3"),
    # "Or later" is common in prose, so match it only at the start of a sentence or alongside a license keyword.
    "OR_LATER": rf"\bany later version\b|^or later\b|^(?=.*\bor later\b).*(?:{_LICENSE_WORDS})",
    "CC_BY_NC_SA": _creative_commons_pattern(" non ?commercial share ?alike", " nc sa"),
    "CC_BY_NC_ND": _creative_commons_pattern(
        r" non ?commercial no ?deriv\w*+", " nc nd"
    ),
    "CC_BY_NC": _creative_commons_pattern(" non ?commercial", " nc"),
    "CC_BY_ND": _creative_commons_pattern(r" no ?deriv\w*+", " nd"),
    "CC_BY_SA": _creative_commons_pattern(" share ?alike", " sa"),
    "CC_BY": _creative_commons_pattern("", ""),
    "RIGHTS_RESERVED": r"\ball rights reserved\b",
    # Follow-up sentences that refer to "the License" are recognized but do not identify a license.
    "THE_LICENSE": r"\b(?:under|of|with|see) (?:the|this) license\b",
}


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of sentence IDs to a license and its category."""

    license: str
    category: str
    sentences: str


def _build_version_rules(
    name: str, sentence_id: str
) -> tuple[LicenseRule, LicenseRule]:
    return (
        LicenseRule(f"{name}-or-later", "copyleft", f"{sentence_id} OR_LATER"),
        LicenseRule(f"{name}-only", "copyleft", sentence_id),
    )


# Rules apply in order and consume the sentences they match, so longer notices must precede their prefixes.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_ADVERTISING",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "BSD_PERMISSION BSD_SOURCE BSD_BINARY BSD_NO_ENDORSEMENT|BSD_3",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "BSD_PERMISSION BSD_SOURCE BSD_BINARY|BSD_2"
    ),
    LicenseRule("MIT", "permissive", "MIT_PERMISSION MIT_KEEP_NOTICE|MIT"),
    LicenseRule("MIT-0", "permissive", "MIT_PERMISSION"),
    LicenseRule("ISC", "permissive", "ISC_PERMISSION ISC_KEEP_NOTICE|ISC"),
    LicenseRule("0BSD", "permissive", "ISC_PERMISSION"),
    LicenseRule("Zlib", "permissive", "ZLIB_PERMISSION ZLIB_ORIGIN"),
    LicenseRule("Apache-2.0", "permissive", "APACHE_2"),
    LicenseRule("MPL-2.0", "copyleft", "MPL_2"),
    *_build_version_rules("AGPL-3.0", "AGPL_3"),
    *_build_version_rules("LGPL-2.1", "LGPL_2_1"),
    *_build_version_rules("LGPL-3.0", "LGPL_3"),
    *_build_version_rules("GPL-2.0", "GPL_2"),
    *_build_version_rules("GPL-3.0", "GPL_3"),
    LicenseRule("CC-BY-NC-SA", "restricted", "CC_BY_NC_SA"),
    LicenseRule("CC-BY-NC-ND", "restricted", "CC_BY_NC_ND"),
    LicenseRule("CC-BY-NC", "restricted", "CC_BY_NC"),
    LicenseRule("CC-BY-ND", "restricted", "CC_BY_ND"),
    LicenseRule("CC-BY-SA", "copyleft", "CC_BY_SA"),
    LicenseRule("CC-BY", "permissive", "CC_BY"),
    LicenseRule(
        "Unlicense", "public_domain", "UNENCUMBERED PUBLIC_DOMAIN|UNENCUMBERED"
    ),
    LicenseRule("CC0-1.0", "public_domain", "CC_ZERO PUBLIC_DOMAIN|CC_ZERO"),
    LicenseRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenseRule("Unknown", "unknown", "UNKNOWN|BSD_PERMISSION|ZLIB_PERMISSION"),
    # Many open-source notices start with this phrase, so it counts only when no license immediately follows.
    LicenseRule(
        "All-Rights-Reserved", "proprietary", r"RIGHTS_RESERVED(?! \[| RIGHTS_RESERVED)"
    ),
)
