"""Deterministic generation of PII surrogates from a secret key. Runs in Python workers."""

import hmac
import string
import struct
from collections.abc import Callable, Sequence
from itertools import count

from lexitally.llm.person_names import NAME_KINDS, SURNAME, detect_script
from lexitally.llm.pii_entities import iban_remainder, luhn_remainder

# Collision limits before falling back from common given names to synthetic ones, and from a format to a longer one.
_MAX_COMMON_NAME_ATTEMPTS = 2
_MAX_FORMAT_PRESERVING_ATTEMPTS = 6

Chooser = Callable[[Sequence], object]


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Derive an entity's surrogate from a key. Each attempt produces an independent value.

    Names keep their script and gender. Other values keep their punctuation and character classes.
    Card numbers keep their network, IBANs their country and email addresses their top-level domain.
    Check digits and IP addresses are valid. Only late attempts depart from the format, one character
    at a time, so that an unused surrogate exists even when the format has few values left.
    """
    choose = _make_chooser(
        hmac.digest(key, f"{kind} {attempt} {value}".encode(), "sha256")
    )
    n_extra = max(0, attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1)
    if kind in NAME_KINDS:
        return _generate_name(choose, kind, value, attempt)
    if kind == "ipv4":
        octet_ranges = {1: range(1, 10), 2: range(10, 100), 3: range(100, 256)}
        return ".".join(
            str(choose(range(128 << n_extra) if n_extra else octet_ranges[len(part)]))
            for part in value.split(".")
        )
    if kind == "ipv6":
        widths = [len(group) for group in value.split(":")]
        groups = [
            f"{choose(range(16 ** (width - 1), 16**width)):x}" if width else ""
            for width in widths
        ]
        return ":".join(groups) + _randomize_preserving_format(choose, "0" * n_extra)
    if kind == "email":
        address, _, tld = value.rpartition(".")
        return f"{_randomize_preserving_format(choose, 'x' * n_extra + address)}.{tld}"
    if kind == "card":
        digits = value[0] + _randomize_preserving_format(
            choose, value[2:] + "0" * n_extra
        )
        return digits + str(-luhn_remainder(digits + "0") % 10)
    if kind == "iban":
        account = _randomize_preserving_format(choose, value[4:] + "0" * n_extra)
        return (
            f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        )
    if kind in ("phone", "ssn"):
        return choose("234578") + _randomize_preserving_format(
            choose, value[1:] + "0" * n_extra
        )
    is_hexadecimal = set(value) <= set(string.hexdigits)
    return _randomize_preserving_format(
        choose,
        value + "0" * n_extra,
        "abcdef" if is_hexadecimal else string.ascii_lowercase,
    )


def match_mention_format(mention: str, kind: str, replacement: str) -> str:
    """Format a surrogate to match the case and separators of the mention that it replaces."""
    if kind in NAME_KINDS:
        return replacement.upper() if mention.isupper() else replacement.capitalize()
    if kind in ("secret", "ipv4", "ipv6"):
        return (
            replacement.upper() if kind == "ipv6" and mention.isupper() else replacement
        )
    if kind == "email":
        aligned = zip(mention.rjust(len(replacement)), replacement)
        return "".join(new.upper() if old.isupper() else new for old, new in aligned)
    characters = iter(replacement)
    return "".join(
        next(characters) if old.isalnum() else old for old in mention
    ) + "".join(characters)


def _make_chooser(seed: bytes) -> Chooser:
    blocks = (
        hmac.digest(seed, counter.to_bytes(8, "little"), "sha512")
        for counter in count()
    )
    random_ints = (value for block in blocks for value in struct.unpack("<16I", block))
    return lambda options: options[next(random_ints) % len(options)]


def _randomize_preserving_format(
    choose: Chooser, template: str, ascii_letters: str = string.ascii_lowercase
) -> str:
    """Randomize digits and letters, preserving character class, case and script. Other characters are unchanged."""

    def randomize_character(character: str) -> str:
        if not character.isalpha():
            return choose(string.digits) if character.isdigit() else character
        script = detect_script(character)
        letter = choose(
            ascii_letters if character.isascii() else script.consonants + script.vowels
        )
        return letter.upper() if character.isupper() else letter

    return "".join(map(randomize_character, template))


def _generate_name(choose: Chooser, kind: str, name: str, attempt: int) -> str:
    script = detect_script(name)
    if kind in script.given_names and attempt < _MAX_COMMON_NAME_ATTEMPTS:
        return choose(script.given_names[kind])
    stem = "".join(
        choose(script.consonants) + choose(script.vowels)
        for _ in range(2 + attempt // 2)
    )
    if kind == SURNAME and name.endswith(script.female_surname_endings):
        return stem[:-1] + choose(script.female_surname_endings)
    return stem + choose(script.endings[kind])
