"""Detect personal data (PII) and secrets in text using regex patterns, checksums and context."""

import ipaddress
import re
from collections.abc import Callable, Container, Iterator
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from crosstally.llm.names import (
    GIVEN_NAMES,
    GROUP_BY_NAME,
    PARTICLES,
    TITLES,
    stem_surname,
)
from crosstally.llm.streets import STREET_PREFILTER_PATTERN, STREET_PATTERNS

_TITLE_PATTERN = "|".join(TITLES)
_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_PHONE_LABEL_PATTERN = r"\b(?i:fax|mobile|phone|tel|telefon|telephone)[.: ]{1,3}"
# A text can only contain an entity if it matches that kind's prefilter, which is much cheaper to run.
_PREFILTER_PATTERNS = {
    "email": "@",
    "secret": "[=:_]|AKIA|ASIA|AIza|sk-|xox|eyJ|Bearer|PRIVATE KEY",
    "ipv4": r"\.[0-9]{1,3}\.[0-9]",
    "ipv6": ":",
    "mac": "[:-][0-9A-Fa-f]{2}[:-]",
    "iban": "[A-Z][0-9]{2}",
    "card": "[0-9]{4}[ -]?[0-9]{4}",
    "ssn": "-[0-9]{2}-|SSN",
    "phone": rf"\+[0-9]|[0-9]{{3}}[ .-][0-9]{{4}}|{_PHONE_LABEL_PATTERN}[(0-9]",
    "street": STREET_PREFILTER_PATTERN,
    "name": f"{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}",
}


class Mention(NamedTuple):
    """An entity at code points `start` to `end`. All its spellings share one normalised `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_checksum(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    reversed_digits = list(map(int, reversed(digits)))
    doubled = [sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]]
    return sum(reversed_digits[::2] + doubled) % 10


def iban_checksum(iban: str) -> int:
    """Compute the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _strip_non_alphanumeric(written: str) -> str:
    return "".join(filter(str.isalnum, written))


def _parse_card(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if luhn_checksum(_strip_non_alphanumeric(written)) == 0
        else None
    )


def _parse_iban(written: str) -> str | None:
    return (
        _strip_non_alphanumeric(written)
        if iban_checksum(_strip_non_alphanumeric(written)) == 1
        else None
    )


def _parse_ip_address(written: str) -> str | None:
    try:
        return str(ipaddress.ip_address(written))
    except ValueError:
        return None


def _parse_mac_address(written: str) -> str:
    return _strip_non_alphanumeric(written).lower()


def _parse_secret(written: str) -> str | None:
    """Reject purely alphabetic values: after a colon, they are more likely prose than passwords."""
    return None if written.isalpha() else written


def _parse_token(written: str) -> str | None:
    return written if any(map(str.isdigit, written)) else None


_SECRET_NAME_PATTERN = (
    r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
)
_SECRET_VALUE_PATTERN = r" ?[\"']?([^\s\"',;\0]{5,}\w)"
_PHONE_DIGITS_PATTERN = r"(\(?(?:[0-9]\)?[ .-]?){6,11}[0-9])\b"
# (entity kind, regex, parser for the first capture group). Earlier entries take precedence.
_DETECTOR_SPECS: list[tuple[str, str, Callable[[str], str | None]]] = [
    ("secret", r"PRIVATE KEY-----([A-Za-z0-9+/=\s]{32,})-----END", str),
    ("secret", r"://[^\s/:@]{0,64}:([^\s/?#@]{1,256})@", str),
    ("email", r"(?<![\w.+%-])([\w.+%-]+@(?:[\w-]+\.)+[^\W\d_]{2,})", str.lower),
    ("secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b", str),
    ("secret", r"\b(?:gh[oprsu]_|sk-|sk_live_)([A-Za-z0-9]{20,})", str),
    ("secret", r"\b(?:AIza|xox[abprs]-)([A-Za-z0-9_-]{20,})", str),
    ("secret", r"(?a)(?<![\w-])eyJ([\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})", str),
    ("secret", r"(?a)\bBearer ([\w.~+/-]{15,}\w)", _parse_token),
    ("secret", f"{_SECRET_NAME_PATTERN}={_SECRET_VALUE_PATTERN}", str),
    ("secret", f"{_SECRET_NAME_PATTERN}:{_SECRET_VALUE_PATTERN}", _parse_secret),
    (
        "ipv4",
        r"\b(?<!\d\.)((?:[0-9]{1,3}\.){3}[0-9]{1,3})\b(?!\.\d)",
        _parse_ip_address,
    ),
    (
        "ipv6",
        r"(?i)(?<![\w:])([0-9a-f]{4}(?:::?[0-9a-f]{1,4}){2,7})(?![\w:])",
        _parse_ip_address,
    ),
    (
        "mac",
        r"(?i)\b((?:[0-9a-f]{2}:){5}[0-9a-f]{2}|(?:[0-9a-f]{2}-){5}[0-9a-f]{2})\b",
        _parse_mac_address,
    ),
    (
        "iban",
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
        _parse_iban,
    ),
    ("card", r"\b(?<!\d\.)([2-6][0-9]{12,18}|[0-9]{16})\b", _parse_card),
    (
        "card",
        r"\b([2-6][0-9]{3}(?:(?:[ -][0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{5}))\b",
        _parse_card,
    ),
    (
        "card",
        r"\b(?i:card(?: number| no\.?)?)[:# ]{1,3}([0-9]{4}(?:[ -]?[0-9]{4}){3})\b",
        _strip_non_alphanumeric,
    ),
    (
        "ssn",
        r"\bSSN[:# ]{1,3}([0-9]{3} ?[0-9]{2} ?[0-9]{4})\b",
        _strip_non_alphanumeric,
    ),
    ("ssn", r"\b(?<!-)([0-9]{3}-[0-9]{2}-[0-9]{4})\b(?!-)", _strip_non_alphanumeric),
    (
        "phone",
        r"((?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})\b",
        _strip_non_alphanumeric,
    ),
    (
        "phone",
        r"(?<!\w)\+(?:\d{1,3}[ .-]|[17]|\d\d)" + _PHONE_DIGITS_PATTERN,
        _strip_non_alphanumeric,
    ),
    ("phone", _PHONE_LABEL_PATTERN + _PHONE_DIGITS_PATTERN, _strip_non_alphanumeric),
    (
        "phone",
        r"\b([2-9][0-9]{2} [2-9][0-9]{2}[ -][0-9]{4})\b",
        _strip_non_alphanumeric,
    ),
    *(("street", pattern, str) for pattern in STREET_PATTERNS),
]
_DETECTORS = [
    (kind, re.compile(pattern), parse) for kind, pattern, parse in _DETECTOR_SPECS
]

_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,3}+"
_UPPERCASE_NAME_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}{2,}+(?:-\p{Lu}++){0,3}+"
_ANY_NAME_PATTERN = regex.compile(rf"\b(?:{_NAME_PATTERN}|{_UPPERCASE_NAME_PATTERN})\b")
_PERSON_PATTERN = regex.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})\.? (?:(?:{_TITLE_PATTERN})\.? ){{0,3}}+(?:(?P<given>{_NAME_PATTERN}) )?"
    rf"|(?:(?P<given>{_GIVEN_NAME_PATTERN}) ){{1,3}})(?:\p{{Lu}}\. ?){{0,3}}+"
    rf"(?:(?P<particle>{'|'.join(PARTICLES)}) ){{0,2}}(?P<surname>{_NAME_PATTERN})\b"
)


def scan_texts(texts: pa.Array) -> Iterator[tuple[str, list[Mention]]]:
    """Yield each text with its mentions. Texts matching no prefilter skip decoding and are empty."""
    prefilter_masks = [
        pc.match_substring_regex(texts, pattern).to_pylist()
        for pattern in _PREFILTER_PATTERNS.values()
    ]
    for encoded, *prefilter_hits in zip(
        texts.cast(pa.large_binary()), *prefilter_masks
    ):
        text = encoded.as_py().decode(errors="replace") if any(prefilter_hits) else ""
        yield text, find_mentions(
            text, set(compress(_PREFILTER_PATTERNS, prefilter_hits))
        )


def find_mentions(
    text: str, kinds: Container[str] = _PREFILTER_PATTERNS.keys()
) -> list[Mention]:
    """Return the non-overlapping entity mentions in a text, sorted by position."""
    mentions = []
    for kind, pattern, parse in (
        detector for detector in _DETECTORS if detector[0] in kinds
    ):
        matches = list(_find_pattern_mentions(text, kind, pattern, parse))
        text = replace_mentions(
            text, matches, ["\0" * (end - start) for start, end, _, _ in matches]
        )
        mentions += matches
    return sorted([*mentions, *(_find_names(text) if "name" in kinds else ())])


def replace_mentions(
    text: str, mentions: list[Mention], replacements: list[str]
) -> str:
    """Replace each mention in the text. `mentions` must be sorted by position."""
    segments, position = [], 0
    for mention, replacement in zip(mentions, replacements):
        segments += [text[position : mention.start], replacement]
        position = mention.end
    return "".join([*segments, text[position:]])


def _find_pattern_mentions(
    text: str, kind: str, pattern: re.Pattern, parse: Callable
) -> Iterator[Mention]:
    """Yield a mention for each match of `pattern` that `parse` accepts.

    A rejected match may include adjacent text, such as a year before a card number or a word after
    an IBAN. It is retried with trailing words dropped, and then from a later start position.
    """
    position = 0
    while match := pattern.search(text, position):
        position = match.start(1) + 1
        while match and not (value := parse(match[1])):
            match = pattern.match(text, match.start(), text.rfind(" ", *match.span(1)))
        if match:
            yield Mention(*match.span(1), kind, value)
            position = match.end()


def _find_names(text: str) -> Iterator[Mention]:
    """Find names starting with a title or common given name, and all occurrences of their parts."""
    given_name_kinds, surname_stems = {}, set()
    for person_match in _PERSON_PATTERN.finditer(text):
        # The name before a particle may be a surname, as in "Madame Roux de Lyon".
        gender = None if person_match["particle"] else TITLES.get(person_match["title"])
        for name in map(str.lower, person_match.captures("given")):
            if name in GROUP_BY_NAME:
                given_name_kinds[name] = "common_name"
            elif gender:
                given_name_kinds[name] = f"{gender}_name"
            else:
                surname_stems.add(stem_surname(name))
        surname_stems.add(stem_surname(person_match["surname"].lower()))

    for match in _ANY_NAME_PATTERN.finditer(text) if surname_stems else ():
        name = match[0].lower()
        if name in given_name_kinds:
            yield Mention(*match.span(), given_name_kinds[name], name)
        elif (stem := stem_surname(name)) in surname_stems:
            yield Mention(
                match.start(), match.end() - (len(name) - len(stem)), "surname", stem
            )
