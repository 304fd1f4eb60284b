"""Keyed PII surrogates that preserve the original value's type, format, script and gender."""

import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import count

from crosstally.llm.entities import iban_checksum, luhn_checksum
from crosstally.llm.names import (
    GIVEN_NAMES,
    GROUP_BY_NAME,
    LETTERS_BY_SCRIPT,
    detect_script,
)
from crosstally.llm.streets import NUMBER_OR_NAME_PATTERN

# After this many collisions, assume the format's value space is exhausted and lengthen surrogates.
MAX_FORMAT_PRESERVING_ATTEMPTS = 8

_NUMERIC_KINDS = ("card", "iban", "mac", "phone", "ssn")
_MIN_NAME_LENGTH = 5
# In North American phone numbers, neither the area code nor the exchange starts with 0 or 1.
_NANP_PHONE_PATTERN = re.compile("([2-9][0-9]{2}){2}[0-9]{4}")
# Each character's replacement comes from the first alphabet that contains the character.
_ALPHANUMERIC_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
_BASE32_ALPHABETS = ("234567", string.ascii_uppercase)

Choose = Callable[[Sequence], object]


@dataclass(frozen=True)
class SurrogateGenerator:
    """Generates surrogates from a secret key. They cannot be re-identified without the key."""

    key: bytes = field(repr=False)

    def draw(self, kind: str, value: str, attempt: int = 0) -> str:
        """Return the surrogate for an entity value. Each attempt gives an independent result."""
        choose = self._chooser(kind, attempt, value)
        extra_length = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
        padded = value + "2" * extra_length
        match kind:
            case "email":
                local_part, _, host = value.rpartition("@")
                domain, _, tld = host.rpartition(".")
                new_domain = _substitute(domain, self._chooser("domain", 0, host))
                return f"{_substitute(local_part + 'a' * extra_length, choose)}@{new_domain}.{tld}"
            case "card":
                body = value[0] + _substitute(padded[2:], choose)
                return f"{body}{-luhn_checksum(body + '0') % 10}"
            case "iban":
                country = value[:2]
                account = _substitute(padded[4:], choose)
                return f"{country}{98 - iban_checksum(f'{country}00{account}'):02}{account}"
            case "phone" if _NANP_PHONE_PATTERN.fullmatch(value):
                area_code, exchange = (
                    choose("2345678") + _substitute("00", choose) for _ in range(2)
                )
                return area_code + exchange + _substitute(padded[6:], choose)
            case "phone" | "ssn":
                return choose("0" if value[0] == "0" else "234578") + _substitute(
                    padded[1:], choose
                )
            case "ipv4":
                ranges_by_width = {
                    1: range(1, 10),
                    2: range(10, 100),
                    3: range(100, 224),
                }
                octet_ranges = [
                    ranges_by_width[3 if extra_length else len(octet)]
                    for octet in value.split(".")
                ]
                extra_digits = _substitute(
                    "0" * (extra_length // MAX_FORMAT_PRESERVING_ATTEMPTS), choose
                )
                return (
                    ".".join(str(choose(options)) for options in octet_ranges)
                    + extra_digits
                )
            case "ipv6":
                return re.sub(r"\w", lambda _: choose("123456789abcdef"), padded)
            case "mac":
                return _substitute(padded, choose, _HEX_ALPHABETS)
            case "street":
                return NUMBER_OR_NAME_PATTERN.sub(
                    lambda m: _generate_address_part(m[0], extra_length, choose), value
                )
            case "secret":
                encodings = _HEX_ALPHABETS, _BASE32_ALPHABETS
                matching = (
                    alphabets
                    for alphabets in encodings
                    if set(value) <= set("".join(alphabets))
                )
                return _substitute(
                    padded, choose, next(matching, _ALPHANUMERIC_ALPHABETS)
                )
            case "common_name":
                return self._next_given_name(value)
            case _:
                return _generate_name(
                    value + value[-1] * extra_length, kind.removesuffix("_name"), choose
                )

    def _next_given_name(self, name: str) -> str:
        """Return the next name of the same script and gender. A keyed cycle prevents collisions."""
        group = [given_name.lower() for given_name in GIVEN_NAMES[GROUP_BY_NAME[name]]]
        group.sort(
            key=lambda given_name: hmac.digest(self.key, given_name.encode(), "sha256")
        )
        return group[(group.index(name) + 1) % len(group)]

    def _chooser(self, kind: str, attempt: int, value: str) -> Choose:
        seed = hmac.digest(self.key, f"{kind} {attempt} {value}".encode(), "sha256")
        counter = count()

        def choose(options: Sequence) -> object:
            digest = hmac.digest(seed, str(next(counter)).encode(), "sha256")
            return options[int.from_bytes(digest, "big") % len(options)]

        return choose


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the digit grouping or capitalization of the original mention."""
    if kind in _NUMERIC_KINDS:
        surrogate_chars = iter(surrogate.upper() if mention.isupper() else surrogate)
        return "".join(
            [next(surrogate_chars) if old.isalnum() else old for old in mention]
            + list(surrogate_chars)
        )
    if kind in ("secret", "street"):
        return surrogate
    if mention.isupper():
        return surrogate.upper()
    if kind == "email":
        pairs = zip(mention.ljust(len(surrogate)), surrogate)
        return "".join(new.upper() if old.isupper() else new for old, new in pairs)
    return surrogate.capitalize() if mention[0].isupper() else surrogate


def _substitute(
    value: str, choose: Choose, alphabets: Sequence[str] = _ALPHANUMERIC_ALPHABETS
) -> str:
    def get_alphabet(character: str) -> Sequence[str]:
        if not character.isalnum():
            return character
        return next(
            (alphabet for alphabet in alphabets if character in alphabet), None
        ) or _get_similar_letters(character)

    return "".join(choose(get_alphabet(character)) for character in value)


def _get_similar_letters(letter: str) -> list[str]:
    """Return nearby Unicode letters with the same script and case as `letter`."""
    range_start = ord(letter) // 16 * 16
    properties = unicodedata.category(letter), detect_script(letter)
    nearby = map(chr, range(range_start, range_start + 16))
    return [
        other
        for other in nearby
        if (unicodedata.category(other), detect_script(other)) == properties
    ]


def _generate_address_part(original: str, extra_length: int, choose: Choose) -> str:
    if original.isdigit():
        return choose("123456789") + _substitute(
            original[1:] + "0" * extra_length, choose
        )
    return _generate_name(original.lower(), "", choose).capitalize()


def _generate_name(name: str, gender: str, choose: Choose) -> str:
    if detect_script(name[0]) not in LETTERS_BY_SCRIPT:
        return _substitute(name, choose)
    consonants, vowels, endings = LETTERS_BY_SCRIPT[detect_script(name[0])]
    length = max(len(name), _MIN_NAME_LENGTH)
    while True:
        alphabets = (
            vowels if from_end % 2 else consonants
            for from_end in reversed(range(length))
        )
        candidate = "".join(map(choose, alphabets)) + endings.get(gender, "")
        if candidate not in GROUP_BY_NAME:
            return candidate
