"""Regex patterns for street addresses: a house number and a street name, in either order."""

import re

# Street types, grouped by position: after the name, compounded with the name, between the house
# number and the name, and before both.
_SUFFIX_STREET_TYPES = "Ave|Avenue|Blvd|Boulevard|Lane|Rd|Road|Street"
_COMPOUND_STREET_TYPES = "allee|gasse|strasse|straße|weg"
_INFIX_STREET_TYPES = "avenue|boulevard|impasse|rue"
_PREFIX_STREET_TYPES = "Avenida|Calle|Rua|проспект|ул|улица"

_CAPITAL = "[A-ZÀ-ÖØ-ÞЁА-Я]"
_SMALL = "[a-zß-öø-ÿа-яё]"
_WORD_PATTERN = f"{_CAPITAL}{_SMALL}{{1,30}}"
_NAME_PATTERN = f"{_WORD_PATTERN}(?:[ -]{_WORD_PATTERN}){{0,2}}"
_PARTICLE_PATTERN = "(?:(?:de la|de|del|des|du|da|do) |(?:de l|d)['’])?"
_HOUSE_NUMBER_PATTERN = "[1-9][0-9]{0,4}[A-Za-z]?"

STREET_PREFILTER_PATTERN = rf" (?:{_SUFFIX_STREET_TYPES})|(?:{_COMPOUND_STREET_TYPES}) [1-9]| (?:{_INFIX_STREET_TYPES}) |(?:{_PREFIX_STREET_TYPES})\.? "
STREET_PATTERNS = (
    # A number after "in" is more likely a year than a house number.
    rf"\b(?<!\b[Ii]n )({_HOUSE_NUMBER_PATTERN} {_NAME_PATTERN}) (?:{_SUFFIX_STREET_TYPES})\b",
    rf"\b({_WORD_PATTERN}(?:{_COMPOUND_STREET_TYPES}) {_HOUSE_NUMBER_PATTERN})\b",
    rf"\b({_HOUSE_NUMBER_PATTERN},? (?:{_INFIX_STREET_TYPES}) {_PARTICLE_PATTERN}{_NAME_PATTERN})\b",
    rf"\b(?:{_PREFIX_STREET_TYPES})\.? {_PARTICLE_PATTERN}({_NAME_PATTERN},? (?:д\. ?)?{_HOUSE_NUMBER_PATTERN})\b",
)
# Matches the identifying parts of an address.
NUMBER_OR_NAME_PATTERN = re.compile(
    rf"[0-9]+|{_CAPITAL}{_SMALL}+?(?=(?:{_COMPOUND_STREET_TYPES})?\b)"
)
