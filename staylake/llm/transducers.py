"""Transducers that reverse common PII obfuscations and track character offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Maps Cyrillic and Greek homoglyphs, and Unicode dashes and full stops, to their ASCII equivalents.
_HOMOGLYPH_TABLE = str.maketrans(
    "аеіјкорсѕухАВЕІЈКМНОРСЅТХαινορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–—−。",
    "aeijkopcsyxABEIJKMHOPCSTXaivopuABEZHIKMNOPTYX------.",
)
# The names of the digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(_DIGITS)})"
_OPEN, _CLOSE = r"[\[({<] ?", r" ?[\])}>]"
_NON_LATIN_PATTERN = r"[^\x00-\x7fÀ-ɏ]"


class Edit(NamedTuple):
    """A replacement's span in the transducer output and the corresponding span in the input."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites the matches of a regex pattern."""

    pattern: str
    rewrite: Callable[[str], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that map its offsets back to the input."""
        edits = [Edit(0, 0, 0, 0)]

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match[0])
            if replacement != match[0]:
                start = match.start() + edits[-1].end - edits[-1].source_end
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return re.sub(self.pattern, replace, text), edits


def map_to_source_span(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Map a span in a transducer's output back to the corresponding span in its input."""

    def get_source_span(position: int) -> tuple[int, int]:
        edit = edits[bisect_right(edits, position, key=lambda edit: edit.start) - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        return (
            position - edit.end + edit.source_end,
            position - edit.end + edit.source_end + 1,
        )

    return get_source_span(start)[0], get_source_span(end - 1)[1]


def _normalise_character(character: str) -> str:
    """Drop invisible characters, and convert full-width or styled forms, Unicode digits and homoglyphs to ASCII."""
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalised = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPH_TABLE)
    return normalised if normalised.isascii() else character


def _word_to_digit(name: str) -> str:
    return _DIGITS.get(name.rstrip(" ,-").lower(), name)


HOMOGLYPHS = Transducer(_NON_LATIN_PATTERN, _normalise_character)
SPELLED_DIGITS = Transducer(
    rf"(?i)\b{_DIGIT_NAME_PATTERN}\b(?:,?[ -](?={_DIGIT_NAME_PATTERN}\b))?",
    _word_to_digit,
)
SPELLED_PLUS = Transducer(r"(?i)\bplus ?(?=[0-9])", lambda _: "+")
# A bare "at" is ordinary prose, as in "look at example.com", unless an obfuscated dot follows.
OBFUSCATED_AT = Transducer(
    rf"(?i) ?{_OPEN}(?:at|@){_CLOSE} ?| @ | at (?=[a-z0-9.-]++(?: dot | ?{_OPEN}dot))",
    lambda _: "@",
)
OBFUSCATED_DOT = Transducer(rf"(?i) ?{_OPEN}(?:dot|\.){_CLOSE} ?| dot ", lambda _: ".")

TRANSDUCERS = (HOMOGLYPHS, SPELLED_DIGITS, SPELLED_PLUS, OBFUSCATED_AT, OBFUSCATED_DOT)

# Prefilter: the transducers can only reveal PII in matching text. A spelled digit must be next to another digit.
OBFUSCATION_PATTERN = (
    rf"{_NON_LATIN_PATTERN}|(?i:{_OPEN}(?:at|@|dot|\.){_CLOSE}| @ | dot |plus ?[0-9]"
    rf"|\b{_DIGIT_NAME_PATTERN}[ ().,-]+(?:[0-9]|{_DIGIT_NAME_PATTERN}\b)|[0-9][ ().-]+{_DIGIT_NAME_PATTERN}\b)"
)
