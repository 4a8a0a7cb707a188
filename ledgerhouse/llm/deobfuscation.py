"""Normalise obfuscated addresses and numbers while tracking character offsets into the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from operator import itemgetter

# Cyrillic, Greek and punctuation homoglyphs, each paired with their ASCII equivalents.
_HOMOGLYPH_ALPHABETS = [
    ("асԁеһіјӏорѕхуАВСЕНІЈКМОРЅТХУ", "acdehijlopsxyABCEHIJKMOPSTXY"),
    ("αϲικορυνχΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "acikopuvxABEHIKMNOPTXYZ"),
    ("。｡·−", "...-"),
]
_HOMOGLYPH_TO_ASCII = {
    homoglyph: ascii_char
    for alphabets in _HOMOGLYPH_ALPHABETS
    for homoglyph, ascii_char in zip(*alphabets, strict=True)
}

# The digits 0 to 9 and the symbols "@" and ".", spelled out in English, German, French and Spanish.
_DIGIT_WORDS = [
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
]
_AT_WORDS = "at|arobase|arroba"
_DOT_WORDS = "dot|punkt|point|punto"

_WORD_TO_DIGIT = {
    word: str(digit)
    for words in _DIGIT_WORDS
    for digit, word in enumerate(words.split())
} | {"oh": "0"}
_DIGIT_WORD = "|".join(sorted(_WORD_TO_DIGIT, key=len, reverse=True))
_NUMBER_PART = rf"(?:{_DIGIT_WORD}|[0-9]+)"
_NUMBER_SEPARATOR = rf"(?: (?:{_DOT_WORDS}) |[ ().-]{{1,3}})"
_DOMAIN_LABEL = "[a-z0-9-]{1,63}"
_SPELLED_DOT = rf" (?:{_DOT_WORDS}) "
_ANY_DOT = rf"(?:{_SPELLED_DOT}|\.)"


@dataclass(frozen=True)
class Transducer:
    """A rewrite rule that applies `replacement` to each match of `target` within a match of `context`.

    `hint` is an RE2 prefilter that matches every text the rule would change, so Arrow can skip the rest in bulk.
    """

    hint: str
    context: re.Pattern
    target: re.Pattern
    replacement: Callable[[str], str]


@dataclass
class RewrittenText:
    """A text with the edits from each rewrite pass, stored as (new start, new end, old start, old end)."""

    text: str
    _passes: list[list[tuple[int, int, int, int]]] = field(default_factory=list)

    def apply(self, transducer: Transducer) -> None:
        """Apply `transducer` to the text and record its edits."""
        parts, edits, cursor, length_delta = [], [], 0, 0
        for context in transducer.context.finditer(self.text):
            for match in transducer.target.finditer(self.text, *context.span()):
                replacement = transducer.replacement(match[0])
                if replacement != match[0]:
                    parts += [self.text[cursor : match.start()], replacement]
                    edits.append(
                        (
                            match.start() + length_delta,
                            match.start() + length_delta + len(replacement),
                            *match.span(),
                        )
                    )
                    cursor = match.end()
                    length_delta = length_delta + len(replacement) - len(match[0])
        if edits:
            self.text = "".join([*parts, self.text[cursor:]])
            self._passes.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of the rewritten text back to its span in the original text."""
        for edits in reversed(self._passes):
            start = _map_to_source_span(edits, start)[0]
            end = _map_to_source_span(edits, end - 1)[1]
        return start, end


def _map_to_source_span(
    edits: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    next_edit_idx = bisect_right(edits, position, key=itemgetter(0))
    _, new_end, old_start, old_end = (
        edits[next_edit_idx - 1] if next_edit_idx else (0, 0, 0, 0)
    )
    if position < new_end:
        return old_start, old_end
    return position + old_end - new_end, position + old_end - new_end + 1


@lru_cache(maxsize=2**16)
def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if character in _HOMOGLYPH_TO_ASCII:
        return _HOMOGLYPH_TO_ASCII[character]
    if category == "Nd":
        return str(unicodedata.digit(character))
    nfkc_form = unicodedata.normalize("NFKC", character)
    replacement = {"Cf": "", "Mn": "", "Me": "", "Pd": "-", "Zs": " "}.get(
        category, nfkc_form
    )
    return replacement if replacement.isascii() else character


def _normalise_symbol(disguise: str) -> str:
    return "@" if re.search(f"(?i)@|{_AT_WORDS}", disguise) else "."


def _normalise_number_word(word: str) -> str:
    return (
        "."
        if word.startswith(" ")
        else "+" if word.endswith(" ") else _WORD_TO_DIGIT.get(word.lower(), word)
    )


def _letter_to_digit(letter: str) -> str:
    return "0" if letter in "Oo" else "1"


# Accented Latin letters are preserved. Invisible characters and combining marks are removed.
HOMOGLYPHS = Transducer(
    hint=r"[^\x00-\x7f\x{c0}-\x{ff}]",
    context=re.compile(r"[^\x00-\x7f\xc0-\xff]+"),
    target=re.compile("."),
    replacement=_normalise_character,
)

_BRACKETED_SYMBOL = rf"[(\[{{<] ?(?:{_AT_WORDS}|{_DOT_WORDS}|[@.]) ?[)\]}}>]"
BRACKETED_SYMBOLS = Transducer(
    hint=f"(?i){_BRACKETED_SYMBOL}",
    context=re.compile(f"(?i) ?{_BRACKETED_SYMBOL} ?"),
    target=re.compile(".+"),
    replacement=_normalise_symbol,
)

# Convert O, l and I to digits in words that are otherwise numeric.
LETTERS_FOR_DIGITS = Transducer(
    hint="[0-9][OoIl]|[OoIl][0-9]",
    context=re.compile(r"\b[OoIl]*[0-9][0-9OoIl]*\b"),
    target=re.compile("[OoIl]"),
    replacement=_letter_to_digit,
)

# Require a run of at least four number parts, so prose such as "one or two" is left unchanged.
SPELLED_NUMBERS = Transducer(
    hint=rf"(?i){_NUMBER_PART}(?:{_NUMBER_SEPARATOR}{_NUMBER_PART}){{3}}",
    context=re.compile(
        rf"(?i)\b(?:plus )?{_NUMBER_PART}(?:{_NUMBER_SEPARATOR}{_NUMBER_PART}){{3,}}\b"
    ),
    target=re.compile(rf"(?i)plus |{_SPELLED_DOT}|{_DIGIT_WORD}"),
    replacement=_normalise_number_word,
)

# An IP address spelled out digit by digit, leaving spaces within its octets.
_SPACED_IP_OCTETS = r"[0-9](?: [0-9]){0,2}(?:\.[0-9](?: [0-9]){0,2}){3}"
SPACED_IP_DIGITS = Transducer(
    hint=_SPACED_IP_OCTETS,
    context=re.compile(rf"\b(?!(?:[0-9]\.){{3}}){_SPACED_IP_OCTETS}\b"),
    target=re.compile("[0-9] "),
    replacement=str.strip,
)

# Delimit a card number or IP address that is one space from another number, so the two are not parsed as one.
_CARD_OR_IP_NUMBER = r"(?:[0-9]{14}|[0-9]{1,3}(?:\.[0-9]{1,3}){3})"
ADJOINING_NUMBERS = Transducer(
    hint=rf"[0-9]\.? {_CARD_OR_IP_NUMBER}|[0-9]{{14}} [0-9]",
    context=re.compile(
        rf"(?<=[0-9])\.? (?={_CARD_OR_IP_NUMBER})|(?<=[0-9]{{14}}) (?=[0-9])"
    ),
    target=re.compile(" "),
    replacement=lambda _: ";",
)

# "At" is also an ordinary word, as in "sold at example.com". Treat it as "@" only after a local part containing a
# digit, dot or underscore, or before a domain with spelled-out dots, and only with a short top-level domain.
_EMAIL_LOCAL_PART = (
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}(?:{_SPELLED_DOT}[\w%+-]{{1,64}}){{0,4}}"
)
_DISTINCTIVE_LOCAL_PART = (
    r"(?<![\w.%+-])[a-z]{1,64}(?:[0-9_]|\.\w)(?:[\w.%+-]{0,64}\w)?"
)
_DOMAIN = rf"{_DOMAIN_LABEL}(?:{_ANY_DOT}{_DOMAIN_LABEL}){{0,8}}{_ANY_DOT}(?:[a-z]{{2}}|com|org|net|edu|gov|biz|info)(?![\w@-])"
_SPELLED_DOMAIN_LOOKAHEAD = rf"(?={_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL}){{0,8}}{_SPELLED_DOT})(?!(?<= at )\w+ point )"
SPELLED_EMAILS = Transducer(
    hint=rf"(?i) @|@ |@[a-z0-9.-]+{_SPELLED_DOT}|{_SPELLED_DOT}\S+@| (?:{_AT_WORDS}) [a-z0-9-]+{_ANY_DOT}[a-z0-9-]",
    context=re.compile(
        rf"(?i)(?:{_EMAIL_LOCAL_PART}(?: ?@ ?| (?:{_AT_WORDS}) {_SPELLED_DOMAIN_LOOKAHEAD})|{_DISTINCTIVE_LOCAL_PART} (?:{_AT_WORDS}) ){_DOMAIN}"
    ),
    target=re.compile(rf"(?i) ?@ ?| (?:{_AT_WORDS}) |{_SPELLED_DOT}"),
    replacement=_normalise_symbol,
)

TRANSDUCERS = (
    HOMOGLYPHS,
    BRACKETED_SYMBOLS,
    LETTERS_FOR_DIGITS,
    SPELLED_NUMBERS,
    SPACED_IP_DIGITS,
    ADJOINING_NUMBERS,
    SPELLED_EMAILS,
)
