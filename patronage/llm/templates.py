"""Tokenise texts into templates, with numbers, names and units as typed slots."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from patronage.llm.arrays import (
    PackedTexts,
    SpanHasher,
    group_start_mask,
    groups,
    mix_hashes,
)

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Names and symbols of length, mass, volume, time and currency units. Names may take a plural "s".
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre pint gallon cup
    second minute hour day week month year cent dollar euro rupee degree
""".split()
UNIT_SYMBOLS = """
    mm cm m km inch inches foot feet ft mi mg g kg oz lb lbs ml l gal sec min hr hrs mph kph
    usd eur gbp yen percent celsius fahrenheit % ° $ € £ ¥
""".split()

# Words that are never treated as names, even when capitalised at the start of a sentence.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    he her his how if in is it its of on she suppose that the their then there these they this to
    was we were what when where which while who why with you
""".split()

_GAP, _LETTER, _DIGIT, _SINGLE = range(4)
_TABLE_SIZE = 0x32000
_LEXICON_BITS = 16


class Tokens(NamedTuple):
    """Parallel arrays of each token's text index, case-folded hash and type."""

    owners: np.ndarray
    values: np.ndarray
    types: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, with each slot replaced by a placeholder for its type."""
        placeholders = mix_hashes(np.arange(UNIT + 1, dtype=np.uint64))
        return np.where(self.types == LITERAL, self.values, placeholders[self.types])


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables for the character class and case-folded form of each code point."""

    def classify(character: str) -> int:
        category = unicodedata.category(character)
        is_wide_letter = (
            category == "Lo" and unicodedata.east_asian_width(character) == "W"
        )
        if is_wide_letter or category == "Sc" or character in "%°":
            return _SINGLE
        return _LETTER if category[0] in "LM" else _DIGIT if category == "Nd" else _GAP

    characters = list(map(chr, range(_TABLE_SIZE)))
    casefolded = [ord(character.casefold()[0]) for character in characters]
    return np.array(list(map(classify, characters)), np.uint8), np.array(
        casefolded, np.uint32
    )


def _scan_tokens(texts: Sequence[str]) -> Tokens:
    """Tokenise without the lexicon, tagging digits as numbers and capitalised words as names."""
    packed = PackedTexts.of_code_points([text.replace("ß", "ss") for text in texts])
    code_points = packed.symbols
    classes, casefolded = (
        table.take(code_points, mode="clip") for table in _build_character_tables()
    )
    between_digits = (
        np.flatnonzero((classes[:-2] == _DIGIT) & (classes[2:] == _DIGIT)) + 1
    )
    classes[
        between_digits[np.isin(code_points[between_digits], [ord("."), ord(",")])]
    ] = _DIGIT

    starts, ends = groups(group_start_mask(classes) | (classes == _SINGLE))
    token_indices = np.flatnonzero(classes[starts])
    starts = starts[token_indices]
    ends = ends[token_indices]
    is_capitalised = (code_points[starts] != casefolded[starts]) & (
        code_points[ends - 1] == casefolded[ends - 1]
    )
    types = np.where(classes[starts] == _DIGIT, NUMBER, is_capitalised * NAME)
    return Tokens(
        packed.owners(starts), SpanHasher(casefolded).between(starts, ends), types
    )


@cache
def _build_lexicon() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lexicon's sorted word hashes, their token types and a hash prefix filter."""
    units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]
    lexicon = _scan_tokens(
        [" ".join(words) for words in (SENTENCE_STARTERS, NUMBER_WORDS, units)]
    )
    order = np.argsort(lexicon.values)
    prefix_filter = np.zeros(1 << _LEXICON_BITS, bool)
    prefix_filter[lexicon.values >> (64 - _LEXICON_BITS)] = True
    return (
        lexicon.values[order],
        np.array([LITERAL, NUMBER, UNIT])[lexicon.owners[order]],
        prefix_filter,
    )


def tokenise(texts: Sequence[str]) -> Tokens:
    """Split texts into words, numbers, and single unit symbols and ideographs, dropping the rest."""
    tokens = _scan_tokens(texts)
    hashes, types, prefix_filter = _build_lexicon()
    candidates = np.flatnonzero(
        prefix_filter[(tokens.values >> (64 - _LEXICON_BITS)).view(np.int64)]
    )
    lexicon_indices = np.searchsorted(hashes, tokens.values[candidates]) % len(hashes)
    in_lexicon = hashes[lexicon_indices] == tokens.values[candidates]
    tokens.types[candidates[in_lexicon]] = types[lexicon_indices[in_lexicon]]
    return tokens
