"""Text templates: token sequences with typed placeholders for numbers, names and units.

A token is a run of letters, a number with its inner points and commas, a unit sign or an ideograph.
Case and all other characters are ignored. A token's kind is independent of its context, so a
passage has the same template wherever it is quoted.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textsignal.llm import arrays

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure, and words capitalised only at the start of a sentence.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen"""
UNIT_WORDS = """% $ € £ ¥ ° percent mm cm m km millimeter millimeters centimeter centimeters meter
    meters metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard
    yards mile miles mph mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds
    ton tons ml liter liters litre litres cup cups gallon gallons second seconds minute minutes
    hour hours day days week weeks month months year years cent cents dollar dollars euro euros
    yen degree degrees celsius fahrenheit watt watts volt volts"""
SENTENCE_OPENERS = """after all an and answer are as at before but by calculate can compute did do
    does each every find for from given he her his how if in is it its let no of on question she so
    solve suppose that the their then there these they this those to we what when where which while
    who why with you"""

_OTHER, _LETTER, _DIGIT, _ALONE, _POINT = range(5)
_UNIT_SIGNS = "%°"


class Tokens(NamedTuple):
    """A tokenized block of texts: case-folded token hashes, token kinds and per-text offsets."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def window_keys(self, width: int) -> Iterator[np.ndarray]:
        """Yield template hashes, then verbatim hashes, for sliding windows of ``width`` tokens.

        The verbatim key matches duplicates in which names have been lowercased.
        """
        placeholders = arrays.mix64(np.arange(UNIT + 1, dtype=np.uint64))[self.kinds]
        template = np.where(self.kinds == LITERAL, self.values, placeholders)
        yield arrays.hash_windows(template, width)
        yield arrays.hash_windows(self.values, width)


class Canonicaliser:
    """Tokenizes texts and classifies each token as a literal, number, name or unit."""

    def __init__(self) -> None:
        word_lists = {NUMBER: NUMBER_WORDS, UNIT: UNIT_WORDS, LITERAL: SENTENCE_OPENERS}
        lexicon = _tokenize_by_character_class(pa.array(word_lists.values()))
        order = np.argsort(lexicon.values)
        self._words = lexicon.values[order]
        self._kinds = np.repeat(list(word_lists), np.diff(lexicon.offsets))[order]
        self._may_be_listed = np.zeros(1 << 16, bool)
        self._may_be_listed[self._words.astype(np.uint16)] = True

    def tokens(self, texts: pa.Array) -> Tokens:
        """Tokenize and classify by lexicon, else digits as numbers and title case as names."""
        tokens = _tokenize_by_character_class(texts)
        candidates = np.flatnonzero(
            self._may_be_listed.take(tokens.values.astype(np.uint16))
        )
        indices = np.searchsorted(self._words, tokens.values[candidates]).clip(
            max=len(self._words) - 1
        )
        in_lexicon = self._words[indices] == tokens.values[candidates]
        tokens.kinds[candidates[in_lexicon]] = self._kinds[indices[in_lexicon]]
        return tokens


def _tokenize_by_character_class(texts: pa.Array) -> Tokens:
    # The German sharp s uppercases to "SS", so expand it for case-insensitive comparison.
    code_points, offsets = arrays.code_points(pc.replace_substring(texts, "ß", "ss"))
    classes = arrays.build_character_table(code_points, _classify_character).astype(
        np.uint8
    )[code_points]
    folded = arrays.build_character_table(
        code_points, lambda char: ord(char.casefold()[0])
    )[code_points]

    separators = np.flatnonzero(classes == _POINT)
    in_number = (classes[separators - 1] == _DIGIT) & (
        classes[separators + 1] == _DIGIT
    )
    classes[separators] = np.where(in_number, _DIGIT, _OTHER)
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == _ALONE)) + 1
    )
    is_token = classes[boundaries[:-1]] != _OTHER
    starts = boundaries[:-1][is_token]
    sizes = np.diff(boundaries)[is_token]

    is_name = (folded[starts] != code_points[starts]) & (
        folded[starts + 1] == code_points[starts + 1]
    )
    kinds = np.select(
        [classes[starts] == _DIGIT, is_name & (sizes > 1)], [NUMBER, NAME], LITERAL
    )
    hashes = arrays.hash_spans(folded.view(np.uint8), 4 * starts, 4 * sizes)
    return Tokens(hashes, kinds.astype(np.int8), np.searchsorted(starts, offsets))


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Sc" or character in _UNIT_SIGNS:
        return _ALONE
    if category[0] in "LM":
        return _ALONE if unicodedata.name(character, "").startswith("CJK") else _LETTER
    if category == "Nd":
        return _DIGIT
    return _POINT if character in ".," else _OTHER
