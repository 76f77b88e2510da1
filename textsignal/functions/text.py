"""Text cleaning, tokenization and n-grams."""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    concat,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

# Words are runs of ASCII letters and digits, and terms may also contain underscores. Java matches
# these predefined character classes faster than the equivalent bracket expressions.
WORD_CHARACTER = r"\p{Alnum}"
WORD_BREAK = r"\P{Alnum}"
TERM_CHARACTER = r"\w"
SENTENCE_TERMINATORS = ".!?\n"

# Characters stripped from classifier documents: all ASCII punctuation except the backtick. Two of
# them are replaced with spaces, and the rest are deleted.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_{|}~"
SPACED_PUNCTUATION = '!"'


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters and digits."""
    return _matches(text, f"{WORD_CHARACTER}+")


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, digits and underscores."""
    return _matches(text, f"{TERM_CHARACTER}+")


def tokenize_with_terminators(text: Column | str) -> Column:
    """Tokenize like ``terms``, keeping sentence terminators as separate tokens."""
    return _matches(text, f"{TERM_CHARACTER}+|[{SENTENCE_TERMINATORS}]")


def nullify_terminators(tokens: Column | str) -> Column:
    """Replace terminators from ``tokenize_with_terminators`` with nulls, for use in ``ngrams``."""
    return transform(
        tokens, lambda token: when(~token.isin(*SENTENCE_TERMINATORS), token)
    )


def ngrams(tokens: Column | str, *orders: int) -> Column:
    """Return the space-separated n-grams of ``tokens`` for each ``n`` in ``orders``.

    N-grams never span a null token. ``tokens`` is evaluated at every position, so pass a
    precomputed column rather than the expression that computes it.
    """

    def build_ngrams(n: int) -> Column:
        def build_ngram_at(token: Column, i: Column) -> Column:
            rest = [
                part
                for step in range(1, n)
                for part in (lit(" "), get(tokens, i + step))
            ]
            return concat(token, *rest)

        return transform(tokens, build_ngram_at)

    return array_compact(concat(*map(build_ngrams, orders)))


def strip_punctuation(text: Column | str) -> Column:
    """Strip ASCII punctuation for classifier input: ``don't a-b c!d`` becomes ``dont ab c d``."""
    for char in SPACED_PUNCTUATION:
        text = replace(text, lit(char), lit(" "))
    return regexp_replace(text, f"[{re.escape(PUNCTUATION)}]", "")


def contains_any_keyword(text: Column | str, keywords: Iterable[str]) -> Column:
    """Return whether text contains any of a few keywords as a literal substring, ignoring case."""
    lowercase_text = lower(text)
    conditions = [
        lowercase_text.contains(keyword.lower()) for keyword in keywords if keyword
    ]
    return reduce(operator.or_, conditions, lit(False))


def _matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(lower(text), lit(pattern), 0)
