"""Word lists, such as stop words and lexicons, for filtering and counting tokens."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    call_function,
    collect_list,
    explode,
    expr,
    lower,
    monotonically_increasing_id,
)

from textsignal.core.joins import Lookup
from textsignal.core.storage import materialize
from textsignal.functions.text import TERM_CHARACTER

# Lists up to this size are inlined in the query plan as a hash set. Larger lists use a join.
MAX_INLINED_WORDS = 20_000

_TOKEN_PATTERN = re.compile(f"{TERM_CHARACTER}+", re.ASCII)


class WordCollection(ABC):
    """A list of lowercase words. Entries that are not valid tokens, like ``don't``, are ignored."""

    def remove(self, df: DataFrame, tokens: Column | str, output_col: str) -> DataFrame:
        """Add ``output_col`` containing the token array with this collection's words removed."""
        return self._filtered(df, tokens, output_col, "NOT")

    def count(self, df: DataFrame, tokens: Column | str, output_col: str) -> DataFrame:
        """Add ``output_col`` containing the number of tokens found in this collection."""
        matched_df = self._filtered(df, tokens, output_col, "")
        return matched_df.withColumn(output_col, array_size(output_col).cast("bigint"))

    def _filtered(
        self, df: DataFrame, tokens: Column | str, output_col: str, negation: str
    ) -> DataFrame:
        prepared_df, predicate = self._membership(df, tokens)
        filtered = call_function(
            "filter", tokens, expr(f"token -> {negation} ({predicate})")
        )
        return prepared_df.withColumn(output_col, filtered).drop("_row", "_listed")

    @abstractmethod
    def _membership(self, df: DataFrame, tokens: Column | str) -> tuple[DataFrame, str]:
        """Return ``df`` with any helper columns, and a SQL membership predicate for ``token``."""


class WordList(WordCollection):
    """A small word list that is inlined in the query plan, so matching needs no shuffle."""

    def __init__(self, entries: Iterable[str]):
        self.words = frozenset(
            filter(_TOKEN_PATTERN.fullmatch, map(str.lower, entries))
        )

    def _membership(self, df: DataFrame, tokens: Column | str) -> tuple[DataFrame, str]:
        # One SQL fragment becomes a hash set in the plan; ``isin`` would cost a JVM call per word.
        literals = ", ".join(f"'{word}'" for word in sorted(self.words))
        return df, f"token IN ({literals})" if self.words else "false"


class WordTable(WordCollection):
    """A word list of any size, matched by joining to a DataFrame of distinct ``word`` values."""

    def __init__(self, words: DataFrame):
        self._words = Lookup(words, ["word"])

    def _membership(self, df: DataFrame, tokens: Column | str) -> tuple[DataFrame, str]:
        indexed_df = materialize(df.withColumn("_row", monotonically_increasing_id()))
        tokens_df = indexed_df.select(
            "_row", explode(array_distinct(tokens)).alias("word")
        )
        matches = self._words.join(tokens_df, "left_semi").groupBy("_row")
        joined_df = indexed_df.join(
            matches.agg(collect_list("word").alias("_listed")), "_row", "left"
        )
        return joined_df, "coalesce(array_contains(_listed, token), false)"


class Lexicon(NamedTuple):
    """Predefined positive and negative words. A word may be on both lists."""

    positive: WordCollection
    negative: WordCollection


def build_word_collection(df: DataFrame) -> WordCollection:
    """Build a word collection from the distinct values of the ``word`` column."""
    word = lower("word")
    valid_df = df.filter(word.rlike(rf"\A{_TOKEN_PATTERN.pattern}\z")).select(
        word.alias("word")
    )
    for candidate_df in (valid_df, valid_df.distinct()):
        if len(rows := candidate_df.take(MAX_INLINED_WORDS + 1)) <= MAX_INLINED_WORDS:
            return WordList(row.word for row in rows)
    return WordTable(valid_df.distinct())
