"""Lexicon-based sentiment scoring with predefined lists of positive and negative words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, coalesce, col, count

from textsignal.core.word_lists import Lexicon


def with_sentiment(df: DataFrame, words: Column, lexicon: Lexicon) -> DataFrame:
    """Add the counts ``words, positive_words, negative_words`` and a sentiment ``score``.

    The score is the positive count minus the negative count. A null array is treated as empty.
    """
    counts_df = df.withColumn("_words", coalesce(words, array()))
    counts_df = counts_df.withColumn("words", array_size("_words").cast("bigint"))
    counts_df = lexicon.positive.count(counts_df, "_words", "positive_words")
    counts_df = lexicon.negative.count(counts_df, "_words", "negative_words").drop(
        "_words"
    )
    return counts_df.withColumn("score", col("positive_words") - col("negative_words"))


def compute_mean_sentiment(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the mean ``score`` of each group as ``by..., sentiment``."""
    return scored_df.groupBy(*by).agg((F.sum("score") / count("*")).alias("sentiment"))
