"""Similarity search over daily headline word sets across all symbols, excluding stop words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import lag

from textsignal.core.joins import lookup_join
from textsignal.core.outputs import publish
from textsignal.operators import minhash
from textsignal.operators.headlines import (
    DAY_KEYS,
    build_headline_texts,
    extract_headline_words,
    with_day,
)
from textsignal.operators.nearest_days import day_labels
from textsignal.operators.similarity_join import prefix_candidates, find_similar_pairs
from textsignal.operators.word_sets import WordSets, build_set_pieces
from textsignal.sources.tables import load_stop_words, load_table, load_text_table

__all__ = [
    "similar_days_across_symbols",
    "lsh_similar_days",
    "lsh_nearest_day",
    "minhash_day_similarity",
]

# Jaccard similarity at which two days' headlines are considered near-duplicates.
HIGH_SIMILARITY_THRESHOLD = 0.6
# At or above this similarity, LSH finds the nearest neighbour with very high probability.
NEIGHBOUR_SIMILARITY_THRESHOLD = 0.5


def similar_days_across_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all similar test/training day pairs across symbols with an exact similarity join."""
    word_sets = _load_daily_word_sets(spark, data_dir)
    return find_similar_pairs(
        word_sets,
        prefix_candidates(word_sets, HIGH_SIMILARITY_THRESHOLD),
        HIGH_SIMILARITY_THRESHOLD,
    )


def lsh_similar_days(
    spark: SparkSession, data_dir: str, band_rows: int = minhash.BAND_ROWS
) -> DataFrame:
    """Find similar test/training day pairs with locality-sensitive hashing (LSH).

    The search is approximate, so rare false negatives are possible.
    """
    word_sets = _load_daily_word_sets(spark, data_dir)
    banding = minhash.LshBanding.for_threshold(HIGH_SIMILARITY_THRESHOLD, band_rows)
    candidates = minhash.band_candidates(word_sets, HIGH_SIMILARITY_THRESHOLD, banding)
    return find_similar_pairs(word_sets, candidates, HIGH_SIMILARITY_THRESHOLD).drop(
        "shared_words"
    )


def lsh_nearest_day(
    spark: SparkSession, data_dir: str, band_rows: int = minhash.BAND_ROWS
) -> DataFrame:
    """Predict each test day's label from its approximate nearest training day across symbols."""
    banding = minhash.LshBanding.for_threshold(
        NEIGHBOUR_SIMILARITY_THRESHOLD, band_rows
    )
    nearest = minhash.find_approximate_nearest(
        _load_daily_word_sets(spark, data_dir), NEIGHBOUR_SIMILARITY_THRESHOLD, banding
    )
    nearest = nearest.withColumnsRenamed({f"test_{key}": key for key in DAY_KEYS})
    join_keys = ["train_symbol", "train_day"]
    labels = day_labels(
        with_day(load_table(spark, data_dir, "daily_headlines")), ["symbol"]
    )
    predictions = lookup_join(
        nearest, labels.toDF(*join_keys, "prediction"), join_keys, "left"
    )
    return predictions.select(*nearest.columns, "prediction")


def minhash_day_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily MinHash signatures and estimate day-over-day Jaccard similarity per symbol."""
    set_pieces = build_set_pieces(
        _load_tokenised_texts(spark, data_dir), DAY_KEYS, "words"
    )
    signatures = publish(
        minhash.compute_signatures(set_pieces, DAY_KEYS), output_dir, "day_signatures"
    )
    symbol_window = Window.partitionBy("symbol").orderBy("day")
    lagged = signatures.withColumns(
        {
            f"previous_{name}": lag(name).over(symbol_window)
            for name in ("day", "signature")
        }
    )
    estimate = minhash.estimate_similarity("signature", "previous_signature").alias(
        "estimate"
    )
    return lagged.dropna(subset="previous_day").select(
        *DAY_KEYS, "previous_day", estimate
    )


def _load_daily_word_sets(spark: SparkSession, data_dir: str) -> WordSets:
    return WordSets(_load_tokenised_texts(spark, data_dir), DAY_KEYS, "words")


def _load_tokenised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    headlines = with_day(load_text_table(spark, data_dir, "daily_headlines"))
    texts = build_headline_texts(headlines, repeat_first=False)
    return load_stop_words(spark, data_dir).remove(
        texts, extract_headline_words(), "words"
    )
