"""The nearest-day predictor: its vocabulary, word sets, predictions and tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    lit,
    sort_array,
)

from textsignal.core.ordering import with_row_index
from textsignal.core.outputs import publish
from textsignal.core.session import run_concurrently
from textsignal.core.storage import checkpoint, repartition_by_input_size
from textsignal.operators import nearest_days as predictor
from textsignal.operators.corpus import tokenize_comments
from textsignal.operators.headlines import DAY_KEYS, tokenize_headlines
from textsignal.operators.jaccard import find_most_similar, compute_similarity_matrix
from textsignal.operators.word_scores import fit_and_predict
from textsignal.plans.inputs import (
    load_headline_texts,
    load_headline_tokens,
    load_index_comments,
)

__all__ = [
    "jaccard_vocabulary",
    "day_word_sets",
    "jaccard_day_pairs",
    "nearest_day_predictions",
    "nearest_days_vote",
    "nearest_day_threshold_sweep",
    "nearest_post_day",
    "predictor_agreement",
]

SWEPT_MIN_COUNTS = (25, 50, 100, 200)

_BY_SYMBOL = ("symbol",)


def jaccard_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the word-set vocabulary of frequent up-day words, indexed alphabetically from 1."""
    vocabulary = predictor.fit_up_day_vocabulary(load_headline_tokens(spark, data_dir))
    indexed = with_row_index(vocabulary, ["word"], "word_index")
    indexed = indexed.withColumn("word_index", col("word_index") + 1)
    return publish(indexed, output_dir, "set_vocabulary")


def day_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted vocabulary words found in the headlines for each symbol and day."""
    tokens = load_headline_tokens(spark, data_dir)
    vocabulary = predictor.build_vocabulary_lookup(
        predictor.fit_up_day_vocabulary(tokens)
    )
    words = sort_array(flatten(collect_list("words")))
    return (
        predictor.day_sets(tokens, vocabulary, _BY_SYMBOL)
        .groupBy(*DAY_KEYS, "split")
        .agg(
            F.sum(array_size("words")).alias("set_size"),
            concat_ws(" ", words).alias("words"),
        )
    )


def jaccard_day_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's full similarity matrix of test days by training days, for inspection.

    Its size per symbol is bounded by the date range. The predictors never materialise these rows.
    """
    word_sets, _ = _load_word_sets_and_labels(spark, data_dir)
    return compute_similarity_matrix(word_sets, _BY_SYMBOL)


def nearest_day_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test day from its symbol's most similar training day, one row per tied match."""
    return predictor.predict_nearest(
        *_load_word_sets_and_labels(spark, data_dir), _BY_SYMBOL
    )


def nearest_days_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test day by majority vote of its symbol's five most similar training days."""
    return predictor.predict_by_vote(
        *_load_word_sets_and_labels(spark, data_dir), _BY_SYMBOL
    )


def nearest_day_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy per vocabulary threshold, reusing the lowest threshold's word sets."""
    texts = load_headline_texts(spark, data_dir)
    tokens = tokenize_headlines(texts)
    thresholds = lit(list(SWEPT_MIN_COUNTS))
    max_threshold_met = array_max(
        F.filter(thresholds, lambda threshold: threshold <= col("occurrences"))
    )
    vocabulary = predictor.build_vocabulary_lookup(
        predictor.fit_up_day_vocabulary(tokens, min(SWEPT_MIN_COUNTS)).withColumn(
            "reached", max_threshold_met
        )
    )

    def explode_thresholds(df: DataFrame) -> DataFrame:
        return df.withColumn("min_count", explode(thresholds)).filter(
            "min_count <= reached"
        )

    repartitioned = repartition_by_input_size(texts, predictor.SET_TASK_BYTES)
    word_sets = checkpoint(
        predictor.day_sets(tokenize_headlines(repartitioned), vocabulary, _BY_SYMBOL)
    )
    matches = find_most_similar(word_sets, _BY_SYMBOL, SWEPT_MIN_COUNTS)
    accuracies = (
        predictor.with_labels(
            matches, predictor.day_labels(texts, _BY_SYMBOL), _BY_SYMBOL
        )
        .groupBy("min_count")
        .agg(*predictor.pair_accuracy_aggregates(_BY_SYMBOL))
    )
    vocab_size = count("*").alias("vocabulary_words")
    return (
        spark.range(1)
        .select(explode(thresholds).alias("min_count"))
        .join(
            explode_thresholds(vocabulary.rows).groupBy("min_count").agg(vocab_size),
            "min_count",
            "left",
        )
        .join(accuracies, "min_count", "left")
        .fillna(0, subset=["vocabulary_words", "test_days", "pairs", "correct"])
    )


def nearest_post_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the index's test days from the training day with the most similar forum comments."""
    comments = load_index_comments(spark, data_dir)
    word_sets = predictor.fit_day_sets(tokenize_comments(comments))
    return predictor.predict_nearest(word_sets, predictor.day_labels(comments))


def predictor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test days per symbol where both, one or neither headline predictor is correct."""
    score_predictions, neighbour_predictions = run_concurrently(
        spark,
        [
            lambda: fit_and_predict(load_headline_tokens(spark, data_dir), DAY_KEYS),
            lambda: predictor.predict_nearest(
                *_load_word_sets_and_labels(spark, data_dir),
                _BY_SYMBOL,
                keep_ties=False,
            ),
        ],
    )
    neighbour_labels = neighbour_predictions.select(
        "symbol",
        col("test_day").alias("day"),
        col("prediction").alias("neighbour_label"),
    )
    score_correct = col("correct")
    neighbour_correct = col("neighbour_label") == col("label")
    return (
        score_predictions.filter(col("label").isin(0, 1))
        .join(neighbour_labels, list(DAY_KEYS))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            count_if(score_correct & neighbour_correct).alias("both_right"),
            count_if(score_correct & ~neighbour_correct).alias("only_word_score"),
            count_if(~score_correct & neighbour_correct).alias("only_nearest_day"),
            count_if(~score_correct & ~neighbour_correct).alias("neither_right"),
        )
    )


def _load_word_sets_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    texts = load_headline_texts(spark, data_dir)
    word_sets = predictor.fit_day_sets(tokenize_headlines(texts), _BY_SYMBOL)
    return word_sets, predictor.day_labels(texts, _BY_SYMBOL)
