"""Word-score model training, prediction, evaluation and hyperparameter tuning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from textsignal.core.joins import join_group_summary
from textsignal.core.outputs import publish
from textsignal.core.storage import checkpoint
from textsignal.operators import word_scores as predictor
from textsignal.operators.corpus import tokenize_comments
from textsignal.operators.headlines import DAY_KEYS
from textsignal.operators.metrics import (
    accuracy_aggregates,
    compute_confusion_metrics,
    score_auc,
)
from textsignal.plans.inputs import load_headline_tokens, load_index_comments
from textsignal.sources.tables import load_table

__all__ = [
    "headline_day_words",
    "word_scores",
    "top_scored_words",
    "word_score_predictions",
    "word_score_explanations",
    "word_score_auc",
    "word_score_accuracy_by_symbol",
    "word_score_parameter_sweep",
    "word_score_walk_forward",
    "comment_word_score_predictions",
]

MIN_TOTAL_GRID = (25, 50, 100, 200)
BOUND_GRID = (0.25, 0.5, 1.0)


def headline_day_words(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count word occurrences per symbol and day, counting the top headline twice."""
    tokens = load_headline_tokens(spark, data_dir)
    counts = tokens.groupBy(*DAY_KEYS, "word").agg(count("*").alias("occurrences"))
    return publish(counts, output_dir, "day_words")


def word_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the model, scoring frequent words by their up-day vs. down-day frequency."""
    counts = predictor.count_words_by_class(load_headline_tokens(spark, data_dir))
    return publish(predictor.fit_scores(counts), output_dir, "word_scores")


def top_scored_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's ten most frequent, most bullish and most bearish words."""
    counts = predictor.count_words_by_class(load_headline_tokens(spark, data_dir))
    return predictor.rank_words(predictor.fit_scores(counts))


def word_score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's test days from the summed scores of their headline words."""
    return predictor.fit_and_predict(load_headline_tokens(spark, data_dir), DAY_KEYS)


def word_score_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words with the largest absolute contribution to each test day's score."""
    tokens = load_headline_tokens(spark, data_dir)
    scores = predictor.fit_scores(predictor.count_words_by_class(tokens))
    return predictor.explain_days(
        tokens, predictor.build_score_lookup(scores), DAY_KEYS
    )


def word_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and the ROC AUC of both binary predictions and daily scores."""
    predictions = checkpoint(word_score_predictions(spark, data_dir))
    metrics = compute_confusion_metrics(predictions).withColumnRenamed(
        "auc", "hard_auc"
    )
    return join_group_summary(metrics, score_auc(predictions, "total_score"))


def word_score_accuracy_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per symbol and check whether its accuracy exceeds the 50% random baseline."""
    group_cols = ["symbol"]
    tokens = load_headline_tokens(spark, data_dir)
    scores = predictor.fit_scores(
        predictor.count_words_by_class(tokens, group_cols), group_cols
    )
    score_lookup = predictor.build_score_lookup(scores, group_cols)
    vocab_sizes = score_lookup.rows.groupBy(group_cols).agg(
        count("*").alias("scored_words")
    )
    predictions = predictor.predict_days(tokens, score_lookup, DAY_KEYS)
    accuracies = predictions.groupBy(group_cols).agg(
        *accuracy_aggregates(col("correct"))
    )
    symbols = (
        load_table(spark, data_dir, "daily_headlines").select(group_cols).distinct()
    )
    return (
        symbols.join(vocab_sizes, group_cols, "left")
        .join(accuracies, group_cols, "left")
        .withColumn("passed", col("accuracy") > 0.5)
        .fillna({"scored_words": 0, "test_days": 0, "correct": 0, "passed": False})
    )


def word_score_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test accuracy for each combination of frequency threshold and score bound."""
    tokens = load_headline_tokens(spark, data_dir)
    return predictor.sweep_settings(tokens, DAY_KEYS, MIN_TOTAL_GRID, BOUND_GRID)


def word_score_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly walk-forward accuracy, training on all days before each month."""
    return predictor.evaluate_walk_forward(
        load_headline_tokens(spark, data_dir), DAY_KEYS
    )


def comment_word_score_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the index's test days from the word scores of forum comments about it."""
    tokens = tokenize_comments(load_index_comments(spark, data_dir))
    return predictor.fit_and_predict(tokens, ["day"]).drop("correct")
