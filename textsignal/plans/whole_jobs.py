"""End-to-end jobs that run on the archived files and source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.storage import resolve_output_folder
from textsignal.jobs.backtest import publish_backtest
from textsignal.jobs.collection_report import run_collection_report
from textsignal.jobs.comparison import run_headline_comparison
from textsignal.jobs.experiment import run_classifier_experiment
from textsignal.jobs.headline_predictors import run_nearest_day, run_word_score
from textsignal.jobs.text_classifier import run_text_classifier
from textsignal.operators.tuning import ModelSettings
from textsignal.plans.inputs import (
    load_headline_texts,
    restore_headline_files,
    restore_post_files,
)
from textsignal.plans.word_scores import word_score_predictions
from textsignal.sources.tables import load_stop_words, load_table

__all__ = [
    "word_score_job",
    "nearest_day_job",
    "text_classifier_job",
    "approach_comparison_job",
    "collection_to_report_job",
    "classifier_experiment_job",
    "prediction_backtest_job",
]

# Hyperparameter grids, in ascending order so that ties resolve to the smaller value.
EXPERIMENT_GRIDS = {
    "logistic_regression": {"candidates": (0.03, 0.3)},
    "random_forest": {"parameter": "trees", "candidates": (10, 20)},
    "decision_tree": {"candidates": (3, 5)},
    "linear_svc": {"candidates": (0.1, 1.0)},
}


def word_score_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute word scores, daily predictions and test accuracy from the headline files."""
    landing_dir = restore_headline_files(spark, data_dir)
    return run_word_score(spark, landing_dir, resolve_output_folder(spark, output_dir))


def nearest_day_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find each test day's nearest training days in the headline files and report test accuracy."""
    landing_dir = restore_headline_files(spark, data_dir)
    return run_nearest_day(spark, landing_dir, resolve_output_folder(spark, output_dir))


def text_classifier_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and evaluate five classifiers on the post files, with and without cross-validation."""
    landing_dir = restore_post_files(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    return run_text_classifier(spark, landing_dir, output_dir, stop_words=stop_words)


def approach_comparison_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare word scores, nearest day and the five classifiers on the same headline days."""
    texts = load_headline_texts(spark, data_dir)
    stop_words = load_stop_words(spark, data_dir)
    return run_headline_comparison(
        texts, stop_words, resolve_output_folder(spark, output_dir)
    )


def collection_to_report_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the staged pipeline from raw forum and microblog data to a report on all approaches."""
    return run_collection_report(
        spark, data_dir, resolve_output_folder(spark, output_dir)
    )


def classifier_experiment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Split the daily documents 70/30 at random, tune five models and score every document."""
    output_dir = resolve_output_folder(spark, output_dir)
    model_settings = ModelSettings.with_changes(EXPERIMENT_GRIDS)
    return run_classifier_experiment(
        spark, data_dir, output_dir, seed, models=model_settings
    )


def prediction_backtest_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest holding each stock only after word scores predict a rise, against buy-and-hold."""
    signals = word_score_predictions(spark, data_dir)
    raw_prices = load_table(spark, data_dir, "stock_prices")
    return publish_backtest(
        signals, raw_prices, resolve_output_folder(spark, output_dir)
    )
