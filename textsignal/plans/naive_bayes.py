"""Naive Bayes classifiers for daily documents, their n-grams and individual comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from textsignal.core.outputs import publish
from textsignal.core.storage import resolve_output_folder
from textsignal.functions.splits import split_by_cycle
from textsignal.functions.text import ngrams, strip_punctuation, words
from textsignal.operators.bag_of_words import BagOfWords
from textsignal.operators.corpus import DOCUMENT_KEYS
from textsignal.operators.naive_bayes import NaiveBayesModel
from textsignal.operators.relevance import get_labelled_comments
from textsignal.operators.social import current_comments
from textsignal.operators.term_statistics import with_sentences, with_terms
from textsignal.operators.tuning import search_smoothing
from textsignal.plans.inputs import (
    load_document_bag,
    load_index_comments,
    save_index_model,
)
from textsignal.plans.reports import write_predictions_and_metrics
from textsignal.sources.tables import load_stop_words, load_table, load_text_table

__all__ = [
    "naive_bayes_model",
    "naive_bayes_predictions",
    "naive_bayes_smoothing_search",
    "ngram_day_classifier",
    "comment_classifier",
    "saved_model_scoring",
]


def naive_bayes_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save naive Bayes on the daily documents, and return its parameters per class."""
    path = save_index_model(spark, data_dir, resolve_output_folder(spark, output_dir))
    return NaiveBayesModel.load(spark, path).parameters()


def naive_bayes_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the index's direction on test days with naive Bayes, and report the test AUC."""
    bag = load_document_bag(spark, data_dir)
    predictions = NaiveBayesModel.fit(bag).predict(bag)
    predictions = predictions.select(
        *DOCUMENT_KEYS, "label", "log_odds", "probability", "prediction"
    )
    return write_predictions_and_metrics(predictions, output_dir, "naive_bayes")


def naive_bayes_smoothing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune smoothing with 3-fold cross-validation and evaluate the best value on the test days."""
    report = search_smoothing(load_document_bag(spark, data_dir)).report
    return report.select(
        col("parameter_value").alias("smoothing"), "cv_auc", "best", "test_auc"
    )


def ngram_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the index's direction on test days from unigrams and within-sentence bigrams."""
    comments = load_index_comments(spark, data_dir).withColumn(
        "split", split_by_cycle("day")
    )
    sentences = with_sentences(comments, load_stop_words(spark, data_dir))
    bag = BagOfWords.count(sentences, DOCUMENT_KEYS, ngrams("sentences", 1, 2))
    predictions = NaiveBayesModel.fit(bag).predict(bag)
    return predictions.select(*DOCUMENT_KEYS, "label", "log_odds", "prediction")


def comment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on individual comments from all threads, classify test-day comments and report AUC."""
    posts = load_text_table(spark, data_dir, "posts").filter(
        col("posted_at").isNotNull()
    )
    comments = get_labelled_comments(posts).withColumn("split", split_by_cycle("day"))
    comments = with_terms(comments, load_stop_words(spark, data_dir))
    bag = BagOfWords.uncounted(comments, ["row_idx"], "terms")
    predictions = NaiveBayesModel.fit(bag).predict(bag)
    predictions = predictions.select("row_idx", "label", "log_odds", "prediction")
    return write_predictions_and_metrics(predictions, output_dir, "comment")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the daily-document model, then write a prediction for each forum comment."""
    output_dir = resolve_output_folder(spark, output_dir)
    model = NaiveBayesModel.load(spark, save_index_model(spark, data_dir, output_dir))
    comments = current_comments(load_table(spark, data_dir, "forum_comments")).dropna(
        subset="body"
    )
    keys = ["comment_id", "post_id"]
    predictions = model.decide(
        model.weigh_texts(comments, keys, words(strip_punctuation("body")))
    )
    predictions = predictions.select(*keys, "known_terms", "log_odds", "prediction")
    return publish(predictions, output_dir, "comment_scores")
