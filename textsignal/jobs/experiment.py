"""Classifier experiment with a random split, per-model grid search and best-model predictions."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from textsignal.core.joins import union_all
from textsignal.core.outputs import publish
from textsignal.core.session import run_concurrently
from textsignal.functions.splits import TEST_FOLD, TRAIN_FRACTION, is_test, is_train
from textsignal.operators.bag_of_words import BagOfWords
from textsignal.operators.classifiers import FeatureSet, Trial
from textsignal.operators.corpus import build_document_bag
from textsignal.operators.metrics import compute_confusion_metrics
from textsignal.operators.naive_bayes import SMOOTHING, NaiveBayesModel
from textsignal.operators.relevance import INDEX_KEYWORDS, get_dated_relevant_comments
from textsignal.operators.tuning import NAIVE_BAYES, ModelSettings, search_all
from textsignal.sources.tables import load_stop_words, load_text_table


def run_classifier_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    seed: int = 0,
    train_share: float = TRAIN_FRACTION,
    models: ModelSettings = ModelSettings(),
    keywords: Sequence[str] = INDEX_KEYWORDS,
) -> DataFrame:
    """Randomly split the daily documents, then tune each model by grid search and evaluate it.

    Writes ``settings``, each candidate's ``cv_scores``, ``predictions`` and each model's
    ``test_scores``. Returns the predictions, one row per model and document: ``split``, ``fold``,
    the ``chosen_value`` with its ``cv_auc``, and the refitted model's ``score`` and ``prediction``.
    The result is empty if the training set is missing a class or has no features.
    """
    comments = get_dated_relevant_comments(
        load_text_table(spark, data_dir, "posts"), keywords
    )
    bag = build_document_bag(comments, load_stop_words(spark, data_dir)).at_random(
        train_share, seed
    )
    cv_scores, predictions = _tune_and_predict(bag, models)

    settings = {
        "seed": seed,
        "train_share": train_share,
        "keywords": list(keywords),
        **asdict(models),
    }
    tables = {
        "predictions": predictions,
        "cv_scores": cv_scores,
        "settings": spark.range(1).select(lit(json.dumps(settings)).alias("settings")),
    }
    writes = [partial(publish, df, output_dir, name) for name, df in tables.items()]
    saved_predictions = run_concurrently(spark, writes)[0]
    publish(
        compute_confusion_metrics(saved_predictions.filter(is_test()), ["model"]),
        output_dir,
        "test_scores",
    )
    return saved_predictions


def _tune_and_predict(
    bag: BagOfWords, models: ModelSettings
) -> tuple[DataFrame, DataFrame]:
    features = FeatureSet(bag)
    bayes_search, classifier_search = search_all(bag, features, models)
    cv_scores = bayes_search.report.union(classifier_search.report)
    # Collects only one row per model.
    best_by_model = {row.model: row for row in cv_scores.filter("best").collect()}
    document_cols = [*bag.keys, "label", "split"]

    def format_predictions(
        model_name: str, scored: DataFrame, score_col: str
    ) -> DataFrame:
        best = best_by_model.get(model_name, {"parameter_value": None, "cv_auc": None})
        return scored.select(
            lit(model_name).alias("model"),
            *document_cols,
            when(is_train(), bag.fold).alias("fold"),
            lit(best["parameter_value"]).cast("double").alias("chosen_value"),
            lit(best["cv_auc"]).cast("double").alias("cv_auc"),
            col(score_col).alias("score"),
            "prediction",
        )

    smoothing = (
        best_by_model[NAIVE_BAYES].parameter_value if best_by_model else SMOOTHING
    )
    bayes = NaiveBayesModel.fit(bag, smoothing=smoothing)
    predictions = [
        format_predictions(
            NAIVE_BAYES, bayes.decide(bayes.weigh(bag.rows, document_cols)), "log_odds"
        )
    ]
    for classifier in models.classifiers if best_by_model else ():
        refit_trial = Trial(best_by_model[classifier.name].parameter_value, TEST_FOLD)
        scored = classifier_search.models[classifier.name][refit_trial].transform(
            features.vectors
        )
        predictions.append(
            format_predictions(classifier.name, scored, classifier.outputs[-1])
        )
    return cv_scores, union_all(predictions)
