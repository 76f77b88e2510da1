"""Cross-validation and prediction for all five classifiers on a shared bag of words.

Folds come from the bag of words. Candidates are ranked by the mean AUC of their 0/1 predictions
over the folds that contain both labels. Test documents are never used for model selection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    row_number,
    when,
)

from textsignal.core.joins import union_all
from textsignal.core.session import run_concurrently
from textsignal.core.storage import checkpoint
from textsignal.functions.splits import NUM_FOLDS, TEST_FOLD, is_test
from textsignal.functions.values import round_for_ranking
from textsignal.operators.bag_of_words import BagOfWords
from textsignal.operators.classifiers import (
    CLASSIFIERS,
    Classifier,
    FeatureSet,
    Model,
    Trial,
    with_predictions,
)
from textsignal.operators.metrics import compute_confusion_metrics
from textsignal.operators.naive_bayes import (
    SMOOTHING,
    SMOOTHING_GRID,
    NaiveBayesModel,
    held_out_predictions,
)

NAIVE_BAYES = "naive_bayes"
MODEL_NAMES = (NAIVE_BAYES, *(classifier.name for classifier in CLASSIFIERS))
CANDIDATE_COLUMNS = ("model", "candidate", "parameter_name", "parameter_value")

# Round means so that equal fold scores tie regardless of floating-point summation order.
_MEAN_DECIMALS = 12


@dataclass(frozen=True)
class ModelSettings:
    """The settings and parameter grids of all five models."""

    smoothing_grid: Sequence[float] = SMOOTHING_GRID
    classifiers: Sequence[Classifier] = CLASSIFIERS

    @classmethod
    def with_changes(cls, overrides: Mapping[str, Mapping]) -> ModelSettings:
        """Return the defaults with overrides such as ``{"linear_svc": {"candidates": [0.1, 1]}}``.

        Any classifier field can be overridden. Naive Bayes supports only ``candidates``.
        """
        if unknown := set(overrides) - set(MODEL_NAMES):
            raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
        grid = overrides.get(NAIVE_BAYES, {}).get("candidates", SMOOTHING_GRID)
        return cls(
            grid, [replace(clf, **overrides.get(clf.name, {})) for clf in CLASSIFIERS]
        )


class SearchResult:
    """Cross-validation results for the candidates of one or more models.

    ``calls`` holds the predictions, as ``CANDIDATE_COLUMNS..., is_default, keys..., label, fold,
    prediction``. Each candidate predicts every fold after training on the other two, and the test
    documents after a refit on all three. Candidates are numbered from 1, and ties go to the lowest
    number. ``models`` holds the fitted models by name and trial, except those stored as tables.
    """

    def __init__(
        self,
        predictions: DataFrame,
        models: Mapping[str, dict[Trial, Model]] | None = None,
    ):
        self.calls = predictions
        self.models = models or {}
        auc = col("auc")
        is_validation = col("fold") != TEST_FOLD
        scores = (
            compute_confusion_metrics(predictions, [*CANDIDATE_COLUMNS, "fold"])
            .groupBy(*CANDIDATE_COLUMNS)
            .agg(
                F.round(avg(when(is_validation, auc)), _MEAN_DECIMALS).alias("cv_auc"),
                F.max(when(~is_validation, auc)).alias("test_auc"),
            )
        )
        order = [round_for_ranking(col("cv_auc")).desc_nulls_last(), "candidate"]
        is_best = row_number().over(Window.partitionBy("model").orderBy(order)) == 1
        test_auc = when(is_best, col("test_auc"))
        self.report = checkpoint(
            scores.select(
                *CANDIDATE_COLUMNS,
                "cv_auc",
                is_best.alias("best"),
                test_auc.alias("test_auc"),
            )
        )

    def test_predictions(self, tuned: bool) -> DataFrame:
        """Return test predictions from each model's best candidate if ``tuned``, else its default."""
        predictions = self.calls.filter(col("fold") == TEST_FOLD)
        if tuned:
            # Safe to broadcast: there is one row per model.
            best_candidates = broadcast(
                self.report.filter("best").select("model", "candidate")
            )
            predictions = predictions.join(
                best_candidates, best_candidates.columns, "left_semi"
            )
        return (predictions if tuned else predictions.filter("is_default")).drop(
            "fold", "is_default"
        )


def search_smoothing(
    bag: BagOfWords, grid: Sequence[float] = SMOOTHING_GRID
) -> SearchResult:
    """Tune the naive Bayes smoothing parameter by grid search.

    The result is empty if the training set is missing a class or has no features.
    """
    default = SMOOTHING if SMOOTHING in grid else grid[0]
    candidate_columns = _build_candidate_columns(
        NAIVE_BAYES, "smoothing", grid, col("smoothing"), default
    )
    predictions = held_out_predictions(bag, grid)
    return SearchResult(
        checkpoint(
            predictions.select(
                *candidate_columns, *bag.keys, "label", "fold", "prediction"
            )
        )
    )


def search_parameters(
    features: FeatureSet, classifiers: Sequence[Classifier] = CLASSIFIERS
) -> SearchResult:
    """Tune each classifier's hyperparameter by grid search.

    The result is empty if the training set is missing a class or has no features.
    """
    jobs = [
        partial(_cross_validate_candidates, features, classifier)
        for classifier in classifiers
    ]
    predictions, models = zip(*run_concurrently(features.vectors.sparkSession, jobs))
    return SearchResult(
        union_all(predictions),
        {clf.name: fitted for clf, fitted in zip(classifiers, models)},
    )


def search_all(
    bag: BagOfWords, features: FeatureSet, models: ModelSettings
) -> list[SearchResult]:
    """Run ``search_smoothing`` and ``search_parameters`` concurrently."""
    searches = [
        partial(search_smoothing, bag, models.smoothing_grid),
        partial(search_parameters, features, models.classifiers),
    ]
    return run_concurrently(bag.rows.sparkSession, searches)


def default_predictions(bag: BagOfWords) -> DataFrame:
    """Return ``model, keys..., label, prediction`` for the test documents, using default settings.

    If the training set is missing a class or has no features, every model predicts 0.
    """
    spark = bag.rows.sparkSession

    def run_naive_bayes() -> DataFrame:
        predictions = (
            NaiveBayesModel.fit(bag).predict(bag).select(*bag.keys, "prediction")
        )
        scored = bag.documents.filter(is_test()).join(
            predictions, list(bag.keys), "left"
        )
        return scored.fillna({"prediction": 0})

    def run_other_classifiers() -> list[DataFrame]:
        features = FeatureSet(bag)
        fit_jobs = [
            partial(features.fit_default, classifier) for classifier in CLASSIFIERS
        ]
        documents = features.vectors.filter(is_test())
        return [
            model.transform(documents) for model in run_concurrently(spark, fit_jobs)
        ]

    nb_predictions, other_predictions = run_concurrently(
        spark, [run_naive_bayes, run_other_classifiers]
    )
    return union_all(
        predictions.select(lit(name).alias("model"), *bag.keys, "label", "prediction")
        for name, predictions in zip(MODEL_NAMES, [nb_predictions, *other_predictions])
    )


def default_and_tuned_predictions(
    bag: BagOfWords, features: FeatureSet, models: ModelSettings
) -> DataFrame:
    """Return default and tuned test predictions for all five classifiers, flagged by ``tuned``.

    The result is empty if the training set is missing a class or has no features.
    """
    return union_all(
        search.test_predictions(tuned).withColumn("tuned", lit(tuned))
        for search in search_all(bag, features, models)
        for tuned in (False, True)
    )


def _cross_validate_candidates(
    features: FeatureSet, classifier: Classifier
) -> tuple[DataFrame, dict[Trial, Model]]:
    """Fit every candidate for every fold, and apply them all in one pass over the documents."""
    grid = classifier.candidates
    folds = [*range(NUM_FOLDS), TEST_FOLD]
    models = features.fit(classifier, grid, folds)
    models_by_column = {
        f"call_{index}": model for index, model in enumerate(models.values())
    }
    scored = with_predictions(
        features.vectors.filter(lit(features.can_train())), models_by_column
    )
    held_out_predictions = {
        trial: when(col("fold") == trial.held_out, col(name))
        for trial, name in zip(models, models_by_column)
    }

    predictions_by_value = map_from_arrays(
        lit([float(value) for value in grid]),
        array(
            [
                coalesce(*(held_out_predictions[value, fold] for fold in folds))
                for value in grid
            ]
        ),
    )
    document_columns = [*features.keys, "label", "fold"]
    predictions = scored.select(
        *document_columns, explode(predictions_by_value).alias("value", "prediction")
    )
    candidate_columns = _build_candidate_columns(
        classifier.name, classifier.parameter, grid, col("value"), grid[0]
    )
    return (
        checkpoint(
            predictions.select(*candidate_columns, *document_columns, "prediction")
        ),
        models,
    )


def _build_candidate_columns(
    model_name: str,
    parameter_name: str,
    grid: Sequence[float],
    value: Column,
    default: float,
) -> list[Column]:
    candidate_number = array_position(lit([float(x) for x in grid]), value).cast("int")
    columns = [
        lit(model_name),
        candidate_number,
        lit(parameter_name),
        value,
        value == default,
    ]
    return [
        column.alias(name)
        for column, name in zip(columns, (*CANDIDATE_COLUMNS, "is_default"))
    ]
