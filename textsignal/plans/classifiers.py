"""Logistic regression, tree models and a linear SVC on the daily documents for the market index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from textsignal.core.joins import join_group_summary
from textsignal.core.outputs import publish
from textsignal.functions.splits import is_train
from textsignal.operators import classifiers
from textsignal.operators.classifiers import Classifier, FeatureSet
from textsignal.operators.importance import compute_term_importance
from textsignal.operators.tuning import CANDIDATE_COLUMNS, search_parameters
from textsignal.plans.inputs import load_document_bag
from textsignal.plans.reports import write_predictions_and_metrics

__all__ = [
    "logistic_regression_predictions",
    "random_forest_predictions",
    "decision_tree_predictions",
    "linear_svc_predictions",
    "classifier_cross_validation",
    "classifier_term_importance",
]


def logistic_regression_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all days with elastic-net logistic regression, and report the test AUC."""
    return _predict(classifiers.LOGISTIC_REGRESSION, spark, data_dir, output_dir)


def random_forest_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all days with a random forest of ten trees, and report the test AUC."""
    return _predict(classifiers.RANDOM_FOREST, spark, data_dir, output_dir)


def decision_tree_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all days with a decision tree of depth 3, and report the test AUC."""
    return _predict(classifiers.DECISION_TREE, spark, data_dir, output_dir)


def linear_svc_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all days with a linear support vector classifier, and report the test AUC."""
    return _predict(classifiers.LINEAR_SVC, spark, data_dir, output_dir)


def classifier_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune one hyperparameter for each of the four classifiers by 3-fold cross-validation.

    Each classifier's best candidate is evaluated on the test set.
    """
    bag = load_document_bag(spark, data_dir)
    search = search_parameters(FeatureSet(bag))
    publish(search.test_predictions(tuned=True), output_dir, "tuned_predictions")
    train_count = bag.documents.filter(is_train()).agg(count("*").alias("train_docs"))
    report = join_group_summary(search.report, train_count)
    return report.select(*CANDIDATE_COLUMNS, "train_docs", "cv_auc", "best", "test_auc")


def classifier_term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most important terms for up and down predictions in all five classifiers."""
    return compute_term_importance(load_document_bag(spark, data_dir))


def _predict(
    classifier: Classifier, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    features = FeatureSet(load_document_bag(spark, data_dir))
    return write_predictions_and_metrics(
        features.predict_all(classifier), output_dir, classifier.name
    )
