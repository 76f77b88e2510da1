"""Logistic regression, random forest, decision tree and linear SVC classifiers for term vectors."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit

from textsignal.core.storage import checkpoint
from textsignal.functions.splits import TEST_FOLD, is_train
from textsignal.operators.bag_of_words import BagOfWords, build_term_index_lookup
from textsignal.operators.linear import (
    DistributedLinearModel,
    FitConfig,
    fit_linear,
    hinge_loss,
    log_loss,
    margin_outputs,
    with_margins,
)
from textsignal.operators.trees import Forest, TreeSample, grow_trees

# Non-zero vector entries per partition of a linear model's training set.
PARTITION_ENTRIES = 500_000


class Model(Protocol):
    """A fitted classifier."""

    def transform(self, documents: DataFrame) -> DataFrame:
        """Score sparse vectors, adding a 0/1 ``prediction`` and the model's other output columns."""

    def weights(self) -> dict[int, float]:
        """Return the weight of each feature that the model uses."""


def with_predictions(documents: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a named 0/1 prediction column per model. The models must have been fitted together."""
    scored = documents
    if distributed_models := {
        name: model
        for name, model in models.items()
        if isinstance(model, DistributedLinearModel)
    }:
        predictions = {
            name: margin_outputs(name)["prediction"] for name in distributed_models
        }
        scored = with_margins(scored, distributed_models).withColumns(predictions)
    for name, model in models.items():
        if name not in distributed_models:
            prediction = col("prediction").alias(name)
            scored = model.transform(scored).select(*scored.columns, prediction)
    return scored


class Trial(NamedTuple):
    """A hyperparameter value and the fold to hold out from training."""

    value: float
    held_out: int


@dataclass(frozen=True)
class LinearClassifier:
    """A linear classifier with a "log" or "hinge" ``loss``.

    ``candidates`` lists values for the hyperparameter named by ``parameter``, default first.
    """

    name: str
    loss: str
    candidates: Sequence[float]
    outputs: tuple[str, ...]
    parameter: str = "reg_param"
    reg_param: float = 0.1
    l1_share: float = 0.0
    max_iterations: int = 10

    def __post_init__(self) -> None:
        _validate_param_grid(self, ("reg_param", "l1_share"))

    def fit(self, features: FeatureSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit one model per trial, sharing each pass over the documents across all trials."""

        def build_fit_config(value: float, held_out: int) -> FitConfig:
            params = replace(self, **{self.parameter: value})
            l1 = params.reg_param * params.l1_share
            log_odds = features.log_odds(held_out) if self.loss == "log" else 0.0
            return FitConfig(held_out, l1, params.reg_param - l1, log_odds)

        loss = {"log": log_loss, "hinge": hinge_loss}[self.loss]
        documents = features.ordered_training
        configs = [build_fit_config(*trial) for trial in trials]
        return fit_linear(documents, features.size, configs, loss, self.max_iterations)


@dataclass(frozen=True)
class TreeClassifier:
    """A decision tree or random forest. See ``LinearClassifier`` for ``candidates``."""

    name: str
    trees: int
    candidates: Sequence[int]
    outputs: tuple[str, ...]
    parameter: str = "max_depth"
    max_depth: int = 5

    def __post_init__(self) -> None:
        _validate_param_grid(self, ("max_depth", "trees"))

    def fit(self, features: FeatureSet, trials: Sequence[Trial]) -> list[Model]:
        """Fit one model per trial. All are trained together; smaller models reuse larger ones' trees."""
        trial_params = [
            replace(self, **{self.parameter: int(trial.value)}) for trial in trials
        ]
        samples_by_trial = [
            [
                TreeSample(trial.held_out, seed if params.trees > 1 else None)
                for seed in range(params.trees)
            ]
            for params, trial in zip(trial_params, trials)
        ]
        unique_samples = list(
            dict.fromkeys(sample for samples in samples_by_trial for sample in samples)
        )
        max_depth = max(params.max_depth for params in trial_params)
        fitted_trees = grow_trees(
            features.training, features.keys, unique_samples, max_depth, features.size
        )
        trees_by_sample = dict(zip(unique_samples, fitted_trees))
        return [
            Forest([trees_by_sample[sample] for sample in samples], params.max_depth)
            for params, samples in zip(trial_params, samples_by_trial)
        ]


Classifier = LinearClassifier | TreeClassifier


def _validate_param_grid(classifier: Classifier, tunable_params: Sequence[str]) -> None:
    if classifier.parameter not in tunable_params or not classifier.candidates:
        raise ValueError(
            f"{classifier.name} needs candidates for one of {', '.join(tunable_params)}"
        )


LOGISTIC_REGRESSION = LinearClassifier(
    "logistic_regression",
    "log",
    (0.3, 0.1, 0.03),
    ("probability",),
    reg_param=0.3,
    l1_share=0.8,
)
RANDOM_FOREST = TreeClassifier(
    "random_forest", trees=10, candidates=(5, 4, 3), outputs=("probability",)
)
DECISION_TREE = TreeClassifier(
    "decision_tree",
    trees=1,
    candidates=(3, 2, 4),
    outputs=("leaf", "probability"),
    max_depth=3,
)
LINEAR_SVC = LinearClassifier("linear_svc", "hinge", (0.1, 1.0, 10.0), ("margin",))
CLASSIFIERS = (LOGISTIC_REGRESSION, RANDOM_FOREST, DECISION_TREE, LINEAR_SVC)


class FeatureSet:
    """Bag-of-words feature vectors for daily documents, computed once and reused across fits.

    There is one feature per vocabulary term and one per non-key column of ``extra_features``.
    """

    def __init__(self, bag: BagOfWords, extra_features: DataFrame | None = None):
        self.keys = bag.keys
        self.indices = build_term_index_lookup(bag.vocabulary())
        num_extra_features = (
            0 if extra_features is None else len(extra_features.drop(*bag.keys).columns)
        )
        self.size = self.indices.size + num_extra_features
        self.vectors = checkpoint(
            bag.vectors(self.indices, extra_features).withColumn("fold", bag.fold)
        )
        self.training = self.vectors.filter(is_train())
        count_exprs = count("*").alias("documents"), F.sum(array_size("indices")).alias(
            "entries"
        )
        self._classes = (
            self.training.groupBy("fold", "label").agg(*count_exprs).collect()
        )

    @cached_property
    def ordered_training(self) -> DataFrame:
        """The training vectors, deterministically partitioned and sorted.

        The optimiser accumulates sums in row order, so that order must not depend on the physical
        layout of the input.
        """
        num_partitions = math.ceil(
            sum(row.entries for row in self._classes) / PARTITION_ENTRIES
        )
        repartitioned = self.training.repartition(max(num_partitions, 1), *self.keys)
        return checkpoint(
            repartitioned.sortWithinPartitions(*self.keys).drop(*self.keys, "split")
        )

    def log_odds(self, held_out: int) -> float:
        """Return the log odds of label 1 in the training set, excluding the ``held_out`` fold."""
        class_counts = [row for row in self._classes if row.fold != held_out]
        num_negative, num_positive = (
            sum(row.documents for row in class_counts if row.label == label)
            for label in (0, 1)
        )
        return math.log(num_positive / num_negative)

    def can_train(self, held_out: int = TEST_FOLD) -> bool:
        """Return whether features exist and both labels occur outside the ``held_out`` fold."""
        return self.size > 0 and self._labels(held_out) == {0, 1}

    def fit(
        self,
        classifier: Classifier,
        param_values: Sequence[float],
        folds: Sequence[int],
    ) -> dict[Trial, Model]:
        """Fit a model for each combination of hyperparameter value and held-out fold.

        If the remaining folds contain only one label, the model always predicts that label. If no
        model can be fitted even on the full training set, it always predicts 0.
        """
        trials = [Trial(*pair) for pair in product(param_values, folds)]
        models: dict[Trial, Model] = {
            trial: _ConstantModel(
                int(self.can_train() and self._labels(trial.held_out) == {1})
            )
            for trial in trials
        }
        if trainable_trials := [
            trial for trial in trials if self.can_train(trial.held_out)
        ]:
            models.update(zip(trainable_trials, classifier.fit(self, trainable_trials)))
        return models

    def fit_default(self, classifier: Classifier) -> Model:
        """Fit a model on the full training set with the default hyperparameters."""
        (model,) = self.fit(classifier, classifier.candidates[:1], [TEST_FOLD]).values()
        return model

    def predict_all(self, classifier: Classifier) -> DataFrame:
        """Score all documents with the default model.

        Returns ``keys..., split, label, outputs..., prediction``; empty if ``can_train`` is false.
        """
        scored = self.fit_default(classifier).transform(self.vectors)
        predictions = scored.select(
            *self.keys, "split", "label", *classifier.outputs, "prediction"
        )
        return predictions if self.can_train() else predictions.limit(0)

    def term_weights(self, classifier: Classifier) -> DataFrame:
        """Return ``term, weight`` for each term that the default model uses."""
        weights = self.fit_default(classifier).weights()
        columns = [
            pa.array(weights.keys(), "int64"),
            pa.array(weights.values(), "double"),
        ]
        table = pa.table(columns, ["term_index", "weight"])
        weights_df = self.vectors.sparkSession.createDataFrame(table)
        return self.indices.rows.join(weights_df, "term_index").select("term", "weight")

    def _labels(self, held_out: int) -> set[int]:
        return {row.label for row in self._classes if row.fold != held_out}


class _ConstantModel(NamedTuple):
    label: int

    def transform(self, documents: DataFrame) -> DataFrame:
        outputs = {
            "leaf": 1,
            "probability": float(self.label),
            "margin": 2.0 * self.label - 1,
        }
        outputs["prediction"] = self.label
        return documents.withColumns(
            {name: lit(value) for name, value in outputs.items()}
        )

    def weights(self) -> dict[int, float]:
        return {}
