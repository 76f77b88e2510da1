"""Multinomial naive Bayes with the model stored as a DataFrame.

Fitting is one aggregation by term and scoring is one join, so the vocabulary can be any size, and
separate models for thousands of groups cost no more than a single model. Features are the terms
that occur in at least two training documents.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode,
    inline,
    least,
    lit,
    ln,
    map_from_arrays,
    struct,
    when,
    zip_with,
)

from textsignal.core.joins import Lookup, join_group_summary
from textsignal.core.outputs import save
from textsignal.core.storage import checkpoint
from textsignal.functions.splits import NUM_FOLDS, TEST_FOLD, is_test, is_train
from textsignal.functions.values import direction, sum_if, has_multiple_values
from textsignal.operators.bag_of_words import BagOfWords, explode_term_occurrences

SMOOTHING = 1.0
# Candidate smoothing values for cross-validation.
SMOOTHING_GRID = (0.2, 0.4, 0.6, 0.8, 1.0, 1.5, 2.0)
# Log odds within this tolerance of zero count as a tie and predict label 0 (down).
TIE_TOLERANCE = 1e-9

_CLASSES = {"neg": 0, "pos": 1}


@dataclass(frozen=True)
class NaiveBayesModel:
    """One model per ``by`` group, as ``table`` rows of ``by..., term, pos, neg, log_pos, log_neg``.

    ``pos`` and ``neg`` are term counts for labels 1 and 0; the log columns are log P(term | class).
    Each group also has one row with a null term, which holds document counts and log priors.
    """

    table: DataFrame
    by: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls, bag: BagOfWords, by: Sequence[str] = (), smoothing: float = SMOOTHING
    ) -> NaiveBayesModel:
        """Fit on the training documents, skipping groups with a missing class or no features."""
        counts = checkpoint(
            _aggregate_feature_counts(bag, by, _class_counts(lit(True)))
        )
        counts_with_totals = join_group_summary(
            counts, _compute_class_totals(counts, by).filter(_is_trainable()), by
        )
        log_probs = [
            _log_probability(class_name, smoothing).alias(f"log_{class_name}")
            for class_name in _CLASSES
        ]
        return cls(counts_with_totals.select(*counts.columns, *log_probs), tuple(by))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> NaiveBayesModel:
        """Load a saved model. The directory contains everything needed for scoring."""
        table = spark.read.parquet(path)
        return cls(table, tuple(table.columns[: table.columns.index("term")]))

    def save(self, path: str) -> NaiveBayesModel:
        """Save the vocabulary and parameters in a single write and return the saved model."""
        return NaiveBayesModel(save(self.table, path), self.by)

    def parameters(self) -> DataFrame:
        """Return parameters as ``by..., label, term, occurrences, log_probability, log_prior``."""
        priors = self.table.filter(col("term").isNull()).select(
            *self.by,
            *(
                col(f"log_{class_name}").alias(f"prior_{class_name}")
                for class_name in _CLASSES
            ),
        )
        class_structs = [
            struct(
                lit(label).alias("label"),
                "term",
                col(class_name).alias("occurrences"),
                col(f"log_{class_name}").alias("log_probability"),
                col(f"prior_{class_name}").alias("log_prior"),
            )
            for class_name, label in _CLASSES.items()
        ]
        features = join_group_summary(
            self.table.filter(col("term").isNotNull()), priors, self.by
        )
        return features.select(*self.by, inline(array(class_structs)))

    def weigh(self, term_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Score term counts, returning ``keys..., texts, known_terms, evidence``.

        ``evidence`` is the log-likelihood ratio (the log odds without the priors). All three values
        are additive, so a document can be scored incrementally as its parts arrive.
        """
        weight = col("weight")
        weighted_terms = self._lookup.join(
            term_counts.select(*keys, "term", "occurrences"), "left"
        )
        return weighted_terms.groupBy(*keys).agg(
            sum_if(col("term").isNull(), "occurrences").alias("texts"),
            sum_if(weight.isNotNull(), "occurrences").alias("known_terms"),
            _sum_log_likelihood_ratios(weight).alias("evidence"),
        )

    def weigh_texts(
        self, texts: DataFrame, keys: Sequence[str], terms: Column
    ) -> DataFrame:
        """Score unlabelled texts with ``weigh``, grouping them into documents by ``keys``."""
        return self.weigh(explode_term_occurrences(texts, keys, terms), keys)

    def decide(self, evidence: DataFrame) -> DataFrame:
        """Add ``log_odds, probability, prediction``. Documents without a model are dropped."""
        priors = self.table.filter(col("term").isNull()).select(
            *self.by, _log_likelihood_ratio().alias("prior")
        )
        log_odds = _log_odds(col("evidence"), col("prior"))
        return join_group_summary(evidence, priors, self.by).select(
            *evidence.columns,
            log_odds.alias("log_odds"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
            direction(log_odds).alias("prediction"),
        )

    def predict(self, bag: BagOfWords) -> DataFrame:
        """Score the test documents in ``bag`` and classify them with ``decide``."""
        return self.decide(self.weigh(bag.rows.filter(is_test()), [*bag.keys, "label"]))

    @property
    def weights(self) -> DataFrame:
        """Each feature's log-odds contribution per occurrence, as ``by..., term, weight``."""
        features = self.table.filter(col("term").isNotNull())
        return features.select(
            *self.by, "term", _log_likelihood_ratio().alias("weight")
        )

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self.weights, [*self.by, "term"])


def held_out_predictions(
    bag: BagOfWords, smoothing_grid: Sequence[float] = SMOOTHING_GRID
) -> DataFrame:
    """Return ``keys..., label, fold, smoothing, prediction`` per document and smoothing value.

    Training documents get out-of-fold predictions, and test documents use the full training set.
    Counts are additive, so all these models are fitted in one pass over ``bag``. The result is
    empty if the training data is missing a class or has no features.
    """
    fold = bag.fold
    fold_counts = [
        struct(lit(held_out).alias("fold"), *_class_counts(fold != held_out))
        for held_out in range(TEST_FOLD, NUM_FOLDS)
    ]
    counts_by_term = checkpoint(
        _aggregate_feature_counts(bag, (), [array(fold_counts).alias("models")])
    )
    counts = counts_by_term.select("term", inline("models"))
    # One row per fold.
    totals = checkpoint(_compute_class_totals(counts, ["fold"]))
    is_trainable = totals.filter((col("fold") == TEST_FOLD) & _is_trainable()).exists()
    totals = broadcast(totals.filter(is_trainable))
    weights = [
        _log_probability("pos", s) - _log_probability("neg", s) for s in smoothing_grid
    ]

    # Look up counts rather than weights, which would need a value per fold and smoothing value.
    is_prior = col("term").isNull()
    features = counts_by_term.filter(~is_prior).select(
        "term", *(f"models.{class_name}" for class_name in _CLASSES)
    )
    document_cols = [*bag.keys, "label", "fold"]
    evidence = (
        Lookup(features, ["term"], stored=True)
        .join(bag.rows.withColumn("fold", fold), "left")
        .withColumns(
            {
                class_name: col(class_name)[col("fold") - TEST_FOLD]
                for class_name in _CLASSES
            }
        )
        .join(totals, "fold")
        .groupBy(document_cols)
        .agg(
            array([_sum_log_likelihood_ratios(weight) for weight in weights]).alias(
                "evidence"
            )
        )
    )
    priors = (
        counts.filter(is_prior)
        .join(totals, "fold")
        .withColumn("priors", array(weights))
    )
    log_odds = zip_with("evidence", "priors", _log_odds)
    log_odds_by_smoothing = map_from_arrays(
        lit([float(s) for s in smoothing_grid]), log_odds
    )
    return (
        evidence.join(broadcast(priors.select("fold", "priors")), "fold")
        .select(
            *document_cols,
            explode(log_odds_by_smoothing).alias("smoothing", "log_odds"),
        )
        .select(
            *document_cols, "smoothing", direction(col("log_odds")).alias("prediction")
        )
    )


def _aggregate_feature_counts(
    bag: BagOfWords, by: Sequence[str], count_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate training rows by group and term, keeping only features and the null term."""
    # A term occurs in multiple documents if and only if some document key varies across its rows.
    in_multiple_docs = reduce(
        operator.or_, (has_multiple_values(key) for key in bag.keys if key not in by)
    )
    return (
        bag.rows.filter(is_train())
        .groupBy(*by, "term")
        .agg(*count_exprs, in_multiple_docs.alias("in_two"))
        .filter(col("in_two") | col("term").isNull())
        .drop("in_two")
    )


def _class_counts(condition: Column) -> list[Column]:
    increment = when(col("term").isNull(), 1).otherwise(col("occurrences"))
    return [
        sum_if(condition & (col("label") == label), increment).alias(class_name)
        for class_name, label in _CLASSES.items()
    ]


def _compute_class_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    is_feature = col("term").isNotNull()
    return counts.groupBy(*by).agg(
        count("term").alias("features"),
        *(
            sum_if(is_feature, class_name).alias(f"{class_name}_total")
            for class_name in _CLASSES
        ),
        *(
            sum_if(~is_feature, class_name).alias(f"{class_name}_documents")
            for class_name in _CLASSES
        ),
    )


def _is_trainable() -> Column:
    return least("features", "pos_documents", "neg_documents") > 0


def _log_probability(class_name: str, smoothing: float) -> Column:
    total_documents = (
        col("pos_documents") + col("neg_documents") + smoothing * len(_CLASSES)
    )
    total_occurrences = col(f"{class_name}_total") + smoothing * col("features")
    denominator = when(col("term").isNull(), total_documents).otherwise(
        total_occurrences
    )
    return ln((col(class_name) + smoothing) / denominator)


def _log_likelihood_ratio() -> Column:
    return col("log_pos") - col("log_neg")


def _sum_log_likelihood_ratios(weight: Column) -> Column:
    return coalesce(F.sum(col("occurrences") * weight), lit(0.0))


def _log_odds(evidence: Column, prior: Column) -> Column:
    log_odds = evidence + prior
    return when(F.abs(log_odds) <= TIE_TOLERANCE, 0.0).otherwise(log_odds)
