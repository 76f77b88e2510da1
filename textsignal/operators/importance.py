"""Per-term feature importance for the fitted classifiers."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sqrt, try_divide, when

from textsignal.core.joins import join_group_summary, union_all, with_group_aggregates
from textsignal.core.ordering import top_k_per_group
from textsignal.core.session import run_concurrently
from textsignal.functions.splits import is_train
from textsignal.functions.values import round_for_ranking
from textsignal.operators.bag_of_words import BagOfWords
from textsignal.operators.classifiers import (
    CLASSIFIERS,
    DECISION_TREE,
    RANDOM_FOREST,
    FeatureSet,
)
from textsignal.operators.naive_bayes import NaiveBayesModel
from textsignal.operators.tuning import MODEL_NAMES


def compute_term_importance(bag: BagOfWords, k: int = 10) -> DataFrame:
    """Return the ``k`` most important terms per model and direction.

    The output columns are ``model, direction, place, term, importance, weight``.

    ``importance`` is normalised by each model's total, so models can be compared. For linear
    models it is based on the change in score per standard deviation of the term's count, and the
    sign of ``weight`` gives the direction, "up" or "down". For trees ``weight`` is the decrease
    in impurity, and the direction is the class in which the term is relatively more frequent.
    """
    features = FeatureSet(bag)
    fit_tasks = [
        partial(features.term_weights, classifier) for classifier in CLASSIFIERS
    ]
    weight_dfs = run_concurrently(
        bag.rows.sparkSession, [lambda: NaiveBayesModel.fit(bag).weights, *fit_tasks]
    )
    weights = union_all(
        df.withColumn("model", lit(name)) for name, df in zip(MODEL_NAMES, weight_dfs)
    )
    naive_bayes_weights = weight_dfs[0].withColumnRenamed("weight", "leaning")
    term_stats = weights.join(naive_bayes_weights, "term").join(
        _compute_term_stddevs(bag), "term"
    )

    weight = col("weight")
    is_tree = col("model").isin(RANDOM_FOREST.name, DECISION_TREE.name)
    is_positive = when(is_tree, col("leaning")).otherwise(weight) > 0
    effects = term_stats.select(
        "model",
        when(is_positive, "up").otherwise("down").alias("direction"),
        "term",
        "weight",
        when(is_tree, weight)
        .otherwise(F.abs(weight) * col("deviation"))
        .alias("effect"),
    )
    importance = col("effect") / col("total")
    effects_with_totals = with_group_aggregates(
        effects.filter("effect > 0"), ["model"], total=F.sum("effect")
    )
    order_by = [round_for_ranking(importance).desc(), "term"]
    return top_k_per_group(
        effects_with_totals, ["model", "direction"], order_by, k
    ).select(
        "model", "direction", "place", "term", importance.alias("importance"), "weight"
    )


def _compute_term_stddevs(bag: BagOfWords) -> DataFrame:
    """Return ``term, deviation``: the standard deviation of term counts over training documents."""
    count = col("occurrences").cast("double")
    term_sums = (
        bag.term_counts.filter(is_train())
        .groupBy("term")
        .agg(F.sum(count).alias("sum"), F.sum(count * count).alias("squares"))
    )
    document_count_df = bag.documents.filter(is_train()).agg(F.count("*").alias("n"))
    variance = try_divide("squares", "n") - try_divide("sum", "n") ** 2
    stddev = sqrt(greatest(variance, lit(0.0)))
    return join_group_summary(term_sums, document_count_df).select(
        "term", stddev.alias("deviation")
    )
