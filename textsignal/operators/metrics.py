"""Evaluation metrics for binary up/down predictions. Undefined metrics are null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, try_divide

from textsignal.core.ordering import with_exclusive_prefix_sum
from textsignal.functions.values import round_for_ranking

CONFUSION_COUNTS = ("tp", "fp", "tn", "fn")


def accuracy_aggregates(
    is_correct: Column | None = None, counted: str = "test_days"
) -> list[Column]:
    """Return aggregates for the row count (aliased to ``counted``), ``correct`` and ``accuracy``.

    By default a row is correct if its ``prediction`` equals its ``label``. Nulls are incorrect.
    """
    if is_correct is None:
        is_correct = col("prediction") == col("label")
    num_rows = F.count("*")
    num_correct = count_if(is_correct)
    return [
        num_rows.alias(counted),
        num_correct.alias("correct"),
        try_divide(num_correct, num_rows).alias("accuracy"),
    ]


def compute_confusion_metrics(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``tn``, ``fn`` and ``auc`` per group, treating label 1 as positive.

    For 0/1 predictions, ROC AUC is the mean of the true positive and true negative rates.
    """

    def count_outcome(label: int, prediction: int) -> Column:
        return count_if((col("label") == label) & (col("prediction") == prediction))

    tp, fp, tn, fn = counts = (
        count_outcome(1, 1),
        count_outcome(0, 1),
        count_outcome(0, 0),
        count_outcome(1, 0),
    )
    auc = (try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2
    count_cols = [count.alias(name) for count, name in zip(counts, CONFUSION_COUNTS)]
    return predictions.groupBy(*by).agg(*count_cols, auc.alias("auc"))


def score_auc(predictions: DataFrame, score_col: str) -> DataFrame:
    """Return one row with ``score_auc``, the exact fraction of (up, down) pairs ranked correctly.

    Ties count as one half. To avoid materialising pairs, the positive count at each score is
    multiplied by the cumulative count of negatives with a lower score.
    """
    positives = col("ups")
    negatives = col("downs")
    counts_by_score = predictions.groupBy(
        round_for_ranking(col(score_col)).alias("level")
    ).agg(
        count_if(col("label") == 1).cast("double").alias("ups"),
        count_if(col("label") == 0).alias("downs"),
    )
    cumulative_counts = with_exclusive_prefix_sum(
        counts_by_score, ["level"], negatives, "lower_downs"
    )
    u_statistic = F.sum(positives * (col("lower_downs") + negatives / 2))
    return cumulative_counts.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("score_auc")
    )
