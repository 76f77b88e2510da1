"""Compare all seven approaches on the same train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_size, col, count_if, explode, lit

from textsignal.core.joins import Lookup, union_all
from textsignal.core.outputs import publish
from textsignal.core.session import run_concurrently, override_min_partitions
from textsignal.core.storage import materialize
from textsignal.core.word_lists import WordCollection
from textsignal.functions.splits import is_test, is_train
from textsignal.operators import nearest_days, word_scores
from textsignal.operators.bag_of_words import BagOfWords, explode_term_occurrences
from textsignal.operators.headlines import (
    DAY_KEYS,
    count_headline_tokens,
    estimate_task_count,
)
from textsignal.operators.metrics import accuracy_aggregates
from textsignal.operators.tuning import MODEL_NAMES, default_predictions

APPROACHES = ("word_score", "nearest_day", *MODEL_NAMES)


def run_headline_comparison(
    texts: DataFrame, stop_words: WordCollection, output_dir: str
) -> DataFrame:
    """Compare the approaches on the rows from ``build_headline_texts`` labelled 0 or 1.

    Writes ``approach_predictions`` and ``comparison``, and returns the latter. The texts are
    tokenized once, and all seven approaches reuse the materialized counts. Grouping those by day
    holds a whole partition in memory, so the partition count scales with the amount of text.
    """
    labelled = texts.filter(col("label").isin(0, 1))
    num_partitions = estimate_task_count(labelled)
    with override_min_partitions(texts.sparkSession, num_partitions):
        counts = materialize(count_headline_tokens(labelled, num_partitions))
        bag = _build_daily_bag_of_words(counts, stop_words, num_partitions)
        predictions = predict_by_all_approaches(counts, bag)
        predictions = publish(predictions, output_dir, "approach_predictions")
    return publish(
        compare_approaches(predictions, bag.documents, APPROACHES),
        output_dir,
        "comparison",
    )


def predict_by_all_approaches(tokens: DataFrame, bag: BagOfWords) -> DataFrame:
    """Return ``approach, keys..., label, prediction`` for each approach and test day in ``bag``.

    The word-score and nearest-day predictors train on ``tokens``, and the classifiers on ``bag``,
    which is keyed by ``day`` plus any grouping columns. The ``nearest_day`` prediction is null for
    a day with no nearest neighbour.
    """
    keys = list(bag.keys)
    group_cols = [key for key in keys if key != "day"]
    test_days = bag.documents.filter(is_test()).drop("split")

    def join_to_test_days(approach: str, predictions: DataFrame) -> DataFrame:
        joined = test_days.join(predictions.select(*keys, "prediction"), keys, "left")
        return joined.select(lit(approach).alias("approach"), "*")

    def predict_by_word_score() -> DataFrame:
        return join_to_test_days(
            "word_score", word_scores.fit_and_predict(tokens, keys)
        )

    def predict_by_nearest_day() -> DataFrame:
        word_sets = nearest_days.fit_day_sets(tokens, group_cols)
        labels = bag.documents.drop("split")
        predictions = nearest_days.predict_nearest(
            word_sets, labels, group_cols, keep_ties=False
        )
        return join_to_test_days(
            "nearest_day", predictions.withColumnRenamed("test_day", "day")
        )

    def predict_by_classifiers() -> DataFrame:
        return default_predictions(bag).withColumnRenamed("model", "approach")

    return union_all(
        run_concurrently(
            tokens.sparkSession,
            [predict_by_word_score, predict_by_nearest_day, predict_by_classifiers],
        )
    )


def compare_approaches(
    predictions: DataFrame, days: DataFrame, approaches: Sequence[str]
) -> DataFrame:
    """Return ``approach, train_days, test_days, correct, accuracy``, even with no test days."""
    train_count = days.agg(count_if(is_train()).alias("train_days"))
    return (
        train_count.select(
            explode(lit(list(approaches))).alias("approach"), "train_days"
        )
        .join(
            predictions.groupBy("approach").agg(*accuracy_aggregates()),
            "approach",
            "left",
        )
        .fillna({"test_days": 0, "correct": 0})
    )


def _build_daily_bag_of_words(
    counts: DataFrame, stop_words: WordCollection, num_partitions: int
) -> BagOfWords:
    """Sum word counts per day, excluding stop words, and assign each day its minimum label."""
    day_cols = [*DAY_KEYS, "split"]
    labels = Lookup(
        counts.groupBy(day_cols).agg(F.min("label").alias("label")), day_cols
    )
    filtered = stop_words.remove(counts, array("word"), "kept").filter(
        array_size("kept") > 0
    )
    total = F.sum("occurrences").alias("occurrences")
    partitioned = filtered.select(*day_cols, "word", "occurrences").repartition(
        num_partitions, *DAY_KEYS
    )
    terms = labels.join(
        partitioned.groupBy(*day_cols, col("word").alias("term")).agg(total)
    )
    markers = explode_term_occurrences(labels.rows, labels.rows.columns, array())
    return BagOfWords(materialize(markers.unionByName(terms)), DAY_KEYS)
