"""Train and evaluate the word-score and nearest-day predictors on headline CSV files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from textsignal.core.outputs import publish
from textsignal.core.session import run_concurrently
from textsignal.core.storage import (
    checkpoint,
    repartition_by_input_size,
    repartition_small_scan,
)
from textsignal.functions.splits import CUTOFF_DATE
from textsignal.operators import nearest_days, word_scores
from textsignal.operators.headlines import (
    DAY_KEYS,
    build_headline_texts,
    tokenize_headlines,
)
from textsignal.operators.metrics import accuracy_aggregates
from textsignal.sources.headline_files import load_headline_files


def run_word_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cut: date = CUTOFF_DATE,
    repeat_first: bool = True,
    min_total: int = word_scores.MIN_TOTAL,
    score_bound: float = word_scores.SCORE_BOUND,
) -> DataFrame:
    """Fit word scores on the days before ``cut`` and predict the remaining days.

    Writes the loaded ``headlines`` and their quarantined rows, ``word_scores``, ``top_words`` and
    ``day_predictions``. Returns one row: ``scored_words, test_days, correct, accuracy``.
    """
    headlines = repartition_small_scan(
        load_headline_files(spark, input_dir, output_dir)
    )
    tokens = tokenize_headlines(build_headline_texts(headlines, cut, repeat_first))
    fitted_scores = word_scores.fit_scores(
        word_scores.count_words_by_class(tokens), (), min_total, score_bound
    )
    scores = publish(fitted_scores, output_dir, "word_scores")
    model = word_scores.build_score_lookup(scores, stored=True)
    day_predictions = word_scores.predict_days(tokens, model, DAY_KEYS)
    writes = [
        lambda: publish(day_predictions, output_dir, "day_predictions"),
        lambda: publish(word_scores.rank_words(scores), output_dir, "top_words"),
    ]
    saved_predictions, _ = run_concurrently(spark, writes)
    scored_words = lit(model.size).cast("bigint").alias("scored_words")
    return saved_predictions.agg(scored_words, *accuracy_aggregates(col("correct")))


def run_nearest_day(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    cut: date = CUTOFF_DATE,
    repeat_first: bool = True,
    keep_ties: bool = True,
    min_count: int = nearest_days.MIN_COUNT,
) -> DataFrame:
    """Predict each day on or after ``cut`` from its symbol's most similar training day.

    Writes the loaded ``headlines`` and their quarantined rows, and ``nearest_days``. Returns one
    row: ``vocabulary_words, test_days, pairs, correct, accuracy``.
    """
    group_cols = ["symbol"]
    headlines = repartition_small_scan(
        load_headline_files(spark, input_dir, output_dir)
    )
    texts = build_headline_texts(headlines, cut, repeat_first)
    tokens = tokenize_headlines(texts)
    vocabulary = nearest_days.build_vocabulary_lookup(
        nearest_days.fit_up_day_vocabulary(tokens, min_count)
    )
    repartitioned_texts = build_headline_texts(
        repartition_by_input_size(headlines, nearest_days.SET_TASK_BYTES),
        cut,
        repeat_first,
    )
    word_sets = checkpoint(
        nearest_days.day_sets(
            tokenize_headlines(repartitioned_texts), vocabulary, group_cols
        )
    )
    pairs = nearest_days.predict_nearest(
        word_sets, nearest_days.day_labels(texts, group_cols), group_cols, keep_ties
    )
    vocabulary_words = lit(vocabulary.size).cast("bigint").alias("vocabulary_words")
    return publish(pairs, output_dir, "nearest_days").agg(
        vocabulary_words, *nearest_days.pair_accuracy_aggregates(group_cols)
    )
