"""Streaming inference on headlines using pretrained models.

Both jobs take a stream of ``build_headline_texts`` output and process only its test rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from textsignal.core.joins import Lookup, push_down_key_filter
from textsignal.core.storage import checkpoint
from textsignal.core.store import KeyedTable, Table, partition_by_month
from textsignal.functions.splits import is_test
from textsignal.functions.values import direction, sum_if
from textsignal.operators.headlines import (
    DAY_KEYS,
    tokenize_headlines,
    extract_headline_words,
)
from textsignal.operators.nearest_days import (
    day_sets,
    merge_sets,
    predict_nearest,
    build_vocabulary_lookup,
)
from textsignal.operators.word_scores import build_score_lookup, sum_word_scores
from textsignal.streaming.runner import run_available_now

_SCORED_DAYS_SCHEMA = (
    "symbol string, day date, n_rows bigint, total_score double, prediction int"
)
_MATCHED_DAYS_SCHEMA = (
    "symbol string, day date, train_day date, jaccard double, prediction int"
)


def track_word_score_predictions(
    texts: DataFrame, scores: DataFrame, output_dir: str
) -> DataFrame:
    """Maintain daily word-score totals and predictions. Late rows count toward their event date."""
    score_lookup = build_score_lookup(scores)
    path = f"{output_dir}/predictions"
    table = KeyedTable(
        texts.sparkSession,
        path,
        DAY_KEYS,
        _SCORED_DAYS_SCHEMA,
        partition_by_month("day"),
    )

    def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
        tokens = batch_df.select(
            *DAY_KEYS, posexplode(extract_headline_words()).alias("at", "word")
        )
        tokens = tokens.select(*DAY_KEYS, "word", (col("at") == 0).alias("starts_row"))
        batch_totals = (
            score_lookup.join_occurrences(tokens, "left")
            .groupBy(*DAY_KEYS)
            .agg(
                sum_if(col("starts_row"), "occurrences").alias("n_rows"),
                sum_word_scores().alias("total_score"),
            )
        )
        totals = table.plus(batch_totals, ["n_rows", "total_score"])
        table.upsert(
            totals.withColumn("prediction", direction(col("total_score"))), batch_id
        )

    run_available_now(texts.filter(is_test()), upsert_scores, output_dir)
    return table.read()


def track_nearest_days(
    texts: DataFrame,
    vocabulary: DataFrame,
    training_sets: DataFrame,
    training_labels: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Maintain each test day's nearest training day, recomputing it when the word set grows."""
    spark = texts.sparkSession
    group_cols = ["symbol"]
    vocab_lookup = build_vocabulary_lookup(vocabulary)
    path = f"{output_dir}/test_sets"
    test_sets = Table(
        spark, path, training_sets.schema, merge_sets, partition_by_month("day")
    )
    table = KeyedTable(
        spark, f"{output_dir}/predictions", DAY_KEYS, _MATCHED_DAYS_SCHEMA
    )

    def upsert_nearest_days(batch_df: DataFrame, batch_id: int) -> None:
        test_sets.append(
            day_sets(tokenize_headlines(batch_df), vocab_lookup, group_cols), batch_id
        )
        updated_days = Lookup(
            test_sets.read_batch(batch_id).select(*DAY_KEYS), DAY_KEYS, stored=True
        )
        updated_sets = merge_sets(
            updated_days.join(
                test_sets.stored_rows(near=updated_days.rows), "left_semi"
            )
        )
        symbols = Lookup(updated_days.rows.select(group_cols).distinct(), group_cols)
        candidate_sets, labels = (
            symbols.join(
                push_down_key_filter(training_df, "symbol", symbols.rows), "left_semi"
            )
            for training_df in (training_sets, training_labels)
        )
        word_sets = checkpoint(updated_sets.unionByName(candidate_sets))
        predictions = predict_nearest(word_sets, labels, group_cols, keep_ties=False)
        table.upsert(predictions.withColumnRenamed("test_day", "day"), batch_id)

    run_available_now(texts.filter(is_test()), upsert_nearest_days, output_dir)
    return table.read()
