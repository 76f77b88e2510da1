"""Streaming daily predictions from microblog messages, deduplicated by message ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from textsignal.core.store import KeyedTable
from textsignal.core.word_lists import Lexicon
from textsignal.functions.dates import utc_day
from textsignal.functions.text import strip_punctuation, words
from textsignal.functions.values import direction
from textsignal.operators.naive_bayes import NaiveBayesModel
from textsignal.operators.sentiment import with_sentiment
from textsignal.streaming.runner import deduplicate_stream, run_stateful_available_now

_DAILY_SENTIMENT_SCHEMA = "day date, messages bigint, positive_words bigint, negative_words bigint, prediction int"
_DAILY_PREDICTIONS_SCHEMA = (
    "day date, texts bigint, evidence double, log_odds double, prediction int"
)


def track_daily_sentiment(
    messages: DataFrame, lexicon: Lexicon, output_dir: str
) -> DataFrame:
    """Maintain daily positive and negative word counts and the resulting predicted direction."""
    table = KeyedTable(
        messages.sparkSession,
        f"{output_dir}/daily_sentiment",
        ["day"],
        _DAILY_SENTIMENT_SCHEMA,
    )
    count_cols = ["positive_words", "negative_words"]
    texts = messages.select("message_id", utc_day("created_at").alias("day"), "body")

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        by_day = with_sentiment(batch_df, words("body"), lexicon).groupBy("day")
        batch_counts = by_day.agg(
            count("*").alias("messages"), *(F.sum(c).alias(c) for c in count_cols)
        )
        totals = table.plus(batch_counts, ["messages", *count_cols])
        prediction = direction(col("positive_words") - col("negative_words"))
        table.upsert(totals.withColumn("prediction", prediction), batch_id)

    run_stateful_available_now(
        deduplicate_stream(texts, "message_id"), upsert_counts, output_dir
    )
    return table.read()


def track_daily_predictions(
    messages: DataFrame, model_path: str, output_dir: str
) -> DataFrame:
    """Update daily predictions with a saved naive Bayes model as messages arrive.

    Evidence is additive across messages, so each micro-batch only increments the stored totals.
    """
    spark = messages.sparkSession
    model = NaiveBayesModel.load(spark, model_path)
    table = KeyedTable(
        spark, f"{output_dir}/day_calls", ["day"], _DAILY_PREDICTIONS_SCHEMA
    )
    texts = messages.dropna(subset="body").select(
        "message_id", utc_day("created_at").alias("day"), "body"
    )

    def upsert_predictions(batch_df: DataFrame, batch_id: int) -> None:
        batch_evidence = model.weigh_texts(
            batch_df, ["day"], words(strip_punctuation("body"))
        )
        table.upsert(
            model.decide(table.plus(batch_evidence, ["texts", "evidence"])), batch_id
        )

    run_stateful_available_now(
        deduplicate_stream(texts, "message_id"), upsert_predictions, output_dir
    )
    return table.read().withColumnRenamed("texts", "messages").drop("evidence")
