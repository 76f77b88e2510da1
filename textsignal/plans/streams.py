"""Run the streaming jobs by replaying the source tables as micro-batches.

Rerunning a job with the same ``output_dir`` resumes its stream and reuses the model saved there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.outputs import ensure
from textsignal.core.storage import checkpoint, resolve_output_folder
from textsignal.functions.splits import is_train
from textsignal.operators import nearest_days
from textsignal.operators.headlines import (
    build_headline_texts,
    tokenize_headlines,
    with_day,
)
from textsignal.operators.word_scores import count_words_by_class, fit_scores
from textsignal.plans.inputs import (
    load_headline_texts,
    load_headline_tokens,
    save_index_model,
)
from textsignal.sources.landing import restore_files
from textsignal.sources.tables import load_lexicon, load_table, load_text_table
from textsignal.streaming import forum, headlines, microblog, prices
from textsignal.streaming.runner import REPLAY_BATCHES, replay_as_stream

__all__ = [
    "stream_post_file_landing",
    "stream_forum_comment_upsert",
    "stream_relevant_comments",
    "stream_price_labels",
    "stream_daily_sentiment",
    "stream_day_classification",
    "stream_headline_predictions",
    "stream_nearest_day",
]


def stream_post_file_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the post files into a typed table, ingesting each file exactly once."""
    output_dir = resolve_output_folder(spark, output_dir)
    landing_dir = restore_files(
        load_text_table(spark, data_dir, "post_files"), f"{output_dir}/feed"
    )
    files_per_batch = (
        load_table(spark, data_dir, "post_files").count() // REPLAY_BATCHES + 1
    )
    return forum.land_post_files(spark, landing_dir, output_dir, files_per_batch)


def stream_forum_comment_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed forum comments, keeping the latest version of each."""
    return forum.track_comments(
        *_replay_table(spark, data_dir, "forum_comments", output_dir)
    )


def stream_relevant_comments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the post stream to comments in index threads, handling late-arriving titles."""
    posts, output_dir = _replay_table(spark, data_dir, "posts", output_dir)
    return forum.track_relevant_comments(posts, output_dir).drop("sp500")


def stream_price_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each stock's latest price change and label from the price stream."""
    return prices.track_price_labels(
        *_replay_table(spark, data_dir, "stock_prices", output_dir)
    )


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running daily sentiment and direction predictions from the microblog stream."""
    messages, output_dir = _replay_table(spark, data_dir, "microblog_posts", output_dir)
    return microblog.track_daily_sentiment(
        messages, load_lexicon(spark, data_dir), output_dir
    )


def stream_day_classification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each day of the microblog stream with the saved daily-document model."""
    messages, output_dir = _replay_table(spark, data_dir, "microblog_posts", output_dir)
    model_path = save_index_model(spark, data_dir, output_dir, refit=False)
    return microblog.track_daily_predictions(messages, model_path, output_dir)


def stream_headline_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily predictions from the headline stream using saved word scores."""
    headline_stream, output_dir = _replay_table(
        spark, data_dir, "daily_headlines", output_dir
    )
    tokens = load_headline_tokens(spark, data_dir)
    scores = ensure(
        spark,
        f"{output_dir}/word_scores",
        lambda: fit_scores(count_words_by_class(tokens)),
    )
    texts = build_headline_texts(with_day(headline_stream))
    return headlines.track_word_score_predictions(texts, scores, output_dir)


def stream_nearest_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily predictions from the headline stream using the nearest saved training day."""
    headline_stream, output_dir = _replay_table(
        spark, data_dir, "daily_headlines", output_dir
    )
    train_texts = load_headline_texts(spark, data_dir).filter(is_train())
    tokens = tokenize_headlines(train_texts)
    group_cols = ["symbol"]

    def load_or_build(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return ensure(spark, f"{output_dir}/{name}", build)

    def build_training_sets() -> DataFrame:
        lookup = nearest_days.build_vocabulary_lookup(vocabulary)
        return checkpoint(nearest_days.day_sets(tokens, lookup, group_cols)).orderBy(
            group_cols
        )

    # Sort the sets and labels by symbol so each micro-batch scan can skip other symbols' rows.
    vocabulary = load_or_build(
        "set_vocabulary", lambda: nearest_days.fit_up_day_vocabulary(tokens)
    )
    word_sets = load_or_build("training_sets", build_training_sets)
    labels = load_or_build(
        "training_labels",
        lambda: nearest_days.day_labels(train_texts, group_cols).orderBy(group_cols),
    )
    texts = build_headline_texts(with_day(headline_stream))
    return headlines.track_nearest_days(
        texts, vocabulary, word_sets, labels, output_dir
    )


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, output_dir: str | None
) -> tuple[DataFrame, str]:
    output_dir = resolve_output_folder(spark, output_dir)
    return replay_as_stream(load_table(spark, data_dir, table), output_dir), output_dir
