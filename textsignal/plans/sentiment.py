"""Lexicon-based sentiment of posts, messages and headlines, and its correlation with prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lead,
    lit,
    struct,
)

from textsignal.core.outputs import publish
from textsignal.functions.dates import utc_day
from textsignal.functions.text import words
from textsignal.functions.values import direction, pearson
from textsignal.operators.headlines import DAY_KEYS, extract_headline_words
from textsignal.operators.prices import (
    INDEX_SYMBOL,
    compute_daily_changes,
    index_changes,
    compute_price_changes,
    symbol_date_window,
)
from textsignal.operators.relevance import extract_comments, in_keyword_threads
from textsignal.operators.sentiment import compute_mean_sentiment, with_sentiment
from textsignal.operators.social import current_comments, deduplicate_messages
from textsignal.plans.inputs import load_headline_texts, load_stock_comments
from textsignal.sources.tables import load_lexicon, load_table, load_text_table

__all__ = [
    "lexicon_sentiment_job",
    "headline_lexicon_predictions",
    "daily_sentiment_by_source",
    "sentiment_index_correlation",
    "stock_sentiment_correlation",
]

MAX_LAG_DAYS = 3

_SCORE_COLUMNS = ("positive_words", "negative_words", "score")


def lexicon_sentiment_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sentiment score for each row of ``posts``, using its combined title and comment."""
    posts = load_text_table(spark, data_dir, "posts")
    text = concat_ws(" ", "title", "comment_text")
    scored = with_sentiment(posts, words(text), load_lexicon(spark, data_dir))
    day = utc_day("posted_at").alias("day")
    scores = scored.select("row_idx", "post_id", day, "words", *_SCORE_COLUMNS)
    return publish(scores, output_dir, "post_sentiment")


def headline_lexicon_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict daily price direction from headline lexicon scores. No training is required."""
    texts = load_headline_texts(spark, data_dir)
    return (
        with_sentiment(texts, extract_headline_words(), load_lexicon(spark, data_dir))
        .groupBy(*DAY_KEYS)
        .agg(
            *(F.sum(name).alias(name) for name in _SCORE_COLUMNS),
            direction(F.sum("score")).alias("prediction"),
            F.min("label").alias("label"),
        )
    )


def daily_sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily sentiment by source (forum or microblog) and join the index change."""
    comments = current_comments(load_table(spark, data_dir, "forum_comments"))
    messages = deduplicate_messages(load_table(spark, data_dir, "microblog_posts"))
    texts = comments.select(lit("forum").alias("source"), "posted_at", "body").union(
        messages.select(lit("microblog"), "created_at", "body")
    )
    score = col("score")
    daily_sentiment = (
        with_sentiment(
            texts.dropna(subset="body"), words("body"), load_lexicon(spark, data_dir)
        )
        .groupBy("source", utc_day("posted_at").alias("day"))
        .agg(
            count("*").alias("texts"),
            count_if(score > 0).alias("positive_texts"),
            count_if(score < 0).alias("negative_texts"),
            F.sum(score).alias("score"),
        )
    )
    changes = index_changes(load_table(spark, data_dir, "index_prices"))
    return daily_sentiment.join(changes, "day", "left").select(
        *daily_sentiment.columns, "sp500"
    )


def sentiment_index_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily index-thread sentiment with the index change 0 to 3 trading days later."""
    posts = load_text_table(spark, data_dir, "posts")
    comments = in_keyword_threads(extract_comments(posts), posts)
    scored = with_sentiment(
        comments, words("comment_text"), load_lexicon(spark, data_dir)
    )

    lags = range(MAX_LAG_DAYS + 1)
    index_prices = load_table(spark, data_dir, "index_prices").filter(
        col("symbol") == INDEX_SYMBOL
    )
    forward_changes = array(
        [lead("pct_change", lag).over(symbol_date_window()) for lag in lags]
    )
    changes = compute_price_changes(index_prices).select(
        col("trade_date").alias("day"), forward_changes.alias("later")
    )
    lag_stats = [
        struct(
            lit(lag).alias("lag_days"),
            count(col("later")[lag]).alias("pairs"),
            pearson(col("sentiment"), col("later")[lag]).alias("correlation"),
        )
        for lag in lags
    ]
    daily_sentiment = compute_mean_sentiment(scored, ["day"]).join(changes, "day")
    return daily_sentiment.agg(array(lag_stats).alias("lags")).select(inline("lags"))


def stock_sentiment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each stock's daily comment sentiment with its daily price change."""
    comments = load_stock_comments(spark, data_dir)
    scored = with_sentiment(
        comments, words("comment_text"), load_lexicon(spark, data_dir)
    )
    changes = compute_daily_changes(load_table(spark, data_dir, "stock_prices"))
    return (
        compute_mean_sentiment(scored, DAY_KEYS)
        .join(changes, list(DAY_KEYS))
        .groupBy("symbol")
        .agg(
            count("*").alias("n_days"),
            pearson(col("sentiment"), col("pct_change")).alias("correlation"),
        )
    )
