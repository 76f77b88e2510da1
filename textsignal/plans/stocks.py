"""Per-stock price labels, comment matching and classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from textsignal.core.joins import lookup_join
from textsignal.core.outputs import publish
from textsignal.core.session import run_concurrently
from textsignal.core.storage import materialize, resolve_output_folder
from textsignal.functions.splits import split_by_cycle
from textsignal.operators import prices
from textsignal.operators.bag_of_words import BagOfWords
from textsignal.operators.headlines import DAY_KEYS
from textsignal.operators.naive_bayes import NaiveBayesModel
from textsignal.operators.relevance import find_stock_keyword_matches
from textsignal.operators.term_statistics import explode_terms
from textsignal.plans.inputs import load_priced_comments, load_stock_comments
from textsignal.sources.tables import load_stop_words, load_table, load_text_table

__all__ = [
    "price_label_job",
    "stock_thread_matches",
    "post_price_merge_job",
    "posts_next_trading_day",
    "stock_day_term_counts",
    "per_stock_classifiers",
]


def price_label_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stock's daily price changes and up/down labels, and quarantine invalid prices."""
    output_dir = resolve_output_folder(spark, output_dir)
    raw_prices = load_table(spark, data_dir, "stock_prices")
    rejected = raw_prices.withColumn("reason", prices.price_rejection_reason()).dropna(
        subset="reason"
    )
    write_tasks = [
        lambda: publish(
            prices.compute_price_changes(raw_prices), output_dir, "price_labels"
        ),
        lambda: publish(rejected, output_dir, "prices_quarantine"),
    ]
    return run_concurrently(spark, write_tasks)[0]


def stock_thread_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match threads to stocks by keyword, and count distinct keywords and comments per match."""
    keywords = load_table(spark, data_dir, "stock_keywords")
    hits = find_stock_keyword_matches(
        load_text_table(spark, data_dir, "posts"), keywords
    )
    matches = hits.groupBy("symbol", "post_id").agg(
        count_distinct("keyword").alias("keywords")
    )
    posts = load_table(spark, data_dir, "posts")
    comment_counts = posts.groupBy("post_id").agg(
        count("comment_text").alias("comments")
    )
    return matches.join(comment_counts, "post_id").select(*matches.columns, "comments")


def post_price_merge_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write comments with the same-day change and label of each stock their thread matches."""
    return publish(load_priced_comments(spark, data_dir), output_dir, "priced_comments")


def posts_next_trading_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each comment from its stock's first trading day on or after the comment date.

    The forward as-of join means weekend and holiday comments are labelled too.
    """
    comments = load_stock_comments(spark, data_dir).select("symbol", "row_idx", "day")
    changes = prices.compute_daily_changes(load_table(spark, data_dir, "stock_prices"))
    labelled = lookup_join(
        comments, prices.asof_join_changes(comments, changes), DAY_KEYS
    )
    return labelled.select(*comments.columns, "trade_date", "pct_change", "label")


def stock_day_term_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write labelled bag-of-words features for every stock and trading day."""
    counts = _count_terms(spark, data_dir).select(
        *DAY_KEYS, "term", "occurrences", "label"
    )
    return publish(counts, output_dir, "stock_day_terms")


def per_stock_classifiers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one naive Bayes model per stock, and predict each stock's test days."""
    counts = _count_terms(spark, data_dir).withColumn("split", split_by_cycle("day"))
    features = BagOfWords.from_counts(materialize(counts), DAY_KEYS)
    models = NaiveBayesModel.fit(features, by=["symbol"])
    models = models.save(f"{resolve_output_folder(spark, output_dir)}/stock_models")
    return models.predict(features).select(*DAY_KEYS, "label", "log_odds", "prediction")


def _count_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    occurrences = explode_terms(
        load_priced_comments(spark, data_dir), load_stop_words(spark, data_dir)
    )
    return occurrences.groupBy(*DAY_KEYS, "label", "term").agg(
        count("*").alias("occurrences")
    )
