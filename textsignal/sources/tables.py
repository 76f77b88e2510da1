"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from textsignal.core.storage import repartition_small_scan
from textsignal.core.word_lists import (
    Lexicon,
    WordList,
    WordCollection,
    build_word_collection,
)

HEADLINE_COLUMNS = tuple(f"top{rank}" for rank in range(1, 26))
HEADLINE_FIELDS = ", ".join(f"{name} string" for name in HEADLINE_COLUMNS)

_PRICES_SCHEMA = (
    "symbol string, trade_date date, close_price double, fetched_at timestamp"
)

SCHEMAS = {
    "daily_headlines": f"symbol string, news_date string, label int, {HEADLINE_FIELDS}",
    "headline_files": "file_name string, symbol string, landed_at timestamp, content string",
    "posts": "row_idx bigint, post_id string, title string, comment_text string, "
    "posted_at timestamp, time_key string, sp500 double, tesla double",
    "post_files": "file_name string, landed_at timestamp, content string",
    "forum_threads": "post_id string, board string, title string, created_utc bigint, "
    "fetched_at timestamp",
    "forum_comments": "comment_id string, post_id string, body string, votes int, "
    "created_utc bigint, fetched_at timestamp",
    "microblog_posts": "message_id bigint, reply_to_id bigint, body string, created_at timestamp",
    "stock_prices": _PRICES_SCHEMA,
    "index_prices": _PRICES_SCHEMA,
    "stock_keywords": "symbol string, keyword string",
    "sentiment_lexicon": "word string, polarity int",
    "stop_words": "word string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet using the declared schema of the input table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``data_dir``."""
    return read_table(spark, table_path(data_dir, name), name)


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning small scans so that tokenisation uses all cores."""
    return repartition_small_scan(load_table(spark, data_dir, name))


def load_stop_words(spark: SparkSession, data_dir: str) -> WordCollection:
    """Load the ``stop_words`` table as a word collection."""
    return build_word_collection(load_table(spark, data_dir, "stop_words"))


def english_stop_words() -> WordList:
    """Return Spark ML's default English stop words, for runs without a custom list."""
    return WordList(StopWordsRemover.loadDefaultStopWords("english"))


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the ``sentiment_lexicon`` table, where polarity 1 is positive and -1 is negative."""
    entries = load_table(spark, data_dir, "sentiment_lexicon")
    return Lexicon(
        *(
            build_word_collection(entries.filter(entries.polarity == sign))
            for sign in (1, -1)
        )
    )
