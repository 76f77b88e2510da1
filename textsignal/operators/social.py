"""Convert raw forum and microblog data into structured, deduplicated items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, when

from textsignal.core.joins import lookup_join
from textsignal.core.ordering import latest_per_key
from textsignal.functions.dates import utc_day
from textsignal.operators.prices import INDEX_SYMBOL, compute_daily_changes

# Maps each daily price change column of the posts dataset to its source symbol.
CHANGE_COLUMNS = {"sp500": INDEX_SYMBOL, "tesla": "TESLA"}


def get_latest_threads(forum_threads: DataFrame) -> DataFrame:
    """Return ``post_id, title, posted_at`` from each thread's latest fetch."""
    fetches = forum_threads.select("post_id", "title", _posted_at(), "fetched_at")
    return latest_per_key(fetches, ["post_id"]).drop("fetched_at")


def current_comments(forum_comments: DataFrame) -> DataFrame:
    """Return ``comment_id, post_id, body, posted_at`` from each comment's latest fetch."""
    fetches = forum_comments.select(
        "comment_id", "post_id", "body", _posted_at(), "fetched_at"
    )
    return latest_per_key(fetches, ["comment_id"]).drop("fetched_at")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Messages are immutable, so any duplicate can be kept."""
    return messages.dropDuplicates(["message_id"])


def social_items(
    forum_threads: DataFrame, forum_comments: DataFrame, microblog_posts: DataFrame
) -> DataFrame:
    """Union all threads, comments and messages as ``source, item_id, parent_id, text, posted_at``."""
    threads = get_latest_threads(forum_threads).select(
        lit("thread"), "post_id", lit(None).cast("string"), "title", "posted_at"
    )
    comments = current_comments(forum_comments).select(
        lit("comment"), "comment_id", "post_id", "body", "posted_at"
    )
    messages = deduplicate_messages(microblog_posts).select(
        lit("microblog"),
        col("message_id").cast("string"),
        col("reply_to_id").cast("string"),
        "body",
        "created_at",
    )
    items = threads.union(comments).union(messages)
    return items.toDF("source", "item_id", "parent_id", "text", "posted_at")


def forum_posts(
    forum_threads: DataFrame, forum_comments: DataFrame, index_prices: DataFrame
) -> DataFrame:
    """Build the posts dataset: one row per thread or comment, with that day's price changes."""
    threads = get_latest_threads(forum_threads).withColumns(
        {"kind": lit("thread"), "item_id": col("post_id")}
    )
    comments = (
        current_comments(forum_comments)
        .withColumnsRenamed({"comment_id": "item_id", "body": "comment_text"})
        .withColumn("kind", lit("comment"))
    )
    items = threads.unionByName(comments, allowMissingColumns=True)
    changes = (
        compute_daily_changes(
            index_prices.filter(col("symbol").isin(*CHANGE_COLUMNS.values()))
        )
        .groupBy("day")
        .agg(
            *(
                F.max(when(col("symbol") == symbol, col("pct_change"))).alias(column)
                for column, symbol in CHANGE_COLUMNS.items()
            )
        )
    )
    enriched_items = lookup_join(
        items.withColumn("day", utc_day("posted_at")), changes, ["day"], "left"
    )
    time_key = col("day").cast("string").alias("time_key")
    item_columns = ["kind", "item_id", "post_id", "title", "comment_text", "posted_at"]
    return enriched_items.select(*item_columns, time_key, *CHANGE_COLUMNS)


def _posted_at() -> Column:
    return timestamp_seconds("created_utc").alias("posted_at")
