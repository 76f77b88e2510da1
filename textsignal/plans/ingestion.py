"""Ingest landing files and raw collections into typed, structured tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.joins import lookup_join
from textsignal.core.outputs import publish
from textsignal.core.storage import resolve_output_folder
from textsignal.jobs.forum_dataset import run_forum_dataset
from textsignal.operators.conversations import (
    find_conversation_roots,
    keyword_conversations,
)
from textsignal.operators.prices import index_changes
from textsignal.operators.social import social_items
from textsignal.plans.inputs import restore_headline_files, restore_post_files
from textsignal.sources.headline_files import load_headline_files
from textsignal.sources.post_files import load_post_files
from textsignal.sources.tables import load_table, table_path

__all__ = [
    "headline_csv_load",
    "post_csv_load",
    "forum_dataset_job",
    "social_posts_union",
    "microblog_thread_roots",
    "microblog_dataset_job",
]


def headline_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed headline files into a typed table, quarantining bad files and records."""
    landing_dir = restore_headline_files(spark, data_dir)
    return load_headline_files(
        spark, landing_dir, resolve_output_folder(spark, output_dir)
    )


def post_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the landed post files into a typed table, quarantining bad files and records."""
    landing_dir = restore_post_files(spark, data_dir)
    return load_post_files(spark, landing_dir, resolve_output_folder(spark, output_dir))


def forum_dataset_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join forum threads and comments to daily price changes; write and export them as posts."""
    table_names = ("forum_threads", "forum_comments", "index_prices")
    input_paths = [table_path(data_dir, name) for name in table_names]
    return run_forum_dataset(
        spark, *input_paths, resolve_output_folder(spark, output_dir)
    )


def social_posts_union(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union forum threads, forum comments and microblog messages and write them as one table."""
    table_names = ("forum_threads", "forum_comments", "microblog_posts")
    items = social_items(*(load_table(spark, data_dir, name) for name in table_names))
    return publish(items, output_dir, "social_items")


def microblog_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation root and reply depth of each microblog message."""
    return find_conversation_roots(load_table(spark, data_dir, "microblog_posts"))


def microblog_dataset_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write messages from conversations about the index, labelled by that day's price change."""
    messages = keyword_conversations(load_table(spark, data_dir, "microblog_posts"))
    changes = index_changes(load_table(spark, data_dir, "index_prices"))
    labelled = lookup_join(messages, changes, ["day"]).select(
        *messages.columns, "sp500", "label"
    )
    return publish(labelled, output_dir, "microblog_dataset")
