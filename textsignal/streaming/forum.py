"""Streaming ingestion of forum data: landed post files, comment fetches and posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from textsignal.incremental.comments import CommentStore, RelevantCommentStore
from textsignal.operators.relevance import INDEX_KEYWORDS
from textsignal.sources.landing import limit_listing_parallelism, stream_lines
from textsignal.sources.post_files import parse_posts, post_target
from textsignal.streaming.runner import run_available_now

FILES_PER_BATCH = 1000


def land_post_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append new files in ``input_dir`` to the typed posts table, quarantining invalid input."""
    target = post_target(spark, output_dir)

    def ingest_batch(lines: DataFrame, batch_id: int) -> None:
        target.append(parse_posts(lines, input_dir), batch_id)

    with limit_listing_parallelism(spark):
        run_available_now(
            stream_lines(spark, input_dir, files_per_batch), ingest_batch, output_dir
        )
    return target.accepted()


def track_comments(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the latest version of each comment from a stream of fetches, edits and deletions."""
    store = CommentStore(fetches.sparkSession, f"{output_dir}/comments")
    run_available_now(fetches, store.apply, output_dir)
    return store.read()


def track_relevant_comments(
    posts: DataFrame, output_dir: str, keywords: Sequence[str] = INDEX_KEYWORDS
) -> DataFrame:
    """Append comments whose thread title matches a keyword, even if the title arrives late."""
    store = RelevantCommentStore(posts.sparkSession, output_dir, keywords)
    run_available_now(posts, store.apply, output_dir)
    return store.read()
