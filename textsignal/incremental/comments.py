"""Incremental stores for latest comment versions, relevant comments and daily documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    collect_set,
    explode,
    flatten,
    lit,
    max_by,
    struct,
    timestamp_seconds,
)

from textsignal.core.joins import Lookup, push_down_key_filter
from textsignal.core.session import run_concurrently
from textsignal.core.storage import checkpoint
from textsignal.core.store import BatchId, KeyedTable, Table, partition_by_month
from textsignal.functions.text import contains_any_keyword
from textsignal.operators.corpus import (
    CHUNK_KEYS,
    document_chunks,
    concat_chunks,
    with_chunk,
)
from textsignal.operators.relevance import INDEX_KEYWORDS, get_labelled_comments

_COMMENT_SCHEMA = "row_idx bigint, post_id string, day date, comment_text string, sp500 double, label int"
_THREAD_SCHEMA = (
    "post_id string, matches boolean, waiting_days array<date>, batch_id string"
)
_CHUNK_SCHEMA = (
    "day date, sp500 double, label int, chunk bigint, comments bigint, text string"
)
_COMMENT_VERSION_SCHEMA = (
    "comment_id string, post_id string, body string, votes int, posted_at timestamp, "
    "first_fetched_at timestamp, fetched_at timestamp"
)


class CommentStore:
    """Stores the latest version of each forum comment and the time it was first fetched."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, _COMMENT_VERSION_SCHEMA, _get_latest_versions)

    def apply(self, fetches: DataFrame, batch_id: BatchId) -> None:
        """Upsert fetched comments, keeping the latest by fetch time regardless of arrival order."""
        posted_at = timestamp_seconds("created_utc")
        fetched_at = col("fetched_at")
        versions = fetches.withColumns(
            {"posted_at": posted_at, "first_fetched_at": fetched_at}
        )
        self.table.append(_get_latest_versions(versions), batch_id)

    def read(self) -> DataFrame:
        """Return the latest version of each comment.

        Columns: ``comment_id, post_id, body, votes, posted_at, first_fetched_at, fetched_at``.
        """
        return self.table.read()


class RelevantCommentStore:
    """Stores comments from threads whose title matches a keyword.

    Each comment is appended once, in the batch that makes it relevant. A comment whose thread has
    no matching title yet stays pending, with no expiry, until one arrives. Each batch records
    per-thread state: whether the thread matches and which days have pending comments. A
    late-arriving title therefore reads only those days, and released comments are not reread.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        keywords: Sequence[str] = INDEX_KEYWORDS,
    ):
        self.keywords = keywords
        by_month = partition_by_month("day")
        self.relevant = Table(
            spark, f"{base_path}/relevant_comments", _COMMENT_SCHEMA, partition=by_month
        )
        self.held = Table(
            spark, f"{base_path}/held_comments", _COMMENT_SCHEMA, partition=by_month
        )
        self.threads = Table(spark, f"{base_path}/threads", _THREAD_SCHEMA)

    def apply(self, posts: DataFrame, batch_id: BatchId) -> None:
        """Ingest a batch of posts, appending relevant comments, pending comments and thread state.

        The three writes are independent, so a retry completes whichever are missing.
        """
        comments = get_labelled_comments(posts.dropna(subset=["post_id", "posted_at"]))
        threads = checkpoint(self._keyword_threads_in(posts, batch_id))
        matched_ids = Lookup(threads.select("post_id"), ["post_id"], stored=True)
        newly_matched = threads.filter("is_new")
        relevant = matched_ids.join(comments, "left_semi").unionByName(
            self._held_for(newly_matched)
        )
        pending = matched_ids.join(comments, "left_anti")
        state = pending.groupBy("post_id").agg(lit(False), collect_set("day"))
        state = state.union(newly_matched.select("post_id", lit(True), array()))
        state = state.toDF("post_id", "matches", "waiting_days").sortWithinPartitions(
            "post_id"
        )
        writes = [
            lambda: self.relevant.append(relevant, batch_id),
            lambda: self.held.append(pending, batch_id),
            lambda: self.threads.append(
                state.withColumn("batch_id", lit(str(batch_id))), batch_id
            ),
        ]
        run_concurrently(posts.sparkSession, writes)

    def read(self) -> DataFrame:
        """Return the relevant comments as ``row_idx, post_id, day, comment_text, sp500, label``."""
        return self.relevant.read()

    def waiting(self) -> DataFrame:
        """Return the pending comments, whose threads have no matching title yet."""
        matched_ids = self.threads.read().filter("matches").select("post_id")
        return Lookup(matched_ids, ["post_id"], stored=True).join(
            self.held.read(), "left_anti"
        )

    def _held_for(self, threads: DataFrame) -> DataFrame:
        pending_days = threads.select("post_id", explode("waiting_days").alias("day"))
        pending = push_down_key_filter(
            self.held.stored_rows(near=pending_days), "post_id", pending_days
        )
        return Lookup(threads.select("post_id"), ["post_id"], stored=True).join(
            pending, "left_semi"
        )

    def _keyword_threads_in(self, posts: DataFrame, batch_id: BatchId) -> DataFrame:
        """Return the batch's keyword-matching threads as ``post_id, is_new, waiting_days``.

        ``is_new`` is true for threads that first match in this batch.
        """
        title_matches = bool_or(contains_any_keyword("title", self.keywords)).alias(
            "titled"
        )
        batch_threads = (
            posts.groupBy("post_id").agg(title_matches).dropna(subset="post_id")
        )
        history = self.threads.read().filter(col("batch_id") != str(batch_id))
        filtered_history = push_down_key_filter(history, "post_id", posts)
        prior_state = filtered_history.groupBy("post_id").agg(
            bool_or("matches").alias("matches"),
            array_distinct(flatten(collect_set("waiting_days"))).alias("waiting_days"),
        )
        is_new = ~col("matches").eqNullSafe(True)
        matched = batch_threads.join(prior_state, "post_id", "left").filter(
            col("titled") | ~is_new
        )
        return matched.select("post_id", is_new.alias("is_new"), "waiting_days")


class CorpusStore:
    """Stores daily documents in chunks. Each batch rebuilds only the chunks with new comments."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        keywords: Sequence[str] = INDEX_KEYWORDS,
    ):
        self.comments = RelevantCommentStore(spark, base_path, keywords)
        self.chunks = KeyedTable(
            spark, f"{base_path}/document_chunks", CHUNK_KEYS, _CHUNK_SCHEMA
        )

    def apply(self, posts: DataFrame, batch_id: BatchId) -> None:
        """Ingest a batch of posts, including late-arriving comments and titles."""
        self.comments.apply(posts, batch_id)
        new_comments = with_chunk(self.comments.relevant.read_batch(batch_id))
        affected_chunks = Lookup(
            new_comments.select(*CHUNK_KEYS).distinct(), CHUNK_KEYS
        )
        candidates = with_chunk(
            self.comments.relevant.stored_rows(near=affected_chunks.rows)
        )
        self.chunks.upsert(
            document_chunks(affected_chunks.join(candidates, "left_semi")), batch_id
        )

    def read(self) -> DataFrame:
        """Return the daily documents as ``day, sp500, label, comments, text``."""
        return concat_chunks(self.chunks.read())


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    content = struct("post_id", "body", "votes", "posted_at")
    latest = versions.groupBy("comment_id").agg(
        max_by(content, "fetched_at").alias("newest"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("fetched_at"),
    )
    return latest.select("comment_id", "newest.*", "first_fetched_at", "fetched_at")
