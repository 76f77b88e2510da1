"""Resolve microblog replies to the root message of their conversation."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, lower, when

from textsignal.core.joins import lookup_join
from textsignal.core.storage import checkpoint
from textsignal.functions.dates import utc_day
from textsignal.functions.text import contains_any_keyword
from textsignal.operators.relevance import INDEX_KEYWORDS
from textsignal.operators.social import deduplicate_messages

# Approximate maximum number of messages that a task buffers for local path compression.
LOCAL_MESSAGES = 1_000_000

# ``ancestor`` is ``depth`` hops up the chain. Once ``settled``, it is the root (null if missing).
_LINK_SCHEMA = "message_id bigint, ancestor bigint, depth bigint, settled boolean"


def find_conversation_roots(messages: DataFrame) -> DataFrame:
    """Return ``message_id, root_id, depth`` for each distinct message.

    ``root_id`` and ``depth`` are null if the reply chain has a missing parent or a cycle.

    A reply's ID is usually close to its parent's, so paths are first compressed locally within ID
    ranges. The remaining links are resolved by pointer jumping, which takes a number of joins
    logarithmic in the length of the longest chain.
    """
    is_root = col("reply_to_id").isNull()
    links = deduplicate_messages(messages.select("message_id", "reply_to_id")).select(
        "message_id",
        coalesce("reply_to_id", "message_id").alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("settled"),
    )
    active_links, unresolved_count = _materialize_links(
        links.orderBy("message_id").mapInArrow(_compress_partition_paths, _LINK_SCHEMA)
    )
    resolved_links = active_links.limit(0)
    while unresolved_count:
        ancestors = resolved_links.union(active_links)
        resolved_links = resolved_links.union(active_links.filter("settled"))
        active_links, new_unresolved_count = _materialize_links(
            _jump(active_links.filter("NOT settled"), ancestors)
        )
        # Each iteration resolves at least the topmost unresolved message of every acyclic chain.
        # If none is resolved, all remaining chains contain a cycle.
        if new_unresolved_count == unresolved_count:
            break
        unresolved_count = new_unresolved_count

    has_root = col("settled") & col("ancestor").isNotNull()
    return resolved_links.union(active_links).select(
        "message_id",
        when(has_root, col("ancestor")).alias("root_id"),
        when(has_root, col("depth")).cast("int").alias("depth"),
    )


def keyword_conversations(
    messages: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS
) -> DataFrame:
    """Return the messages of conversations whose root message contains a keyword.

    The result has one ``message_id, root_id, day, comment_text`` row per distinct message with a
    non-null body. The text is lower-cased.
    """
    matching_roots = messages.filter(
        col("reply_to_id").isNull() & contains_any_keyword("body", keywords)
    )
    root_ids = matching_roots.select(col("message_id").alias("root_id")).distinct()
    conversation_messages = lookup_join(
        find_conversation_roots(messages), root_ids, ["root_id"], "left_semi"
    )
    texts = deduplicate_messages(messages.dropna(subset="body"))
    return texts.join(conversation_messages, "message_id").select(
        "message_id",
        "root_id",
        utc_day("created_at").alias("day"),
        lower("body").alias("comment_text"),
    )


def _materialize_links(links: DataFrame) -> tuple[DataFrame, int]:
    checkpointed = checkpoint(links)
    return checkpointed, checkpointed.filter("NOT settled").count()


def _jump(links: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Point each link at its ancestor's ancestor. A missing ancestor resolves to a null root."""
    ancestor_links = ancestors.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_settled"
    )
    referenced_links = lookup_join(
        ancestor_links, links.select("ancestor").distinct(), ["ancestor"], "left_semi"
    )
    return lookup_join(links, referenced_links, ["ancestor"], "left").select(
        "message_id",
        col("next_ancestor").alias("ancestor"),
        (col("depth") + col("next_depth")).alias("depth"),
        coalesce("next_settled", lit(True)).alias("settled"),
    )


def _compress_partition_paths(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LOCAL_MESSAGES:
            yield _compress_paths(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _compress_paths(pa.Table.from_batches(buffer))


def _compress_paths(links: pa.Table) -> pa.RecordBatch:
    """Apply pointer jumping (see ``_jump``) in memory to links sorted by ID.

    Links whose ancestor is not in the table remain unresolved.
    """
    ids, ancestor, depth, is_resolved = (
        column.to_numpy().copy() for column in links.columns
    )
    active_idx = np.flatnonzero(~is_resolved)
    for _ in range(len(ids).bit_length()):
        ancestor_idx = np.searchsorted(ids, ancestor[active_idx]).clip(max=len(ids) - 1)
        is_local = ids[ancestor_idx] == ancestor[active_idx]
        active_idx = active_idx[is_local]
        ancestor_idx = ancestor_idx[is_local]
        depth[active_idx] += depth[ancestor_idx]
        ancestor[active_idx], is_resolved[active_idx] = (
            ancestor[ancestor_idx],
            is_resolved[ancestor_idx],
        )
        active_idx = active_idx[~is_resolved[active_idx]]
    return pa.record_batch(
        [ids, ancestor, depth, is_resolved], names=links.column_names
    )
