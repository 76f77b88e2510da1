"""Tests for conversation root resolution against a pure Python reference traversal."""

import random

import pytest

from tests.support import collect_sorted_tuples
from textsignal.core.session import session_settings
from textsignal.operators import conversations


def walk_to_root(parents, message_id):
    visited = []
    while message_id in parents and message_id not in visited:
        if parents[message_id] is None:
            return message_id, len(visited)
        visited.append(message_id)
        message_id = parents[message_id]
    return None, None


@pytest.mark.parametrize("local_messages", [20, 1_000_000])
def test_roots_match_reference_for_deep_orphaned_cyclic_and_skewed_chains(
    spark, monkeypatch, local_messages
):
    monkeypatch.setattr(conversations, "LOCAL_MESSAGES", local_messages)
    ids = random.Random(5).sample(range(10_000), 700)
    chain_ids = ids[:300]
    orphan_ids = ids[300:340]
    cycle_ids = ids[340:400]
    fan_out_ids = ids[400:]
    parents = {
        **dict(zip(chain_ids, [None, *chain_ids])),
        **dict(zip(orphan_ids, [-1, *orphan_ids])),
        **dict(zip(cycle_ids, [cycle_ids[32], *cycle_ids])),
        **dict.fromkeys(fan_out_ids, chain_ids[150]),
    }
    rows = [*parents.items(), *parents.items()]
    messages_df = spark.createDataFrame(rows, "message_id bigint, reply_to_id bigint")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}
    ):
        roots = collect_sorted_tuples(
            conversations.find_conversation_roots(messages_df)
        )
    assert roots == [
        (message_id, *walk_to_root(parents, message_id))
        for message_id in sorted(parents)
    ]
