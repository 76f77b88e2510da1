"""Test prompts, completions and loss masks of preference pairs. All chat turns are synthetic."""

import random

import pytest

from tests.llm.support import table, with_conflicting_columns
from tests.support import collect_sorted_tuples
from textsignal.llm.preferences import ChatTemplate, format_preferences

PLAIN_TEMPLATE = ChatTemplate(opening="[", after_role="]", closing="$", separator=" ")


def conversations(spark, chats):
    rows = [
        (n, turn, *msg) for n, chat in enumerate(chats) for turn, msg in enumerate(chat)
    ]
    return table(spark, "conversations", rows[::-1])


def get_loss_mask_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


def render_turns(turns):
    return "".join(f"[{role}]{text}$ " for role, text in turns)


def test_formats_pair_with_default_template(spark):
    chosen = [
        ("user", "Hi 🙂"),
        ("assistant", "Hello 🙂"),
        ("user", "Bye"),
        ("assistant", "Bye"),
    ]
    rejected = [("user", "Hi 🙂"), ("assistant", "No"), ("user", "Bye")]
    pairs = format_preferences(
        conversations(spark, [chosen]), conversations(spark, [rejected])
    )
    [row] = pairs.collect()
    assert (row.n_prompt_turns, row.prompt) == (
        1,
        "<|im_start|>user\nHi 🙂<|im_end|>\n",
    )
    assert (
        row.rejected
        == "<|im_start|>assistant\nNo<|im_end|>\n<|im_start|>user\nBye<|im_end|>\n"
    )
    assert get_loss_mask_texts(row, "chosen") == ["Hello 🙂<|im_end|>", "Bye<|im_end|>"]
    assert get_loss_mask_texts(row, "rejected") == ["No<|im_end|>"]
    assert row.usable


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_random_pairs_match_brute_force(spark, turns_per_part):
    rng = random.Random(4)

    def sample_turns(min_turns):
        messages = [
            (role, text) for role in ("user", "assistant") for text in ("", "é", "yes")
        ]
        return rng.choices(messages, k=rng.randint(min_turns, 4))

    pairs = [
        (prefix + sample_turns(0), prefix + sample_turns(0))
        for prefix in (sample_turns(1) for _ in range(300))
    ]
    sides = (conversations(spark, side) for side in zip(*pairs))
    rows = (
        format_preferences(*sides, PLAIN_TEMPLATE, turns_per_part)
        .orderBy("part")
        .collect()
    )
    for conv_id, pair in enumerate(pairs):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_len = max(
            n for n in range(min(map(len, pair)) + 1) if pair[0][:n] == pair[1][:n]
        )
        assert "".join(row.prompt for row in parts) == render_turns(
            pair[0][:prefix_len]
        )
        responses = [
            [f"{text}$" for role, text in chat[prefix_len:] if role != "user"]
            for chat in pair
        ]
        for side, turns, expected in zip(("chosen", "rejected"), pair, responses):
            assert "".join(row[side] for row in parts) == render_turns(
                turns[prefix_len:]
            )
            assert [
                text for row in parts for text in get_loss_mask_texts(row, side)
            ] == expected
        assert {row.usable for row in parts} == {all(responses)}


@pytest.mark.usefixtures("no_broadcasts")
def test_finds_prompt_boundary_in_multipart_and_short_conversations(spark):
    prefix = [("user", "q"), ("assistant", "a")] * 1500
    sides = (
        [[*prefix, reply, *prefix], [prefix[0], reply]]
        for reply in zip(["assistant"] * 2, "yn")
    )
    pairs = format_preferences(
        *(conversations(spark, side) for side in sides), PLAIN_TEMPLATE
    )
    prompt_turn_counts = [1024, 1024, 952, 0, 0, 0]
    assert collect_sorted_tuples(
        pairs.select("conv_id", "part", "n_prompt_turns", "usable")
    ) == [
        *((0, part, n_turns, True) for part, n_turns in enumerate(prompt_turn_counts)),
        (1, 0, 1, True),
    ]


def test_edge_case_rows(spark):
    long_text = "word " * 200_000
    prefix = [
        (1, None, None, None),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (None, 0, "user"),
    ]
    chosen = table(
        spark, "conversations", [*prefix, *prefix, (1, 7, "assistant", long_text)]
    )
    rejected_turns = [(1, 2, "assistant", None), (2, 0, "user", "")]
    rejected = table(spark, "conversations", prefix + rejected_turns)
    chosen = with_conflicting_columns(chosen, "chosen", "part", "prompt")
    paired, unpaired = (
        format_preferences(chosen, rejected, PLAIN_TEMPLATE)
        .orderBy("conv_id")
        .collect()
    )
    assert paired.prompt == "[unknown]$ [user]a$ [user]b$ "
    assert (
        get_loss_mask_texts(paired, "chosen"),
        get_loss_mask_texts(paired, "rejected"),
    ) == ([f"{long_text}$"], ["$"])
    assert (unpaired.prompt, unpaired.chosen, unpaired.rejected, unpaired.usable) == (
        "",
        "",
        "[user]$ ",
        False,
    )


def test_empty_tables_and_single_shuffle_plan_without_python_udfs(spark, capsys):
    pairs = format_preferences(conversations(spark, []), conversations(spark, []))
    assert pairs.collect() == []
    pairs.explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
    conversations_df = conversations(spark, [[("user", "q")]])
    format_preferences(conversations_df, conversations_df).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
