"""Format preference pairs for training as a shared prompt and two completions with loss masks.

Uses only built-in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    floor,
    length,
    lit,
    min_by,
    nullifzero,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from textsignal.core.joins import lookup_join

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening + role + after_role + text + closing + separator``.

    The loss mask covers the text and ``closing`` of turns whose role is ``learned_role``. Defaults
    to the ChatML format.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    learned_role: str = "assistant"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return array_join(transform(turns, self._rendered), "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask for ``render(turns)`` as character spans, end exclusive."""

        def accumulate_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + length(self._header(turn))
            end = start + length(turn["text"]) + len(self.closing)
            spans = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            return struct(
                (end + len(self.separator)).alias("length"),
                when(self.is_learned(turn), spans)
                .otherwise(acc["spans"])
                .alias("spans"),
            )

        acc_schema = "struct<length: int, spans: array<struct<start: int, end: int>>>"
        return aggregate(
            turns, struct(lit(0), array()).cast(acc_schema), accumulate_turn
        )["spans"]

    def is_learned(self, turn: Column) -> Column:
        """Return whether a turn contributes to the loss."""
        return turn["role"] == self.learned_role

    def _header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def _rendered(self, turn: Column) -> Column:
        return concat(
            self._header(turn), turn["text"], lit(self.closing + self.separator)
        )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Pair two ``conv_id, turn, role, text`` DataFrames by ``conv_id`` and render each pair.

    Returns ``conv_id, part, n_prompt_turns, prompt, chosen, chosen_mask, rejected, rejected_mask,
    usable``. The prompt is the longest common prefix of turns, compared by role and text. Each
    side's remaining turns form its completion, and its mask lists the spans included in the loss.
    A pair is ``usable`` if both completions have a turn that contributes to the loss. Identical
    and unmatched conversations are also returned, but are not usable.

    A pair produces one row (part 0) if its turn numbers are below ``turns_per_part``. Longer pairs
    are split into multiple parts so that no row or task holds an unbounded conversation; both
    sides must then use the same turn numbering. Concatenating the parts in order gives the full
    texts, and mask offsets are relative to the start of each part.

    Rows are deduplicated, and turns with the same number are ordered by role and text. A null turn
    defaults to 0, a null role to ``unknown`` and a null text to the empty string. Rows with a null
    ``conv_id`` are dropped. Other columns are ignored, and empty inputs produce an empty result.
    """
    side_dfs = [
        _prepare_turns(df, side, turns_per_part)
        for df, side in zip((chosen, rejected), _SIDES)
    ]
    turns = side_dfs[0].unionByName(side_dfs[1], allowMissingColumns=True)
    num_prompt_turns = (
        when(col("part") > col("fork_part"), 0)
        .when(col("part") == col("fork_part"), col("fork") - 1)
        .otherwise(size("chosen"))
    )
    parts = _build_parts_with_divergence(turns, template).withColumn(
        "shared", num_prompt_turns
    )
    completion_cols = []
    for side in _SIDES:
        completion = F.slice(side, col("shared") + 1, size(side))
        completion_cols += template.render(completion).alias(side), template.mask(
            completion
        ).alias(f"{side}_mask")
    prompt = template.render(F.slice("chosen", 1, col("shared"))).alias("prompt")
    return parts.select(
        "conv_id",
        "part",
        col("shared").alias("n_prompt_turns"),
        prompt,
        *completion_cols,
        "usable",
    )


def _prepare_turns(df: DataFrame, side: str, turns_per_part: int) -> DataFrame:
    turn_number = coalesce(col("turn").cast("bigint"), lit(0))
    turn = struct(
        turn_number.alias("turn"),
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    part = floor(turn_number / turns_per_part).alias("part")
    return df.filter(col("conv_id").isNotNull()).select(
        "conv_id", part, turn.alias(side)
    )


def _group_turns_into_parts(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, part, chosen, rejected`` and ``fork``, the first differing position."""
    sorted_turns = [sort_array(collect_set(side)).alias(side) for side in _SIDES]
    turns_match = zip_with(
        *_SIDES, lambda a, b: a.dropFields("turn").eqNullSafe(b.dropFields("turn"))
    )
    parts = turns.groupBy("conv_id", "part").agg(*sorted_turns)
    return parts.withColumn(
        "fork", nullifzero(array_position(turns_match, False)).cast("int")
    )


def _build_parts_with_divergence(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Group turns into parts, adding ``usable`` and ``fork_part`` (first divergent part, if any).

    Single-part pairs derive both columns from their own row, so their text is shuffled only once.
    Only multi-part pairs are pre-aggregated and joined back.
    """
    divergent_part = when(col("fork").isNotNull(), col("part"))

    def part_has_loss_turn(side: str) -> Column:
        return exists(F.slice(side, "fork", size(side)), template.is_learned)

    def completion_has_loss_turn(side: str) -> Column:
        last_loss_part = F.max(when(exists(side, template.is_learned), col("part")))
        return min_by(part_has_loss_turn(side), divergent_part) | (
            last_loss_part > F.min(divergent_part)
        )

    def check_both_sides(predicate: Callable[[str], Column]) -> Column:
        return coalesce(predicate("chosen") & predicate("rejected"), lit(False))

    multipart_ids = turns.filter(col("part") != 0).select("conv_id").distinct()
    multipart_pairs = _group_turns_into_parts(
        lookup_join(turns, multipart_ids, ["conv_id"], "left_semi")
    ).groupBy("conv_id")
    summaries = multipart_pairs.agg(
        F.min(divergent_part).alias("fork_part"),
        check_both_sides(completion_has_loss_turn).alias("usable"),
    )
    resolved_cols = {
        "fork_part": coalesce("fork_part", divergent_part),
        "usable": coalesce("usable", check_both_sides(part_has_loss_turn)),
    }
    return lookup_join(
        _group_turns_into_parts(turns), summaries, ["conv_id"], "left"
    ).withColumns(resolved_cols)
