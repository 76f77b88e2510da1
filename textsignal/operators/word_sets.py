"""Word sets for similarity search.

A set is an array of 64-bit word hashes. A set too large for one row is hash-partitioned into
*pieces*, and every result computed from sets can be merged across pieces.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    log2,
    octet_length,
    pmod,
    shiftright,
    struct,
    transform,
    when,
    xxhash64,
)

from textsignal.core.joins import Lookup, with_group_aggregates
from textsignal.core.storage import checkpoint

# Maximum text size per set to collect in one task. Larger sets have their words deduplicated first.
GATHERED_BYTES = 1 << 20
PIECE_WORDS = 1 << 16

SKETCH_COLUMNS = tuple(f"sketch_{index}" for index in range(8))


class WordSets:
    """Deduplicated word sets for the training and test splits.

    ``copies`` maps each set's ``keys..., split`` to its ``set_id``, a 128-bit fingerprint of its
    words. ``pieces`` holds each distinct set once per split, as rows of ``split, set_id, size``,
    the ``SKETCH_COLUMNS`` and ``piece, pieces, hashes``.
    """

    def __init__(self, texts: DataFrame, keys: Sequence[str], words: Column | str):
        self.keys = list(keys)
        pieces = checkpoint(build_set_pieces(texts, [*keys, "split"], words))
        summaries = checkpoint(_summarize_sets(pieces, [*keys, "split"]))
        self.copies = summaries.select(*keys, "split", "set_id")
        min_key = F.min(struct(*keys)).alias("first")
        distinct_sets = summaries.groupBy(
            "split", "set_id", "size", *SKETCH_COLUMNS
        ).agg(min_key)
        canonical_sets = distinct_sets.select(
            "first.*", "set_id", "size", *SKETCH_COLUMNS
        )
        self.pieces = checkpoint(pieces.join(canonical_sets, self.keys).drop(*keys))

    @cached_property
    def has_pieces(self) -> bool:
        """Whether any set is partitioned into more than one piece."""
        return self.pieces.filter(col("pieces") > 1).count() > 0


def build_set_pieces(
    texts: DataFrame, keys: Sequence[str], words: Column | str
) -> DataFrame:
    """Hash the distinct ``words`` of each key's ``text`` into ``keys..., piece, pieces, hashes``.

    ``pieces`` is a power of two, nearly always 1. Each hash goes to piece ``hash mod pieces``.
    """
    text_sizes = texts.groupBy(*keys).agg(F.sum(octet_length("text")).alias("bytes"))
    large_keys = Lookup(
        text_sizes.filter(col("bytes") > GATHERED_BYTES).select(*keys), keys
    )
    hashes = transform(words, lambda word: xxhash64(word))
    one = lit(1).cast("bigint")
    small_sets = (
        (large_keys.join(texts, "left_anti") if large_keys.size else texts)
        .select(*keys, array_distinct(hashes).alias("hashes"))
        .groupBy(*keys)
        .agg(array_distinct(flatten(collect_list("hashes"))).alias("hashes"))
        .select(*keys, (one - 1).alias("piece"), one.alias("pieces"), "hashes")
    )
    if not large_keys.size:
        return small_sets

    exploded_hashes = large_keys.join(texts, "left_semi").select(
        *keys, explode(hashes).alias("hash")
    )
    log2_pieces = greatest(ceil(log2(count("*") / PIECE_WORDS)), lit(0))
    partitioned_sets = (
        with_group_aggregates(
            exploded_hashes.distinct(),
            keys,
            pieces=F.pow(2.0, log2_pieces).cast("bigint"),
        )
        .groupBy(*keys, pmod("hash", "pieces").alias("piece"), "pieces")
        .agg(collect_list("hash").alias("hashes"))
    )
    return small_sets.union(partitioned_sets)


def _summarize_sets(pieces: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys..., set_id, size`` and a bitmap sketch for each non-empty set.

    Each word flips one bit of the sketch.
    """
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    sketch_index = pmod(shiftright("hash", 6), len(SKETCH_COLUMNS))
    sketch = [
        bit_xor(when(sketch_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(SKETCH_COLUMNS)
    ]
    fingerprint = struct(
        bit_xor("hash").alias("high"), bit_xor(xxhash64("hash")).alias("low")
    )
    exploded_hashes = pieces.select(*keys, explode("hashes").alias("hash"))
    return exploded_hashes.groupBy(*keys).agg(
        fingerprint.alias("set_id"), count("*").alias("size"), *sketch
    )
