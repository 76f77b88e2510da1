"""A DataFrame-backed Bloom filter, built with an aggregation and probed with a join."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from textsignal.core.joins import Lookup, lookup_join

BLOCK_LONGS = 512
# Headroom to maintain the target false-positive rate when keys hash unevenly across blocks.
CAPACITY_FACTOR = 1.1


class BloomFilter:
    """A blocked Bloom filter over a key column, with blocks of at most 4 KiB.

    All bits of a key are in one block, so a probe needs one join. A filter that is too large to
    broadcast is probed by shuffling the distinct keys, so it need not fit on one machine.
    """

    def __init__(self, members: DataFrame, key: str, capacity: int, error_rate: float):
        if not 0 < error_rate < 1:
            raise ValueError("The false-positive rate must lie between 0 and 1")
        num_bits = CAPACITY_FACTOR * capacity * -math.log(error_rate) / math.log(2) ** 2
        num_longs = 1 + math.ceil(num_bits / 64)
        self.key = key
        # The low six bits of a probe hash select a bit within a 64-bit slot.
        self._probes = [
            f"hash({seed}, _hash)" for seed in range(math.ceil(-math.log2(error_rate)))
        ]
        self._block_count = math.ceil(num_longs / BLOCK_LONGS)
        self._block_longs = math.ceil(num_longs / self._block_count)
        self._blocks = Lookup(self._fill(members), ["_block"])

    @property
    def bits(self) -> int:
        """The size of the filter in bits."""
        return self._block_count * self._block_longs * 64

    def with_answer(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column flagging possible members: always true for members, false for null keys."""
        if self._blocks.is_small:
            return self._probed(df, output_col)
        matched_keys = self._probed(df.select(self.key).distinct(), output_col).filter(
            output_col
        )
        joined = lookup_join(df, matched_keys, [self.key], "left")
        return joined.select(*df.columns, col(output_col).isNotNull().alias(output_col))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.with_answer(df, "_passes").filter("_passes").drop("_passes")

    def _probed(self, df: DataFrame, output_col: str) -> DataFrame:
        # Unlike chained conditions, a bitwise AND generates code small enough for the JVM to compile.
        bit_exprs = [
            f"shiftright(get(_bits, {self._slot(probe)}), {probe})"
            for probe in self._probes
        ]
        might_contain = col(self.key).isNotNull() & (
            expr(" & ".join([*bit_exprs, "1"])) == 1
        )
        return self._blocks.join(self._hashed(df)).select(
            *df.columns, might_contain.alias(output_col)
        )

    def _hashed(self, df: DataFrame) -> DataFrame:
        """Add the key's block ID and the base hash used to derive its probes after the join."""
        block_id = pmod(xxhash64(self.key), self._block_count)
        return df.withColumns({"_block": block_id, "_hash": xxhash64(lit(1), self.key)})

    def _slot(self, probe: str) -> str:
        return f"shiftrightunsigned({probe}, 6) % {self._block_longs}"

    def _fill(self, members: DataFrame) -> DataFrame:
        set_bits = (
            self._hashed(members)
            .select("_block", explode(array(*map(expr, self._probes))).alias("probe"))
            .selectExpr(
                "_block",
                f"{self._slot('probe')} AS slot",
                "shiftleft(1L, probe) AS bits",
            )
        )
        empty_slots = members.sparkSession.range(self.bits // 64).selectExpr(
            f"id div {self._block_longs}", f"id % {self._block_longs}", "0L"
        )
        sorted_slots = sort_array(collect_list(struct("slot", "bits")))
        return (
            set_bits.union(empty_slots)
            .groupBy("_block", "slot")
            .agg(bit_or("bits").alias("bits"))
            .groupBy("_block")
            .agg(sorted_slots["bits"].alias("_bits"))
        )
