"""Broadcast and salted joins of a large, possibly skewed table with a lookup table of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from textsignal.core.storage import checkpoint

BROADCAST_SETTING = "spark.textsignal.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Fraction of the large side sampled to detect hot keys. Affects partition balance, not results.
HOT_KEY_SAMPLE_FRACTION = 0.02
# Maximum number of keys that ``push_down_key_filter`` pushes down to a scan.
MAX_PUSHDOWN_KEYS = 1000

_SLOT_BYTES = 8


class Lookup:
    """The lookup side of a join, such as a vocabulary, a set of thread ids or a price table.

    The table is checkpointed, unless already ``stored``, and its size is estimated. If it is within
    the broadcast threshold, it is broadcast to avoid shuffling the other side. Otherwise a salted
    join distributes each hot key of the other side across tasks in proportion to its frequency.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str], stored: bool = False):
        self.on = list(on)
        self.rows = rows if stored else checkpoint(rows)
        row_bytes = _estimate_row_bytes(
            [(col(field.name), field.dataType) for field in rows.schema]
        )
        self.size, total_bytes = self.rows.agg(count("*"), F.sum(row_bytes)).first()
        self.is_small = (total_bytes or 0) <= get_broadcast_threshold(rows.sparkSession)

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``facts`` to the lookup table. Supports inner, left, left_semi and left_anti."""
        if self.is_small:
            return facts.join(broadcast(self.rows), self.on, how)
        return salted_join(facts, self.rows, self.on, how)

    def join_occurrences(self, tokens: DataFrame, how: str = "inner") -> DataFrame:
        """Join heavily duplicated rows, weighting each result row by an ``occurrences`` count.

        Duplicates are pre-aggregated only when the join requires a shuffle.
        """
        if "occurrences" in tokens.columns:
            return self.join(tokens, how)
        if self.is_small:
            return self.join(
                tokens.withColumn("occurrences", lit(1).cast("bigint")), how
            )
        token_counts = tokens.groupBy(tokens.columns).agg(
            count("*").alias("occurrences")
        )
        # The non-key columns come from the source texts, so this filter runs before tokenisation.
        source_hash = xxhash64(
            lit(0), *(name for name in tokens.columns if name not in self.on)
        )
        sample = tokens.filter(
            pmod(source_hash, round(1 / HOT_KEY_SAMPLE_FRACTION)) == 0
        )
        return salted_join(token_counts, self.rows, self.on, how, sample)


def salted_join(
    facts: DataFrame,
    rows: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys detected in a ``sample`` of ``facts``."""
    if sample is None:
        sample = facts.select(*on).sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
    # Compare keys as a struct so that hot null keys are also matched and salted.
    join_key = struct(*on)
    hot_keys_df = broadcast(
        hot_keys(sample, on).select(join_key.alias("_hot_key"), "_salts")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, join_key == col("_hot_key"), "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    # Salt by partition id: unlike a random salt it is stable across task retries, and unlike
    # a row hash it also separates exact duplicates.
    salted_facts = add_salt(facts, spark_partition_id() % num_salts)
    replicated_lookup = add_salt(rows, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def occurrences(tokens: DataFrame) -> Column:
    """Return the token count per row: ``occurrences`` if pre-aggregated, otherwise 1."""
    return col("occurrences") if "occurrences" in tokens.columns else lit(1)


def select_token_columns(tokens: DataFrame, *names: str) -> DataFrame:
    """Select the named columns, plus ``occurrences`` if present."""
    return tokens.select(*names, *{"occurrences"}.intersection(tokens.columns))


def lookup_join(
    facts: DataFrame, rows: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to ``rows`` through a single-use ``Lookup``."""
    return Lookup(rows, on).join(facts, how)


def push_down_key_filter(stored: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Prefilter a scan to rows whose string ``key`` appears in ``keys_df``, where possible.

    Up to ``MAX_PUSHDOWN_KEYS`` keys become an IN predicate that Parquet checks against its
    statistics and dictionaries. With more keys the scan is unfiltered, so callers must still join.
    """
    keys = keys_df.select(F.hex(key)).dropna().distinct().take(MAX_PUSHDOWN_KEYS + 1)
    if len(keys) > MAX_PUSHDOWN_KEYS:
        return stored
    literals = ", ".join(f"string(X'{hex_key}')" for (hex_key,) in keys)
    return stored.filter(f"{key} IN ({literals})" if keys else "false")


def join_group_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Inner-join each row to its group's summary row, dropping unmatched rows.

    Without ``by``, the summary must have at most one row and is used as a scalar subquery.
    """
    if by:
        return lookup_join(rows, summary, by)
    enriched_df = rows.withColumn("_summary", summary.select(struct("*")).scalar())
    return enriched_df.filter(col("_summary").isNotNull()).select(
        *rows.columns, "_summary.*"
    )


def with_group_aggregates(
    rows: DataFrame, by: Sequence[str] = (), **aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would put a group in one task."""
    if by:
        rows = checkpoint(rows)
    summary = rows.groupBy(*by).agg(*(expr.alias(name) for name, expr in aggs.items()))
    return join_group_summary(rows, summary, by)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the ``Lookup`` broadcast threshold in bytes, or -1 if auto-broadcast is disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def hot_keys(sample: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return keys that fill over half a shuffle partition, with their salt counts in ``_salts``.

    Relative frequencies sum to one, so there are fewer than two hot keys per shuffle partition.
    """
    num_buckets = 2 * int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = sample.groupBy(*on).count()
    key_stats = with_group_aggregates(key_counts, _sampled=F.sum("count"))
    num_salts = ceil(col("count") * num_buckets / col("_sampled")).cast("int")
    return checkpoint(
        key_stats.select(*on, num_salts.alias("_salts")).filter(col("_salts") > 1)
    )


def _estimate_row_bytes(fields: Sequence[tuple[Column, DataType]]) -> Column:
    """Estimate the in-memory size of a Spark row or struct, in bytes."""
    return sum(
        (_estimate_value_bytes(value, kind) for value, kind in fields), lit(_SLOT_BYTES)
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value), lit(0)) + slot_bytes + slot_bytes
    if isinstance(kind, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
        return coalesce(array_bytes, lit(0)) + slot_bytes
    if isinstance(kind, StructType):
        return (
            _estimate_row_bytes([(value[field.name], field.dataType) for field in kind])
            + slot_bytes
        )
    return slot_bytes
