"""Order-dependent operations that avoid processing a whole table or a hot key in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from textsignal.core.storage import checkpoint
from textsignal.functions.values import array_literal

# ``monotonically_increasing_id`` stores the row number in this many bits, below the partition ID.
_ROW_BITS = 33


def latest_per_key(
    df: DataFrame, keys: Sequence[str], time_col: str = "fetched_at"
) -> DataFrame:
    """Return the latest row per key by ``time_col``, partially aggregating before the shuffle."""
    values = struct([name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(max_by(values, time_col).alias("newest"))
    return latest_df.select(*keys, "newest.*")


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task sends up to ``k`` rows per group.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= k)


def with_monotonic_id(
    df: DataFrame, order_by: Sequence[Column | str], id_col: str
) -> DataFrame:
    """Add a unique ID that increases with ``order_by``. IDs may have gaps."""
    return checkpoint(
        df.orderBy(*order_by).withColumn(id_col, monotonically_increasing_id())
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. ``order_by`` must be a total ordering.

    The table is range-partitioned. Each partition computes its own running sum, offset by the
    total of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(*order_by)
    ranges_df = checkpoint(partitioned_df.withColumn("_range", spark_partition_id()))
    frame = (Window.unboundedPreceding, -1)
    # There is only one total per shuffle partition, regardless of table size.
    totals_df = ranges_df.groupBy("_range").agg(F.sum(value).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range").rowsBetween(*frame))
    offsets_df = broadcast(totals_df.select("_range", offset.alias("_start")))
    local_sum = F.sum(value).over(
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*frame)
    )
    prefix_sum = coalesce("_start", lit(0)) + coalesce(local_sum, lit(0))
    return ranges_df.join(offsets_df, "_range").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index. ``order_by`` must be a total ordering."""
    return to_consecutive_ids(with_monotonic_id(df, order_by, index_col), index_col)


def to_consecutive_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Convert a materialized ``monotonically_increasing_id`` column to consecutive 0-based IDs."""
    partition_id = shiftright(id_col, _ROW_BITS)
    # Collects only one count per shuffle partition, regardless of table size.
    counts = dict(df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (counts.get(i, 0) for i in range(max(counts, default=0))), initial=0
    )
    offset = array_literal(list(offsets), "array<bigint>")[partition_id]
    return df.withColumn(id_col, offset + col(id_col) % (1 << _ROW_BITS))
