"""Split historical data into consecutive batches for backfilling a store."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

from textsignal.core.outputs import ensure

BACKFILL_BATCHES = 3


def iter_range_batches(
    df: DataFrame,
    order_col: Column,
    store_path: str,
    num_batches: int = BACKFILL_BATCHES,
    sized_by: DataFrame | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(batch_id, batch_df)`` for similar-sized ranges of a non-null numeric ``order_col``.

    Range boundaries are persisted next to the store, so a resumed backfill gets the same batches.
    To avoid an extra scan of ``df``, pass a smaller table with the same ``order_col``, such as a
    file listing, as ``sized_by`` to compute the boundaries from it instead.
    """
    quantiles = percentile_approx(
        order_col, [i / num_batches for i in range(1, num_batches + 1)]
    )
    bounds_df = (df if sized_by is None else sized_by).agg(
        quantiles.alias("upper_ends")
    )
    bounds = (
        ensure(df.sparkSession, f"{store_path}_batches", lambda: bounds_df)
        .first()
        .upper_ends
    )
    for batch_id, (lower, upper) in enumerate(
        pairwise([None, *(bounds or [])[:-1], None])
    ):
        batch_df = df if lower is None else df.filter(order_col > lower)
        yield batch_id, (
            batch_df if upper is None else batch_df.filter(order_col <= upper)
        )
