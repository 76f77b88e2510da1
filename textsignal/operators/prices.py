"""Closing prices, their daily changes and the derived up/down labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, desc, lag, last, struct, when

from textsignal.core.ordering import latest_per_key
from textsignal.functions.values import direction, is_finite

INDEX_SYMBOL = "SP500"
PRICE_KEYS = ("symbol", "trade_date")


def price_rejection_reason() -> Column:
    """Return the reason a fetch's ``close_price`` is invalid, or null if it is valid."""
    price = col("close_price")
    return (
        when(price.isNull(), "missing_price")
        .when(~is_finite(price), "not_finite")
        .when(price <= 0, "not_positive")
    )


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Return ``symbol, trade_date, price, fetched_at`` for fetches with a finite positive price."""
    price = col("close_price")
    valid_fetches = fetches.filter(is_finite(price) & (price > 0))
    return valid_fetches.select(*PRICE_KEYS, price.alias("price"), "fetched_at")


def current_prices(fetches: DataFrame) -> DataFrame:
    """Return the latest valid fetch per symbol and date, ignoring any later invalid fetches."""
    return latest_per_key(filter_valid_fetches(fetches), PRICE_KEYS)


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by trade date.

    With one row per date, partition size is bounded by the number of calendar days.
    """
    return Window.partitionBy("symbol").orderBy("trade_date")


def with_change(prices: DataFrame) -> DataFrame:
    """Add ``previous_date, previous_price, pct_change, label``; null on a symbol's first date."""
    previous_price = lag("price").over(symbol_date_window())
    pct_change = 100 * (col("price") / previous_price - 1)
    return prices.withColumns(
        {
            "previous_date": lag("trade_date").over(symbol_date_window()),
            "previous_price": previous_price,
            "pct_change": pct_change,
            "label": direction(pct_change),
        }
    )


def compute_price_changes(fetches: DataFrame) -> DataFrame:
    """Compute the change from the previous available price, dropping each symbol's first date."""
    return (
        with_change(current_prices(fetches))
        .dropna(subset="previous_date")
        .drop("fetched_at")
    )


def compute_daily_changes(fetches: DataFrame) -> DataFrame:
    """Return price changes as ``symbol, day, pct_change, label`` for joining to texts."""
    day = col("trade_date").alias("day")
    return compute_price_changes(fetches).select("symbol", day, "pct_change", "label")


def index_changes(index_prices: DataFrame) -> DataFrame:
    """Return the daily changes of the index as ``day, sp500, label``."""
    changes = compute_daily_changes(index_prices.filter(col("symbol") == INDEX_SYMBOL))
    return changes.select("day", col("pct_change").alias("sp500"), "label")


def asof_join_changes(days: DataFrame, changes: DataFrame) -> DataFrame:
    """As-of join each distinct ``symbol, day`` to the first change on or after that day.

    ``changes`` is the output of ``compute_daily_changes``. Both sides are unioned into one timeline
    per symbol, with at most two rows per calendar day, and each day is backfilled from the next
    change. ``trade_date, pct_change, label`` are null if there is none.
    """
    change = struct(col("day").alias("trade_date"), "pct_change", "label")
    timeline = changes.select("symbol", "day", change.alias("change")).unionByName(
        days.select("symbol", "day").distinct(), allowMissingColumns=True
    )
    is_requested_day = col("change").isNull()
    backfill_window = Window.partitionBy("symbol").orderBy(
        desc("day"), is_requested_day
    )
    return (
        timeline.withColumn(
            "ahead", last("change", ignorenulls=True).over(backfill_window)
        )
        .filter(is_requested_day)
        .select("symbol", "day", "ahead.*")
    )
