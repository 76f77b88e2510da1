"""Incremental price and label stores that handle late-arriving data and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    floor,
    lag,
    lit,
    make_date,
    max_by,
    stack,
    struct,
)

from textsignal.core.joins import Lookup
from textsignal.core.ordering import latest_per_key, top_k_per_group
from textsignal.core.store import BatchId, KeyedTable, Table, partition_by_month
from textsignal.operators.prices import (
    PRICE_KEYS,
    symbol_date_window,
    filter_valid_fetches,
    with_change,
)

_LABELLED_PRICE_SCHEMA = (
    "symbol string, trade_date date, price double, fetched_at timestamp, "
    "pct_change double, label int"
)
_PREVIOUS_PRICE_SCHEMA = (
    "previous_date date, previous_price double, previous_fetched_at timestamp"
)


class PriceStore:
    """Stores the current price, change and label per symbol and trade date, partitioned by month.

    An index table lists the months in which each symbol has prices.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            PRICE_KEYS,
            _LABELLED_PRICE_SCHEMA,
            partition_by_month("trade_date"),
        )
        self.months = Table(spark, f"{path}_months", "symbol string, months array<int>")

    def apply(self, df: DataFrame, batch_id: BatchId) -> None:
        """Upsert the dates that a batch adds or corrects, and the next priced date after each.

        Reads only the months in the batch and each symbol's previous and next months with prices.
        """
        by_month = partition_by_month("trade_date")
        is_new = col("is_new")
        incoming_df = (
            filter_valid_fetches(df)
            .withColumn("is_new", lit(True))
            .withColumn(*by_month)
        )
        index_df = self.months.last_batch().select(
            "symbol", explode("months"), lit(False)
        )
        months_df = incoming_df.select("symbol", "month", "is_new").union(index_df)
        months_df = months_df.groupBy("symbol", "month").agg(
            F.max(is_new).alias("is_new")
        )
        month_window = Window.partitionBy("symbol").orderBy("month").rowsBetween(-1, 1)
        scan_months = months_df.withColumn(
            "is_new", F.max(is_new).over(month_window)
        ).filter(is_new)
        scan_months = Lookup(scan_months.drop("is_new"), ["symbol", "month"])

        month_start = make_date(floor(col("month") / 100), col("month") % 100, lit(1))
        stored_df = self.table.stored_rows(
            near=scan_months.rows.select(month_start.alias("trade_date"))
        )
        stored_df = stored_df.withColumn(*by_month).withColumn("is_new", lit(False))
        stored_df = scan_months.join(stored_df, "left_semi")
        latest = max_by(
            struct("price", "fetched_at", is_new), struct("fetched_at", ~is_new)
        )
        grouped = incoming_df.union(stored_df.select(incoming_df.columns)).groupBy(
            *PRICE_KEYS
        )
        history_df = with_change(
            grouped.agg(latest.alias("quote")).select(*PRICE_KEYS, "quote.*")
        )
        needs_upsert = is_new | lag(is_new, default=False).over(symbol_date_window())
        self.table.upsert(
            history_df.withColumn("moved", needs_upsert).filter("moved"), batch_id
        )
        new_index_df = months_df.groupBy("symbol").agg(
            collect_list("month").alias("months")
        )
        self.months.append(new_index_df, batch_id)

    def read(self) -> DataFrame:
        """Return ``symbol, trade_date, price, fetched_at, pct_change, label``."""
        return self.table.read()


class LatestLabelStore:
    """Stores each symbol's price change and label for its latest priced date.

    Prices are never deleted, so each batch only needs to read and write the two most recent dates
    per symbol.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, f"{_LABELLED_PRICE_SCHEMA}, {_PREVIOUS_PRICE_SCHEMA}"
        )

    def apply(self, df: DataFrame, batch_id: BatchId) -> None:
        """Update the symbols that have valid prices in a batch of fetches."""
        incoming_df = filter_valid_fetches(df)
        state_df = self.table.last_batch()
        latest_cols = ["trade_date", "price", "fetched_at"]
        previous_cols = ["previous_date", "previous_price", "previous_fetched_at"]
        stored_df = state_df.select(
            "symbol", stack(lit(2), *latest_cols, *previous_cols)
        )
        prices_df = latest_per_key(incoming_df.union(stored_df.dropna()), PRICE_KEYS)
        history_df = with_change(prices_df).withColumn(
            "previous_fetched_at", lag("fetched_at").over(symbol_date_window())
        )
        self.table.append(
            top_k_per_group(history_df, ["symbol"], [desc("trade_date")], 1), batch_id
        )

    def read(self) -> DataFrame:
        """Return ``symbol, trade_date, price, previous_date, pct_change, label``."""
        labels_df = self.table.last_batch()
        return labels_df.select(
            *PRICE_KEYS, "price", "previous_date", "pct_change", "label"
        )
