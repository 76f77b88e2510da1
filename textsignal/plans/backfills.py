"""Backfill the incremental stores from the source tables, batch by batch in arrival order.

Backfills are idempotent: a rerun with the same ``output_dir`` applies only the missing batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date, unix_micros

from textsignal.core.joins import lookup_join
from textsignal.core.storage import resolve_output_folder
from textsignal.functions.splits import is_train
from textsignal.incremental.batches import iter_range_batches
from textsignal.incremental.comments import CorpusStore
from textsignal.incremental.headlines import HeadlineStore, WordCountStore
from textsignal.incremental.prices import PriceStore
from textsignal.operators.headlines import with_day
from textsignal.plans.inputs import load_headline_texts, restore_headline_files
from textsignal.sources.headline_files import load_headline_files
from textsignal.sources.tables import load_table

__all__ = [
    "headline_store_upsert",
    "word_count_incremental_merge",
    "price_store_upsert",
    "daily_corpus_backfill",
]


def headline_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert landed headline files into the headline store, keeping each day's latest delivery."""
    output_dir = resolve_output_folder(spark, output_dir)
    store = HeadlineStore(spark, f"{output_dir}/headline_store")
    store.initialise(with_day(load_table(spark, data_dir, "daily_headlines")))
    headlines = load_headline_files(
        spark, restore_headline_files(spark, data_dir), output_dir
    )
    file_arrivals = load_table(spark, data_dir, "headline_files").select(
        "file_name", "landed_at"
    )
    updates = lookup_join(headlines, file_arrivals, ["file_name"])
    landed_micros = unix_micros("landed_at")
    for batch, batch_df in iter_range_batches(
        updates, landed_micros, store.table.path, sized_by=file_arrivals
    ):
        store.merge(batch_df, batch)
    return store.read()


def word_count_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally add the training headlines to the stored up-day and down-day word counts."""
    store = WordCountStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/word_counts"
    )
    texts = load_headline_texts(spark, data_dir).filter(is_train())
    for batch, batch_df in iter_range_batches(
        texts, unix_date("day"), store.table.path
    ):
        store.add(batch_df, batch)
    return store.read()


def price_store_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched prices, including corrections, into the stored table of prices and labels."""
    store = PriceStore(spark, f"{resolve_output_folder(spark, output_dir)}/price_store")
    prices = load_table(spark, data_dir, "stock_prices")
    for batch, batch_df in iter_range_batches(
        prices, unix_micros("fetched_at"), store.table.path
    ):
        store.apply(batch_df, batch)
    return store.read()


def daily_corpus_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill daily documents from posts, updating them for late-arriving comments and titles."""
    store_dir = f"{resolve_output_folder(spark, output_dir)}/corpus_store"
    store = CorpusStore(spark, store_dir)
    posts = load_table(spark, data_dir, "posts")
    for batch, batch_df in iter_range_batches(posts, col("row_idx"), store_dir):
        store.apply(batch_df, batch)
    return store.read()
