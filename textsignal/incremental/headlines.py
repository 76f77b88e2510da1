"""Incremental stores for headlines and their word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from textsignal.core.joins import lookup_join
from textsignal.core.store import BatchId, Table
from textsignal.operators.headlines import DAY_KEYS, tokenize_headlines
from textsignal.operators.word_scores import count_words_by_class
from textsignal.sources.tables import HEADLINE_COLUMNS, HEADLINE_FIELDS

_DELIVERY_SCHEMA = "struct<landed_at: timestamp, file_name: string, batch: string>"


class HeadlineStore:
    """Stores all rows from the most recently delivered file for each symbol and day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"symbol string, day date, delivery {_DELIVERY_SCHEMA}, label int, {HEADLINE_FIELDS}"
        self.table = Table(spark, path, schema, _keep_latest_deliveries)

    def initialise(self, df: DataFrame) -> None:
        """Seed the store with dated headlines that have no source file. Files override them by day."""
        self._add(
            df.withColumn("delivery", lit(None).cast(_DELIVERY_SCHEMA)), "initial"
        )

    def merge(self, df: DataFrame, batch_id: BatchId) -> None:
        """Merge loaded headline files. Each row must include its file's ``landed_at``."""
        delivery = struct("landed_at", "file_name", lit(str(batch_id)).alias("batch"))
        self._add(df.withColumn("delivery", delivery), batch_id)

    def read(self) -> DataFrame:
        """Return ``symbol, day, file_name, label, top1...top25``."""
        return self.table.read().select(
            *DAY_KEYS, "delivery.file_name", "label", *HEADLINE_COLUMNS
        )

    def _add(self, rows: DataFrame, batch_id: BatchId) -> None:
        self.table.append(
            rows.select(*DAY_KEYS, "delivery", "label", *HEADLINE_COLUMNS), batch_id
        )


class WordCountStore:
    """Stores up-day and down-day counts per training word, in the format ``fit_scores`` expects."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(
            spark, path, "word string, pos bigint, neg bigint", _sum_counts
        )

    def add(self, texts_df: DataFrame, batch_id: BatchId) -> None:
        """Count words in a batch from ``build_headline_texts`` without rereading earlier batches."""
        self.table.append(count_words_by_class(tokenize_headlines(texts_df)), batch_id)

    def read(self) -> DataFrame:
        """Return ``word, pos, neg, total``."""
        return self.table.read().withColumn("total", col("pos") + col("neg"))


def _keep_latest_deliveries(rows: DataFrame) -> DataFrame:
    # Every delivery has a batch. Filtering on that field, not the struct, lets Parquet skip seed rows.
    delivered_df = rows.filter(col("delivery.batch").isNotNull())
    latest_df = delivered_df.groupBy(*DAY_KEYS).agg(F.max("delivery").alias("last"))
    joined_df = lookup_join(rows, latest_df, DAY_KEYS, "left")
    return joined_df.filter(col("delivery").eqNullSafe(col("last"))).drop("last")


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
