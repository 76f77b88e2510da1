"""Append-only batch tables that support idempotent, resumable upserts.

A table is ordinary partitioned Parquet, with one ``batch=<number>-<id>`` folder per batch. Batch
folders are committed atomically and are immutable. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, month, year
from pyspark.sql.types import StructType

from textsignal.core.folders import Folder
from textsignal.core.joins import Lookup
from textsignal.core.ordering import latest_per_key
from textsignal.core.outputs import overwrite_folder
from textsignal.core.storage import checkpoint

BatchId = int | str
PartitionSpec = tuple[str, Column]

_VERSION = "_version"


def partition_by_month(date_col: str) -> PartitionSpec:
    """Return a spec that partitions a table by the month (``yyyyMM``) of a date column."""
    return "month", year(date_col) * 100 + month(date_col)


class Table:
    """A merge-on-read table, where ``merge`` reduces the rows of all batches to the current state.

    Write cost therefore depends only on batch size. ``partition`` is the column name and non-null
    expression used to partition each batch, so that an update reads only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition: PartitionSpec | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._partition = partition

    def has(self, batch_id: BatchId) -> bool:
        """Return whether a batch has already been appended."""
        return self._folder.count(_batch_folder_name("?" * 8, batch_id)) > 0

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append a batch, skipping it if ``batch_id`` has already been written."""
        if self.has(batch_id):
            return
        df = df.select(self._schema.fieldNames())
        writer = df.write
        if self._partition:
            writer = df.withColumn(*self._partition).write.partitionBy(
                self._partition[0]
            )
        folder_name = _batch_folder_name(f"{self._next_number():08d}", batch_id)
        overwrite_folder(self.spark, f"{self.path}/{folder_name}", writer.parquet)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the merged ``stored_rows`` that later batches do not affect."""
        return self._merge(self.stored_rows(near))

    def stored_rows(self, near: DataFrame | None = None) -> DataFrame:
        """Return the unmerged rows, pruned to the partitions covered by ``near`` if it is given."""
        if near is None or self._partition is None:
            return self._scan([self.path] if self._folder.exists() else [])
        col_name, partition_expr = self._partition
        values = (
            near.agg(collect_set(partition_expr)).first()[0]
            if self._folder.exists()
            else []
        )
        values_csv = ",".join(map(str, values))
        return self._scan(
            self._folder.find(f"batch=*/{col_name}={{{values_csv}}}") if values else []
        )

    def read_batch(self, batch_id: BatchId) -> DataFrame:
        """Return the rows appended by a single batch."""
        return self._scan(self._folder.find(_batch_folder_name("?" * 8, batch_id)))

    def last_batch(self) -> DataFrame:
        """Return the latest batch, for small state tables that each batch rewrites in full."""
        return self._scan(self._folder.find("batch=*", slice(-1, None)))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            nulls = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self.spark.range(1).select(nulls).limit(0)
        return self.spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _next_number(self) -> int:
        return self._folder.count("batch=*") + 1


class KeyedTable(Table):
    """A table with one row per key, where rows from later batches replace earlier ones."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        partition: PartitionSpec | None = None,
    ):
        def deduplicate(df: DataFrame) -> DataFrame:
            return latest_per_key(df, keys, _VERSION).select(df.drop(_VERSION).columns)

        super().__init__(
            spark, path, f"{schema}, {_VERSION} int", deduplicate, partition
        )
        self.keys = list(keys)

    def upsert(self, df: DataFrame, batch_id: BatchId) -> None:
        """Insert new keys and update existing ones, unless this batch has already been applied."""
        self.append(df.withColumn(_VERSION, lit(self._next_number())), batch_id)

    def plus(self, deltas_df: DataFrame, counter_cols: Sequence[str]) -> DataFrame:
        """Return each key in ``deltas_df`` with its deltas added to the stored ``counter_cols``."""
        deltas_df = checkpoint(deltas_df.select(*self.keys, *counter_cols))
        changed_keys = Lookup(deltas_df.select(self.keys), self.keys, stored=True)
        stored_df = self._merge(
            changed_keys.join(self.stored_rows(near=deltas_df), "left_semi")
        )
        sums = [F.sum(name).alias(name) for name in counter_cols]
        return (
            stored_df.select(deltas_df.columns)
            .union(deltas_df)
            .groupBy(self.keys)
            .agg(*sums)
        )


def _batch_folder_name(sequence_number: str, batch_id: BatchId) -> str:
    return f"batch={sequence_number}-{quote(str(batch_id), '')}"
