"""Structured Streaming helpers for replay, deduplication and exactly-once processing."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from textsignal.core.folders import Folder
from textsignal.core.outputs import overwrite_folder
from textsignal.core.session import is_local, session_settings
from textsignal.core.storage import checkpoint

BatchHandler = Callable[[DataFrame, int], None]

REPLAY_BATCHES = 3

# Without a watermark, state outgrows the JVM heap. Session settings override these defaults.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


def run_available_now(
    stream: DataFrame, handler: BatchHandler, output_dir: str
) -> None:
    """Call ``handler(batch_df, batch_id)`` for each micro-batch of new data since the last run.

    On restart, Spark replays the uncommitted batch with the same ID. The stores skip batch IDs
    they have already applied, so no rows are lost or duplicated.
    """
    _start(stream, handler, output_dir).awaitTermination()


def run_stateful_available_now(
    stream: DataFrame, handler: BatchHandler, output_dir: str
) -> None:
    """Run a stateful stream like ``run_available_now``, using the RocksDB state store.

    State is only updated when a batch is computed, so each batch is materialized exactly once,
    even if ``handler`` reads it twice or skips it because it was written before a restart.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        handler(checkpoint(batch_df), batch_id)

    spark = stream.sparkSession
    # A query copies the session config at startup, so the overrides are only needed until then.
    with _QUERY_START_LOCK, session_settings(spark, _get_state_store_config(spark)):
        query = _start(stream, materialize_and_process, output_dir)
    query.awaitTermination()


def replay_as_stream(
    df: DataFrame, output_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a static table as about ``num_batches`` micro-batches to backfill a streaming job."""
    spark = df.sparkSession
    source_dir = Folder(spark, f"{output_dir}/feed")
    if not source_dir.exists():
        writer = df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        )
        overwrite_folder(spark, source_dir.location, writer.parquet)
    files_per_batch = max(source_dir.count("part-*") // num_batches, 1)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(source_dir.location)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, regardless of how often or how late duplicates arrive.

    Spark's stateful deduplication shuffles all rows with the same key to one task. Each Arrow
    batch is deduplicated before the shuffle so that a hot key cannot overload that task.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(np.asarray(batch[key]), return_index=True)
            yield batch.take(first_indices)

    return stream.mapInArrow(deduplicate_arrow_batches, stream.schema).dropDuplicates(
        [key]
    )


def _start(stream: DataFrame, handler: BatchHandler, output_dir: str) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handler)
        .trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{output_dir}/stream_checkpoint")


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_CONFIG.items()
    }
    if is_local(spark):
        # Each shuffle partition has its own state store; local mode gains nothing from hundreds.
        cores = spark.sparkContext.defaultParallelism
        settings[_SHUFFLE_PARTITIONS_KEY] = str(
            min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), cores)
        )
    return settings
