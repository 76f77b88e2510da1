"""Persist intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.folders import Folder
from textsignal.core.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SINGLE_TASK_MAX_BYTES = 1 << 20
_SCAN_SPLIT_BYTES = 128 << 20
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    Only local sessions may leave it unset. They use a temporary folder that is removed on exit.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        if not folder and not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        if not sc.getCheckpointDir():
            temp_folder = Folder(
                spark, _make_unique_path(folder or tempfile.gettempdir(), "checkpoints")
            )
            sc.setCheckpointDir(temp_folder.make_temporary())
        return (folder or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path in shared storage."""
    return (
        output_dir.rstrip("/")
        if output_dir
        else _make_unique_path(get_checkpoint_folder(spark), "output")
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is removed when the application exits."""
    return Folder(
        spark, _make_unique_path(get_checkpoint_folder(spark), "scratch")
    ).make_temporary()


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a large intermediate result as Parquet, allowing column pruning downstream."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint of ``df``, preserving its partitions and their order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that is worth parallelizing but too small to give each core a split.

    Tiny and large scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    return (
        df.repartition(cores)
        if _SINGLE_TASK_MAX_BYTES < size_bytes < cores * _SCAN_SPLIT_BYTES
        else df
    )


def repartition_by_input_size(df: DataFrame, bytes_per_partition: int) -> DataFrame:
    """Repartition evenly, with one partition for every ``bytes_per_partition`` of source files.

    ``df`` must derive from a single scan passed through ``repartition_small_scan``, and is returned
    unchanged if one partition per core is enough. When applied directly after
    ``repartition_small_scan``, this shuffle replaces the earlier one.
    """
    scan_node = df._jdf.queryExecution().analyzed().collectLeaves().head()
    num_partitions = math.ceil(
        int(scan_node.stats().sizeInBytes()) / bytes_per_partition
    )
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_partitions) if num_partitions > cores else df


def _make_unique_path(folder: str, purpose: str) -> str:
    return f"{folder.rstrip('/')}/textsignal-{purpose}-{uuid.uuid4().hex}"
