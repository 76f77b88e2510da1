"""Read and restore landing folders, which hold raw text files for ingestion.

Files may be nested at any depth and tagged by Hive-style folder names, as in ``symbol=ACME/a.csv``.
The ``file_name`` tag holds a file's original name.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    when,
)

from textsignal.core.folders import Folder
from textsignal.core.joins import Lookup
from textsignal.core.outputs import overwrite_folder
from textsignal.core.session import run_concurrently, session_settings

# Read files line by line so that Spark can split even a single large file across tasks.
_LINE_SCHEMA = "value string"
_LINE_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BLOCK_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.files.openCostInBytes",
)
_EMPTY_TAG = "__HIVE_DEFAULT_PARTITION__"
# Restored files get an extra line break so that scans don't skip empty ones. Unlike LF, CRLF
# never alters the last line.
_TRAILING_NEWLINE = "\r\n"
# Tag values that might not fit in a folder name are hashed. A lookup table keeps the originals.
_PLAIN_TAG_PATTERN = r"\A[ -~]{0,64}\z"
_HASHED_TAGS_PATH = "_hashed/tags"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder or a single file as ``path, block, block_size, is_split, line``.

    A *block* is the file split read by one task, identified by its byte offset. Blocks must be
    identical in every pass, so the session's minimum partition count is pinned to its current value.
    """
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    with limit_listing_parallelism(spark):
        return _select_line_columns(
            spark.read.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS).text(folder)
        )


def stream_lines(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream lines from new files in a folder, with the same schema as ``read_lines``."""
    reader = spark.readStream.schema(_LINE_SCHEMA).options(**_LINE_OPTIONS)
    # By default Spark would ignore files more than a week older than the newest one.
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    return _select_line_columns(reader.text(folder))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit file listing to one task per core instead of one per folder or file.

    Each task sends metrics to the driver, and these are several times the size of a file's entry.
    """
    return session_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )


def with_empty_files(lines: DataFrame) -> DataFrame:
    """Add a blank line for each zero-byte file, since scans skip them.

    This collects the scan's file list in Python, so it only suits folders of moderate size.
    """
    input_files = lines.sparkSession.createDataFrame(
        zip(lines.inputFiles()), "uri string"
    )
    paths = input_files.select(_strip_scheme("uri").alias("path"))
    empty_files = paths.join(lines.select("path").distinct(), "path", "left_anti")
    return lines.union(empty_files.select("path", lit(0), lit(0), lit(False), lit("")))


def parse_path_tags(path: str) -> dict[str, str]:
    """Parse the folder tags in a ``read_lines`` path. The result always includes ``file_name``."""
    *folders, name = map(unquote, path.split("/"))
    pairs = (folder.partition("=") for folder in folders if "=" in folder)
    tags = {
        tag: "" if value == _EMPTY_TAG else unquote(value) for tag, _, value in pairs
    }
    return {"file_name": name, **tags}


def resolve_hashed_tags(df: DataFrame, folder: str, tags: Sequence[str]) -> DataFrame:
    """Replace tag values hashed by ``restore_files`` with their original values."""
    spark = df.sparkSession
    lookup_path = f"{folder}/{_HASHED_TAGS_PATH}"
    if not Folder(spark, lookup_path).exists():
        return df
    for tag in tags:
        tag_lookup = Lookup(
            spark.read.parquet(lookup_path).toDF(tag, "_value"), [tag], stored=True
        )
        resolved = tag_lookup.join(df, "left").withColumn(tag, coalesce("_value", tag))
        df = resolved.select(df.columns)
    return df


def restore_files(archive: DataFrame, folder: str, tags: Sequence[str] = ()) -> str:
    """Restore an archive table of ``file_name, content`` to a landing folder and return its path.

    The landing folder is created under ``folder``, or reused if a previous run fully restored it.
    """
    spark, landing_dir, tags = (
        archive.sparkSession,
        f"{folder}/files",
        [*tags, "file_name"],
    )
    files = archive.select(
        *(_encode_tag(col(tag)).alias(tag) for tag in tags), "content"
    )
    value = col("value")
    tag_values = archive.select(explode(array(tags)).alias("value"))
    hashed_tags = tag_values.filter(~value.rlike(_PLAIN_TAG_PATTERN)).select(
        _encode_tag(value).alias("tag"), value
    )

    def write_files(staging_dir: str) -> None:
        restore = partial(
            files.write.partitionBy(tags).text, staging_dir, lineSep=_TRAILING_NEWLINE
        )
        if run_concurrently(spark, [hashed_tags.count, restore])[0]:
            hashed_tags.distinct().write.parquet(f"{staging_dir}/{_HASHED_TAGS_PATH}")

    if not Folder(spark, landing_dir).exists():
        overwrite_folder(spark, landing_dir, write_files)
    return landing_dir


def _encode_tag(value: Column) -> Column:
    hashed = concat(lit("sha256-"), sha2(value, 256))
    return when(value.rlike(_PLAIN_TAG_PATTERN), value).otherwise(hashed)


def _select_line_columns(scan: DataFrame) -> DataFrame:
    value = col("value")
    metadata = col("_metadata")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    # A predicate on file size alone lets Spark prune small files when scanning for split files.
    is_large = metadata["file_size"] > _get_min_block_size(scan.sparkSession)
    return scan.select(
        _strip_scheme("_metadata.file_path").alias("path"),
        metadata["file_block_start"].alias("block"),
        metadata["file_block_length"].alias("block_size"),
        (is_large & (metadata["file_block_length"] < metadata["file_size"])).alias(
            "is_split"
        ),
        line.alias("line"),
    )


def _get_min_block_size(spark: SparkSession) -> int:
    """Return the size in bytes at or below which Spark never splits a file."""

    def get_conf_bytes(conf_key: str) -> int:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(conf_key).lower()
        ).groups()
        return int(number) * 1024 ** "bkmgtp".index(unit)

    return min(map(get_conf_bytes, _BLOCK_SIZE_KEYS))


def _strip_scheme(uri: str) -> Column:
    return regexp_replace(uri, "^[^/]*/+", "/")
