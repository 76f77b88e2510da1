"""Write job outputs as plain folders of Parquet or text files that are overwritten on rerun.

Each output is staged in a sibling ``_drafts`` folder and then moved to its target path, so readers
never see a partial write. The library never deletes files from previous runs: overwritten outputs
are archived under ``_superseded``, and retention is left to the owner.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.folders import Folder
from textsignal.core.storage import resolve_output_folder

_MARKER_FILE = "_textsignal"


def overwrite_folder(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Call ``write_fn`` on a staging folder, then move that folder to ``path``.

    If ``path`` exists but was not written by this function, leave it untouched and raise an error.
    """
    target = Folder(spark, path)
    target_exists = target.exists()
    if target_exists and not target.count(_MARKER_FILE):
        raise FileExistsError(
            f"{path} exists and is not an earlier output, so it is not replaced"
        )
    parent, sep, name = target.location.rpartition("/")
    write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging = Folder(spark, f"{parent}{sep}_drafts/{write_id}")
    write_fn(staging.location)
    staging.touch(_MARKER_FILE)
    if target_exists:
        target.move_to(f"{parent}{sep}_superseded/{name}/{write_id}")
    staging.move_to(path)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet and return a DataFrame backed by the written files."""
    overwrite_folder(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Save a job's result as the table ``name`` in its output folder."""
    return save(rows, f"{resolve_output_folder(rows.sparkSession, output_dir)}/{name}")


def ensure(
    spark: SparkSession, path: str, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path`` if a previous run completed it; otherwise build and save it."""
    return (
        spark.read.parquet(path)
        if Folder(spark, path).exists()
        else save(build_fn(), path)
    )
