"""Shuffle large numbers of small records in packed form to avoid Spark's per-row overhead.

Records are NumPy structured arrays. A task sorts a batch of them by bucket and emits one row, a
*parcel*, per bucket. Spark groups the parcels, and each bucket is then unpacked independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from textsignal.llm.arrays import (
    binary_array,
    mix64,
    sizes_to_offsets,
    find_run_starts,
    utf8_bytes,
)

PARCEL_SCHEMA = "bucket int, size int, parcel binary"
STRING_PARCEL_SCHEMA = f"{PARCEL_SCHEMA}, strings binary"

BATCH_BYTES = 12 << 20
BUCKET_BYTES = 24 << 20


def choose_bucket_count(spark: SparkSession, total_bytes: float) -> int:
    """Choose enough buckets for each to fit in task memory, with at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / BUCKET_BYTES)
    )


def assign_buckets(values: np.ndarray, num_buckets: int) -> np.ndarray:
    """Hash 64-bit values to bucket ids, so that equal values share a bucket."""
    return (mix64(values.astype(np.uint64)) >> 32) * np.uint64(num_buckets) >> 32


def to_bucket_prefixed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace each hash's upper 32 bits with its bucket id, which compresses away in a parcel."""
    return assign_buckets(keys, num_buckets) << 32 | keys & 0xFFFFFFFF


def rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate record arrays into batches of about ``BATCH_BYTES``."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= BATCH_BYTES:
            batch = np.concatenate(buffer)
            buffer = []
            buffered_bytes = 0
            yield batch
    if buffered_bytes:
        yield np.concatenate(buffer)


def pack(records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
    """Compress each bucket's records into one ``PARCEL_SCHEMA`` row, preserving their order."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    run_starts = find_run_starts(bucket_ids[order])
    groups = np.split(order, run_starts)[1:]
    codec = pa.Codec("zstd", 1)
    parcels = [
        codec.compress(_to_byte_planes(records.take(group)), asbytes=True)
        for group in groups
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[run_starts]].astype(np.int32),
            "size": pa.array(map(len, groups), pa.int32()),
            "parcel": pa.array(parcels, pa.binary()),
        }
    )


def pack_with_strings(
    records: np.ndarray, strings: pa.Array, bucket_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack records with one string each into ``STRING_PARCEL_SCHEMA`` rows.

    Each string's size in bytes is stored in its record's ``length`` field.
    """
    order = np.argsort(bucket_ids, kind="stable")
    records, (data, offsets) = records.take(order), utf8_bytes(strings.take(order))
    records["length"] = np.diff(offsets)
    packed = pack(records, bucket_ids[order])
    bounds = pairwise(offsets[sizes_to_offsets(packed["size"].to_numpy())])
    compressed = [
        pa.compress(data[start:end], "zstd", asbytes=True) for start, end in bounds
    ]
    return packed.append_column("strings", pa.array(compressed, pa.binary()))


def map_buckets(
    parcels: DataFrame,
    dtype: np.dtype,
    func: Callable[..., pa.RecordBatch | pa.Table],
    schema: str,
) -> DataFrame:
    """Shuffle ``parcels`` and apply ``func`` to each bucket's records, and strings if any."""

    def process_bucket(table: pa.Table) -> pa.Table:
        records = np.empty(table["size"].to_numpy().sum(), dtype)
        offset = 0
        for size, parcel in zip(table["size"].to_pylist(), table["parcel"]):
            planes = pa.decompress(parcel.as_buffer(), size * dtype.itemsize, "zstd")
            _from_byte_planes(
                np.frombuffer(planes, np.uint8), records[offset : offset + size]
            )
            offset += size
        strings = (
            [_unpack_strings(table, records["length"])]
            if "strings" in table.column_names
            else []
        )
        return pa.table(func(records, *strings))

    return parcels.groupBy("bucket").applyInArrow(process_bucket, schema)


def pack_by_key(records: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack records so that ``find_duplicate_keys`` can detect those with a duplicate ``key``.

    Only one record per key goes to the key's bucket, carrying the key's ``count`` in this batch.
    The others are known duplicates and are distributed evenly to avoid skew from hot keys. The
    ``key`` and ``count`` fields are overwritten in place.

    Bucket assignment depends on record order, so a retried task must see the same order.
    """
    records["key"] = keys = to_bucket_prefixed_keys(records["key"], num_buckets)
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    records["count"] = 0
    records["count"][np.minimum.reduceat(order, run_starts)] = np.diff(
        run_starts, append=len(keys)
    )
    balanced_bucket_ids = assign_buckets(np.arange(len(keys)) >> 6, num_buckets)
    return pack(
        records, np.where(records["count"] > 0, keys >> 32, balanced_bucket_ids)
    )


def find_duplicate_keys(
    records: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a ``pack_by_key`` bucket's duplicate-key records, all distinct keys and their counts.

    A key's count is its total across all tasks in the key's own bucket, and zero in any other.
    """
    order = np.argsort(np.ascontiguousarray(records["key"]))
    keys = records["key"][order]
    run_starts = find_run_starts(keys)
    counts = np.add.reduceat(records["count"][order], run_starts, dtype=np.int64)
    is_duplicate = np.ones(len(records), bool)
    is_duplicate[order[run_starts[counts == 1]]] = False
    return records[is_duplicate], keys[run_starts], counts


def _unpack_strings(table: pa.Table, lengths: np.ndarray) -> pa.Array:
    offsets = sizes_to_offsets(lengths)
    sizes = np.diff(offsets[sizes_to_offsets(table["size"].to_numpy())]).tolist()
    chunks = (
        pa.decompress(blob.as_buffer(), n, "zstd")
        for blob, n in zip(table["strings"], sizes)
    )
    return binary_array(np.frombuffer(b"".join(chunks), np.uint8), offsets)


def _iter_field_bytes(records: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a byte view of each field.

    Scalar fields are transposed to improve compression, since their high bytes rarely vary.
    """
    matrix = records.view(np.uint8).reshape(len(records), records.itemsize)
    for field_dtype, offset in records.dtype.fields.values():
        field = matrix[:, offset : offset + field_dtype.itemsize]
        yield field if field_dtype.shape else field.T


def _to_byte_planes(records: np.ndarray) -> np.ndarray:
    return np.concatenate([field.ravel() for field in _iter_field_bytes(records)])


def _from_byte_planes(planes: np.ndarray, records: np.ndarray) -> None:
    for field in _iter_field_bytes(records):
        field[...], planes = (
            planes[: field.size].reshape(field.shape),
            planes[field.size :],
        )
