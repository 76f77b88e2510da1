"""SentencePiece encoding with chunk-level deduplication, and decoding.

A *chunk* is a run of whitespace markers plus the word that follows it. If no piece of a model has a
marker after another character, no piece crosses a chunk boundary, so a text's token ids are the
concatenation of its chunks' ids. Each distinct chunk in the corpus is therefore encoded only once:

- Frequent chunks, up to a fixed byte budget, go into a broadcast lookup table.
- The remaining chunks are shuffled to co-locate duplicates. They are rare, so none is a hot key.
- Each document is reduced to its chunk indices (the ``outline`` column, under two bytes per chunk),
  and the ids of both frequent and rare chunks are joined back by position.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_distinct,
    floor,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from textsignal.core.storage import materialize
from textsignal.llm import arrays, parcels
from textsignal.llm.parcels import STRING_PARCEL_SCHEMA

MAX_FREQUENT_TABLE_BYTES = 16 << 20

# Longer chunks never count as frequent. They are bucketed by document to spread out duplicates.
LONG_CHUNK_BYTES = 1024

_SPACE_MARKER = "▁"
_ENTRY_BYTES = 16
_BLOCK_BYTES = 2 << 20
_COUNT_BLOCK_BYTES = 24 << 20
_ENCODE_BLOCK_BYTES = 1 << 19
_LOCATION_DTYPE = np.dtype([("key", "<i8"), ("position", "<i4"), ("length", "<i4")])
_VARINT_SHIFTS = np.array([0, 7, 14, 21], np.int32)


class SentencePieceTokenizer:
    """A tokenizer that loads a SentencePiece model on the driver and broadcasts it to executors.

    The model must use byte fallback, and its normalization must only mark spaces and the start of
    the text. Other models are rejected because their chunks cannot be encoded independently.
    """

    def __init__(self, spark: SparkSession, model_file: str | Path):
        model = Path(model_file).read_bytes()
        _require_independent_chunks(SentencePieceProcessor(model_proto=model))
        self._model = spark.sparkContext.broadcast(model)

    def encode(
        self,
        docs: DataFrame,
        max_table_bytes: int = MAX_FREQUENT_TABLE_BYTES,
        with_decoded: bool = False,
    ) -> DataFrame:
        """Encode each row's full ``text`` and return ``doc_id, ids``, without BOS or EOS ids.

        ``with_decoded`` adds ``decoded``, equal to ``decode("ids")`` but without a second worker.

        Null or empty text yields no ids. Rows with a null or duplicate ``doc_id`` are encoded
        independently. Other columns are ignored, and empty input gives an empty result.
        """
        # Represent the marker as a space until a chunk is passed to the model.
        marked = concat(lit(" "), replace("text", lit(_SPACE_MARKER), lit(" ")))
        text = when(col("text") != "", marked).cast("binary").alias("text")
        texts = docs.select(col("doc_id").cast("bigint"), text)
        has_unique_ids, total_bytes = texts.agg(
            F.count("*") == count_distinct("doc_id"), F.sum(length("text"))
        ).first()
        if has_unique_ids:
            texts = texts.withColumn("key", col("doc_id"))
        else:
            texts = materialize(texts.withColumn("key", monotonically_increasing_id()))

        table = self._frequent_table(texts.select("text"), max_table_bytes)
        sc = docs.sparkSession.sparkContext
        chunks, ids = (
            sc.broadcast(table[name].combine_chunks()) for name in ("chunk", "ids")
        )
        n_buckets = parcels.choose_bucket_count(docs.sparkSession, total_bytes or 0)
        rare_ids = _encode_rare_chunks(texts, chunks, self._model, n_buckets)
        joined = _build_chunk_indices(texts, chunks).join(rare_ids, "key", "left")
        model = self._model

        def resolve_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            processor = SentencePieceProcessor(model_proto=model.value)
            for block in _resolve_chunk_indices(batches, ids):
                if with_decoded:
                    block = block.append_column(
                        "decoded", _decode_id_lists(processor, block["ids"])
                    )
                yield block

        decoded_field = ", decoded string" if with_decoded else ""
        return joined.drop("key").mapInArrow(
            resolve_ids, f"doc_id bigint, ids array<int>{decoded_field}"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode a column of token id lists to text. A null list decodes to an empty string."""
        model = self._model

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = SentencePieceProcessor(model_proto=model.value)
            return (_decode_id_lists(processor, id_lists) for id_lists in batches)

        return arrow_udf(decode_batches, "string")(ids)

    def _frequent_table(self, texts: DataFrame, budget_bytes: int) -> pa.Table:
        """Return ``chunk, ids`` for the top chunks within ``budget_bytes``, most frequent first."""
        block_counts = texts.mapInArrow(
            _count_repeated_chunks, "chunk binary, count bigint"
        )
        counts = materialize(
            block_counts.groupBy("chunk").agg(F.sum("count").alias("count"))
        )
        # Log-scale binning gives at most a few hundred tiers, selected greedily from the highest.
        tier = floor(8 * log2("count"))
        tier_sizes = (
            counts.groupBy(tier).agg(F.sum(length("chunk") + _ENTRY_BYTES)).collect()
        )
        selected_tiers = []
        for level, size in sorted(tier_sizes, reverse=True):
            if (budget_bytes := budget_bytes - size) >= 0:
                selected_tiers.append(level)
        model = self._model
        encode_udf = arrays.make_text_udf(
            lambda: partial(
                _encode_chunks, SentencePieceProcessor(model_proto=model.value)
            ),
            "binary",
        )
        table = counts.filter(tier.isin(selected_tiers)).withColumn(
            "ids", encode_udf("chunk")
        )
        return table.toArrow().sort_by([("count", "descending")])


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split space-prefixed texts into chunks and return them with per-text offsets."""
    data, offsets = arrays.utf8_bytes(texts)
    is_marker = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def _encode_chunks(processor: SentencePieceProcessor, chunks: pa.Array) -> pa.Array:
    """Encode each chunk as varints of ``id + 1``, zero-terminated so lists can be concatenated."""
    distinct = chunks.dictionary_encode()
    marker_ids = [processor.piece_to_id(_SPACE_MARKER)]
    parts = []
    for part in arrays.slices(
        pc.binary_length(distinct.dictionary).to_numpy(), _ENCODE_BLOCK_BYTES
    ):
        # The model restores the leading marker, except on empty input.
        words = [chunk[1:] for chunk in distinct.dictionary[part].to_pylist()]
        ids = [
            [*(word_ids or marker_ids), -1]
            for word_ids in processor.encode(words, num_threads=1)
        ]
        id_lists = pa.array(ids, pa.list_(pa.int32()))
        parts.append(
            _pack_varints(id_lists.values.to_numpy() + 1, id_lists.offsets.to_numpy())
        )
    return pa.concat_arrays(parts).take(distinct.indices)


def _unpack_id_lists(packed: pa.Array) -> pa.Array:
    """Unpack ``_encode_chunks`` output, concatenated or not, into one id list per chunk."""
    values, _ = _unpack_varints(packed)
    sizes = np.diff(np.flatnonzero(values == 0), prepend=-1) - 1
    return arrays.list_array(values[values > 0] - 1, sizes)


def _decode_id_lists(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
    bounds = pairwise(arrays.sizes_to_offsets(sizes).tolist())
    return pa.array(
        [processor.decode(ids[a:b]) if b > a else "" for a, b in bounds], pa.string()
    )


def _count_repeated_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count chunks repeated within a large block. Counts only decide broadcast versus shuffle."""
    for block in arrays.iter_text_blocks(batches, _COUNT_BLOCK_BYTES):
        parts = [
            _split_into_chunks(part["text"])[0]
            for part in arrays.iter_text_blocks([block], _BLOCK_BYTES)
        ]
        chunk, count = pc.value_counts(pa.chunked_array(parts)).flatten()
        is_short = pc.less_equal(pc.binary_length(chunk), LONG_CHUNK_BYTES)
        chunk_counts = pa.record_batch({"chunk": chunk, "count": count})
        yield chunk_counts.filter(pc.and_(pc.greater(count, 1), is_short))


def _encode_rare_chunks(
    texts: DataFrame, frequent_chunks: Broadcast, model: Broadcast, n_buckets: int
) -> DataFrame:
    """Return ``key, rare``: the packed token ids of each text's rare chunks, in text order."""

    def extract_rare_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, 2 * _BLOCK_BYTES):
            chunks, offsets = _split_into_chunks(block["text"])
            rare_positions = np.flatnonzero(
                _lookup_frequent_indices(chunks, frequent_chunks.value) == 0
            )
            rare = chunks.take(rare_positions)
            counts = np.diff(np.searchsorted(rare_positions, offsets))
            locations = np.zeros(len(rare), _LOCATION_DTYPE)
            locations["key"] = np.repeat(block["key"].to_numpy(), counts)
            locations["position"] = arrays.concat_ranges(0, counts)
            data, bounds = arrays.utf8_bytes(rare)
            hashes = arrays.hash_spans(data, bounds[:-1], np.diff(bounds)).view(
                np.int64
            )
            shuffle_keys = np.where(
                np.diff(bounds) > LONG_CHUNK_BYTES, locations["key"], hashes
            )
            yield parcels.pack_with_strings(
                locations, rare, parcels.assign_buckets(shuffle_keys, n_buckets)
            )

    def encode_bucket(locations: np.ndarray, chunks: pa.Array) -> pa.RecordBatch:
        ids = _encode_chunks(SentencePieceProcessor(model_proto=model.value), chunks)
        return parcels.pack_with_strings(
            locations, ids, parcels.assign_buckets(locations["key"], n_buckets)
        )

    def concat_by_key(locations: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
        order = np.lexsort((locations["position"], locations["key"]))
        keys, (data, offsets) = locations["key"][order], arrays.utf8_bytes(
            ids.take(order)
        )
        key_starts = arrays.find_run_starts(keys)
        rare_ids = arrays.binary_array(data, np.append(offsets[key_starts], len(data)))
        return pa.record_batch({"key": keys[key_starts], "rare": rare_ids})

    rare_chunks = texts.select("key", "text").mapInArrow(
        extract_rare_chunks, STRING_PARCEL_SCHEMA
    )
    encoded = parcels.map_buckets(
        rare_chunks, _LOCATION_DTYPE, encode_bucket, STRING_PARCEL_SCHEMA
    )
    return parcels.map_buckets(
        encoded, _LOCATION_DTYPE, concat_by_key, "key bigint, rare binary"
    )


def _build_chunk_indices(texts: DataFrame, frequent_chunks: Broadcast) -> DataFrame:
    """Return ``doc_id, key, outline``, with each chunk's lookup table index packed as a varint."""

    def index_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.iter_text_blocks(batches, 2 * _BLOCK_BYTES):
            chunks, offsets = _split_into_chunks(block["text"])
            packed = _pack_varints(
                _lookup_frequent_indices(chunks, frequent_chunks.value), offsets
            )
            yield block.drop_columns("text").append_column("outline", packed)

    return texts.mapInArrow(index_chunks, "doc_id bigint, key bigint, outline binary")


def _resolve_chunk_indices(
    batches: Iterator[pa.RecordBatch], frequent_ids: Broadcast
) -> Iterator[pa.RecordBatch]:
    lookup = _unpack_id_lists(frequent_ids.value)
    for batch in batches:
        for block in (
            batch[part] for part in arrays.iter_text_slices(batch["outline"], 1 << 20)
        ):
            indices, offsets = _unpack_varints(block["outline"])
            rare_positions = np.flatnonzero(indices == 0)
            indices[rare_positions] = len(lookup) + 1 + np.arange(len(rare_positions))
            ids_by_chunk = pa.concat_arrays(
                [lookup, _unpack_id_lists(block["rare"])]
            ).take(indices - 1)
            ids_by_text = pa.ListArray.from_arrays(
                ids_by_chunk.offsets.take(offsets), ids_by_chunk.values
            )
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids_by_text})


def _lookup_frequent_indices(chunks: pa.Array, frequent_chunks: pa.Array) -> np.ndarray:
    """Return each chunk's 1-based index in ``frequent_chunks``, or 0 if it is rare."""
    return (
        pc.index_in(chunks, frequent_chunks.cast(chunks.type)).fill_null(-1).to_numpy()
        + 1
    )


def _pack_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack lists of integers below 2**28 as varints, using the high bit as the continuation bit."""
    groups = values[:, None] >> _VARINT_SHIFTS
    is_used = groups > 0
    is_used[:, 0] = True
    groups = groups[is_used]
    ends = np.append(0, np.flatnonzero(groups < 128) + 1)
    return arrays.binary_array(
        (groups & 127 | (groups > 127) << 7).astype(np.uint8), ends[offsets]
    )


def _unpack_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.utf8_bytes(packed)
    ends = np.append(0, np.flatnonzero(data < 128) + 1)
    values = (data[ends[:-1]] & 127).astype(np.int32)
    active = np.arange(len(ends) - 1)
    for byte_index, shift in enumerate(_VARINT_SHIFTS[1:]):
        active = active[data[ends[active] + byte_index] > 127]
        values[active] |= (data[ends[active] + byte_index + 1] & 127) << shift
    return values, np.searchsorted(ends, offsets)


def _require_independent_chunks(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    if any(_SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces):
        raise ValueError("The model has pieces that cross a whitespace marker")
    if _SPACE_MARKER not in pieces or not processor.is_byte(
        processor.piece_to_id("<0x00>")
    ):
        raise ValueError(
            "The model needs a piece for the marker, and must fall back on bytes"
        )
    probe = (
        "  " + "".join(chr(code_point) for code_point in range(1, 0xD800)) + "é ﬁ  "
    )
    if processor.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(
            "The model changes texts beyond marking their spaces and their start"
        )
