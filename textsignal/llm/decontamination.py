"""Benchmark decontamination that also detects questions with altered numbers, names and units.

Documents and benchmark items are converted to templates, and their token windows are joined by
hash. A bounded-size Bloom filter prunes nearly all corpus windows before that join. Matches at the
same relative offset between a document and an item form an *alignment*, whose slots must be filled
consistently: equal values stay equal, and distinct names or units stay distinct.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_set,
    count,
    expr,
    flatten,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from textsignal.core.joins import Lookup
from textsignal.core.storage import materialize
from textsignal.llm import arrays
from textsignal.llm.templates import LITERAL, NUMBER, Canonicaliser

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13
MIN_ITEM_TOKENS = 5

# The filter has four 64-bit words per window, clamped to these bounds. It has no false negatives.
_BLOOM_FILTER_WORDS = (1 << 16, 1 << 22)
_BLOOM_FILTER_SHIFTS = (40, 48, 56)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_matched_tokens: int = MIN_MATCHED_TOKENS,
    min_item_tokens: int = MIN_ITEM_TOKENS,
) -> DataFrame:
    """Return ``doc_id, item_id, item_tokens, matched_tokens, verbatim_tokens`` for each leak.

    A document leaks a benchmark item (``item_id, text``) if matching windows cover at least
    ``min_matched_tokens`` of the item's tokens, or all of them. A window counts if it matches
    verbatim or its alignment is consistent. An item shorter than a window forms a single window.
    Items with fewer than ``min_item_tokens`` tokens are skipped to avoid false positives. A null
    text on either side never matches.

    Items are deduplicated by text and reported under their smallest id, or null if all their ids
    are null. Rows that share a ``doc_id``, including null, count as one document. Other columns
    are ignored.
    """
    items = benchmark.groupBy("text").agg(
        F.min(col("item_id").cast("bigint")).alias("item_id")
    )
    item_windows = Lookup(
        _extract_item_windows(items, window_tokens, min_item_tokens), ["key"]
    )
    matches = item_windows.join(_extract_document_windows(docs, item_windows))

    covered_positions = sequence("item_start", col("item_start") + F.size("values") - 1)
    slots = arrays_zip("kinds", "item_values", "values")
    item_cols = ["item_id", "item_hash", "item_tokens"]
    alignments = matches.groupBy(
        "doc_id", *item_cols, col("start") - col("item_start")
    ).agg(
        _array_union_agg(covered_positions).alias("covered"),
        _array_union_agg(
            when(col("values") == col("item_values"), covered_positions)
        ).alias("verbatim"),
        _array_union_agg(F.filter(slots, lambda slot: slot["kinds"] != LITERAL)).alias(
            "slots"
        ),
    )
    matched_positions = when(_is_consistent(col("slots")), col("covered")).otherwise(
        col("verbatim")
    )
    match_counts = alignments.groupBy("doc_id", *item_cols).agg(
        F.size(_array_union_agg(matched_positions)).alias("matched_tokens"),
        F.size(_array_union_agg(col("verbatim"))).alias("verbatim_tokens"),
    )
    threshold = least("item_tokens", lit(min_matched_tokens))
    return match_counts.filter(col("matched_tokens") >= threshold).drop("item_hash")


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, matched_tokens, verbatim_tokens`` per row.

    The last three describe the document's best-matching item, with ties broken by smallest id.
    """
    count_cols = ["matched_tokens", "verbatim_tokens"]
    best_match = F.min(struct(-col("matched_tokens"), "item_id", *count_cols)).alias(
        "best"
    )
    leak_summary = leaks.groupBy(col("doc_id").alias("leaking")).agg(
        count("*").alias("items"), best_match
    )
    joined = docs.select("doc_id").join(
        leak_summary, col("doc_id").eqNullSafe(col("leaking")), "left"
    )
    return joined.select(
        "doc_id",
        col("items").isNotNull().alias("contaminated"),
        zeroifnull("items").alias("n_items"),
        "best.item_id",
        *(zeroifnull(col("best")[name]).alias(name) for name in count_cols),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged."""
    contaminated_ids = materialize(leaks.select("doc_id").distinct())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _extract_item_windows(items: DataFrame, width: int, min_tokens: int) -> DataFrame:
    """Emit each item window verbatim, and as a template if at least half its tokens are literal."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for block in arrays.iter_text_blocks(batches):
            tokens = canonicaliser.tokens(block["text"])
            token_counts = np.diff(tokens.offsets)
            widths = np.where(
                token_counts >= min_tokens, token_counts.clip(max=width), 0
            )
            for size in set(widths.tolist()) - {0}:
                window_counts = np.where(widths == size, token_counts - size + 1, 0)
                row_indices = np.repeat(np.arange(len(block)), window_counts)
                starts = arrays.concat_ranges(0, window_counts)
                positions = tokens.offsets[row_indices] + starts
                template_keys, verbatim_keys = (
                    keys[positions] for keys in tokens.window_keys(size)
                )
                kinds = tokens.kinds[positions[:, None] + np.arange(size)]
                has_enough_literals = 2 * (kinds == LITERAL).sum(axis=1) >= size
                columns = {
                    "item_id": block["item_id"].take(row_indices),
                    "item_hash": block["item_hash"].take(row_indices),
                    "item_tokens": token_counts[row_indices].astype(np.int32),
                    "item_start": starts.astype(np.int32),
                    "item_values": _gather_window_values(
                        tokens.values, positions, size
                    ),
                    "kinds": arrays.list_array(
                        kinds.ravel(), np.full(len(positions), size)
                    ),
                }
                yield pa.record_batch({"key": verbatim_keys.view(np.int64), **columns})
                template_batch = pa.record_batch(
                    {"key": template_keys.view(np.int64), **columns}
                )
                yield template_batch.filter(
                    has_enough_literals & (template_keys != verbatim_keys)
                )

    return items.withColumn("item_hash", xxhash64("text")).mapInArrow(
        extract_windows,
        "key bigint, item_id bigint, item_hash bigint, item_tokens int, item_start int, "
        "item_values array<bigint>, kinds array<tinyint>",
    )


def _extract_document_windows(docs: DataFrame, item_windows: Lookup) -> DataFrame:
    """Return ``doc_id, key, start, values`` for windows that pass a Bloom filter of item keys."""
    widths = item_windows.rows.agg(collect_set(F.size("kinds"))).first()[0]
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows.rows, item_windows.size)
    )

    def probe_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonicaliser = Canonicaliser()
        for block in arrays.iter_text_blocks(batches):
            tokens = canonicaliser.tokens(block["text"])
            for width in widths:
                template_keys, verbatim_keys = tokens.window_keys(width)
                template_hits, verbatim_hits = (
                    _probe_bloom_filter(bloom.value, keys)
                    for keys in (template_keys, verbatim_keys)
                )
                verbatim_hits = verbatim_hits[
                    verbatim_keys[verbatim_hits] != template_keys[verbatim_hits]
                ]
                positions, keys = np.append(template_hits, verbatim_hits), np.append(
                    template_keys[template_hits], verbatim_keys[verbatim_hits]
                )
                row_indices = np.searchsorted(tokens.offsets, positions, "right") - 1
                columns = {
                    "doc_id": block["doc_id"].take(row_indices),
                    "key": keys.view(np.int64),
                    "start": (positions - tokens.offsets[row_indices]).astype(np.int32),
                    "values": _gather_window_values(tokens.values, positions, width),
                }
                yield pa.record_batch(columns).filter(
                    positions + width <= tokens.offsets[row_indices + 1]
                )

    schema = f"{docs.select('doc_id').schema.toDDL()}, key bigint, start int, values array<bigint>"
    return docs.select("doc_id", "text").mapInArrow(probe_windows, schema)


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter: low key bits select a word, high key bits three bits in it."""
    num_words = int(np.clip(1 << (4 * num_windows).bit_length(), *_BLOOM_FILTER_WORDS))
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
        for shift in _BLOOM_FILTER_SHIFTS
    )
    word_masks = windows.groupBy(col("key").bitwiseAND(num_words - 1)).agg(
        bit_or(expr(mask_expr))
    )
    word_indices, masks = (column.to_numpy() for column in word_masks.toArrow().columns)
    words = np.zeros(num_words, np.uint64)
    words[word_indices] = masks.view(np.uint64)
    return words


def _probe_bloom_filter(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the keys that may be in the Bloom filter."""
    probed_words = words.take((keys & (len(words) - 1)).view(np.int64))
    indices = np.flatnonzero(probed_words)
    for shift in _BLOOM_FILTER_SHIFTS:
        indices = indices[
            probed_words[indices] >> (keys[indices] >> shift & 63) & 1 == 1
        ]
    return indices


def _gather_window_values(
    values: np.ndarray, starts: np.ndarray, width: int
) -> pa.Array:
    sizes = np.full(len(starts), width)
    return arrays.list_array(
        values[arrays.concat_ranges(starts, sizes)].view(np.int64), sizes
    )


def _array_union_agg(array_col: Column) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return array_distinct(flatten(collect_set(array_col)))


def _is_consistent(slots: Column) -> Column:
    """Check that distinct slots map each item value to one value, one-to-one for names or units."""

    def are_unique(slot_array: Column, field: str) -> Column:
        typed_values = transform(
            slot_array, lambda slot: struct(slot["kinds"], slot[field])
        )
        return F.size(array_distinct(typed_values)) == F.size(slot_array)

    non_numeric_slots = F.filter(slots, lambda slot: slot["kinds"] != NUMBER)
    return are_unique(slots, "item_values") & are_unique(non_numeric_slots, "values")
