"""Cross-site line deduplication: lines that appear on many distinct sites are boilerplate.

Distinct sites per line are estimated with a HyperLogLog sketch. Sketches merge before and after
the shuffle, so even a line on a third of all pages costs one small sketch per task. Exact counts
are computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from textsignal.core.joins import Lookup, lookup_join, union_all
from textsignal.core.storage import materialize

MIN_SITES = 10
SKETCH_BITS = 10

# Skip the exact count when an estimate is over this many standard errors from the threshold.
MARGIN_STANDARD_ERRORS = 6

_WHITESPACE = " \t\r\v\f"


def build_site_sketches(
    docs: DataFrame, site_col: str = "source", sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return ``line_hash, sketch``: an HLL sketch of sites for each distinct line of ``text``."""
    lines = _explode_line_hashes(docs, xxhash64(site_col).alias("site"))
    return lines.groupBy("line_hash").agg(
        hll_sketch_agg("site", sketch_bits).alias("sketch")
    )


def merge_sketches(*tables: DataFrame) -> DataFrame:
    """Merge ``build_site_sketches`` results from several corpus shards into one sketch per line."""
    merged = hll_union_agg("sketch", allowDifferentLgConfigK=False).alias("sketch")
    return union_all(tables).groupBy("line_hash").agg(merged)


def find_boilerplate_lines(
    docs: DataFrame,
    sketches: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return ``line_hash, sites, exact`` for lines of ``docs`` on at least ``min_sites`` sites."""
    margin = max(
        1, min_sites * MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimates = sketches.select(
        "line_hash", hll_sketch_estimate("sketch").alias("sites")
    )
    candidates = materialize(estimates.filter(col("sites") >= min_sites - margin))
    is_above_margin = col("sites") > min_sites + margin

    occurrences = _explode_line_hashes(docs, col(site_col).alias("site")).select(
        "line_hash", "site"
    )
    borderline_lines = Lookup(
        candidates.filter(~is_above_margin).select("line_hash"),
        ["line_hash"],
        stored=True,
    )
    borderline_occurrences = borderline_lines.join_occurrences(
        occurrences, "left_semi"
    ).select(occurrences.columns)
    exact_counts = (
        borderline_occurrences.distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("sites"))
    )
    confirmed = exact_counts.filter(col("sites") >= min_sites).withColumn(
        "exact", lit(True)
    )
    return (
        candidates.filter(is_above_margin)
        .withColumn("exact", lit(False))
        .unionByName(confirmed)
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    site_col: str = "source",
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Remove every line of ``text`` that appears on at least ``min_sites`` distinct sites.

    Returns each row of ``docs`` with the cleaned ``text``, the original line count ``n_lines`` and
    ``n_removed``, overwriting existing columns of those names. Lines are split on line feeds and
    compared after trimming whitespace. Blank lines are always kept, and repeats within a site count
    once. All null sites count as one site. A null text stays null and has zero lines. Rows with a
    null or duplicate ``doc_id`` are cleaned like any other, and empty input gives empty output.
    """
    sketches = build_site_sketches(docs, site_col, sketch_bits)
    boilerplate = find_boilerplate_lines(
        docs, sketches, min_sites, site_col, sketch_bits
    ).select("line_hash")
    row_key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")
    lines_to_remove = lookup_join(
        _explode_line_hashes(docs, row_key), boilerplate, ["line_hash"], "left_semi"
    )
    removals = lines_to_remove.groupBy("row_key").agg(
        collect_set("number").alias("removed")
    )

    joined = docs.select(row_key, struct("*").alias("doc")).join(
        removals, "row_key", "left"
    )
    with_lines = joined.select("doc", "removed", split("doc.text", "\n").alias("lines"))
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    cleaned_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    updated_columns = {
        "text": coalesce(when(col("removed").isNotNull(), cleaned_text), "doc.text"),
        "n_lines": coalesce(array_size("lines"), lit(0)).cast("bigint"),
        "n_removed": coalesce(array_size("removed"), lit(0)).cast("bigint"),
    }
    columns = {name: col("doc")[name] for name in docs.columns} | updated_columns
    return with_lines.select(*(column.alias(name) for name, column in columns.items()))


def _explode_line_hashes(docs: DataFrame, passthrough_col: Column) -> DataFrame:
    """Return ``passthrough_col``, ``number`` and ``line_hash`` for every non-blank line."""
    lines = docs.select(
        passthrough_col, posexplode(split("text", "\n")).alias("number", "line")
    )
    trimmed = btrim("line", lit(_WHITESPACE))
    return (
        lines.filter(trimmed != "")
        .withColumn("line_hash", xxhash64(trimmed))
        .drop("line")
    )
