"""Decision trees and random forests on sparse vectors, split by Gini impurity.

Spark ML's trees expand every document to a dense row as wide as the vocabulary. This
implementation reads only the stored entries. Each level takes one aggregation by node, feature
and value, shared by any number of trees, such as every tree of every cross-validation fold.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    lead,
    min_by,
    struct,
    try_divide,
    xxhash64,
)

# A tree is an array of nodes, with the root at index 1. Node n stores its training counts for
# label 0 (``downs``) and label 1 (``ups``) and, if ``gain`` is positive, a split: values above the
# threshold go to node 2n + 1, and the rest to node 2n.
_NODE_DTYPE = np.dtype(
    [
        ("downs", "i8"),
        ("ups", "i8"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("gain", "f8"),
    ]
)
_HISTOGRAM_SCHEMA = (
    "tree bigint, node bigint, node_downs bigint, node_ups bigint, "
    "feature int, value double, downs bigint, ups bigint"
)
# The Poisson(1) CDF, used to draw how many times a document appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(8)])


class TreeSample(NamedTuple):
    """The training sample for one tree: all documents outside the ``held_out`` fold.

    With a ``seed``, the documents are bootstrapped and each node considers a random subset of
    about sqrt(n) of the n features. Sampling is hash-based, so it is deterministic.
    """

    held_out: int
    seed: int | None = None


@dataclass(frozen=True)
class Forest:
    """An ensemble of one or more trees, evaluated to a maximum depth of ``depth``."""

    trees: Sequence[np.ndarray]
    depth: int

    def transform(self, documents: DataFrame) -> DataFrame:
        """Add the mean ``probability`` of label 1, ``prediction`` and the first tree's ``leaf``."""

        def score_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
            vectors = _SparseBatch(indices, values)
            leaf_ids = [vectors.descend(tree, self.depth) for tree in self.trees]
            probabilities = [
                _positive_fraction(tree[leaves])
                for tree, leaves in zip(self.trees, leaf_ids)
            ]
            columns = [
                leaf_ids[0].astype(np.int32),
                sum(probabilities) / len(probabilities),
            ]
            return pa.StructArray.from_arrays(columns, ["leaf", "probability"])

        score_udf = arrow_udf(score_batch, "leaf int, probability double")
        scored = documents.withColumn("_score", score_udf("indices", "values"))
        prediction = (col("_score.probability") > 0.5).cast("int").alias("prediction")
        return scored.select(*documents.columns, "_score.*", prediction)

    def weights(self) -> dict[int, float]:
        """Return each split feature's importance: its mean share of a tree's impurity decrease."""
        importances: Counter[int] = Counter()
        for tree in self.trees:
            nodes = tree[: 2**self.depth]
            splits = nodes[nodes["gain"] > 0]
            for feature, gain in splits[["feature", "gain"]].tolist():
                importances[feature] += gain / splits["gain"].sum() / len(self.trees)
        return dict(importances)


def grow_trees(
    documents: DataFrame,
    keys: Sequence[str],
    samples: Sequence[TreeSample],
    max_depth: int,
    num_features: int,
) -> list[np.ndarray]:
    """Train one tree per sample on rows of ``keys..., label, fold, indices, values``."""
    instances = documents.select(
        xxhash64(*keys).alias("id"), "label", "fold", "indices", "values"
    )

    trees = np.zeros((len(samples), 2 ** (max_depth + 1)), _NODE_DTYPE)
    for tree, neg_count, pos_count in _count_root_labels(instances, samples).collect():
        trees[tree, 1] = neg_count, pos_count, 0, 0, 0
    for level in range(max_depth):
        # Safe to collect: there is at most one row per node at this level.
        splits = _find_best_splits(
            _build_level_histograms(instances, samples, trees, level, num_features)
        ).collect()
        if not splits:
            break
        for split in splits:
            tree = trees[split.tree]
            node = split.node
            neg_count = split.node_downs
            pos_count = split.node_ups
            tree[node] = (
                neg_count,
                pos_count,
                split.feature,
                split.threshold,
                split.gain,
            )
            tree[2 * node] = neg_count - split.downs, pos_count - split.ups, 0, 0, 0
            tree[2 * node + 1] = split.downs, split.ups, 0, 0, 0
    return list(trees)


def _count_root_labels(
    instances: DataFrame, samples: Sequence[TreeSample]
) -> DataFrame:
    """Return each ``tree`` with the weighted counts of label 0 and label 1 at its root."""

    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neg_counts, pos_counts = zip(
                *(
                    _compute_sample_weights(batch, sample).sum(axis=1)
                    for sample in samples
                )
            )
            yield pa.record_batch(
                {"tree": range(len(samples)), "downs": neg_counts, "ups": pos_counts}
            )

    partial_counts = instances.mapInArrow(
        count_labels, "tree bigint, downs bigint, ups bigint"
    )
    return partial_counts.groupBy("tree").sum("downs", "ups")


def _build_level_histograms(
    instances: DataFrame,
    samples: Sequence[TreeSample],
    trees: np.ndarray,
    level: int,
    num_features: int,
) -> DataFrame:
    """Return per-batch label counts for each node at ``level``, by candidate feature and value."""

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _SparseBatch(batch["indices"], batch["values"])
            pair_ids, pair_features, pair_values = vectors.distinct_entries()
            histograms = []
            for tree_id, (sample, tree) in enumerate(zip(samples, trees)):
                neg_weights, pos_weights = _compute_sample_weights(batch, sample)
                node_ids = vectors.descend(tree, level)
                active = np.flatnonzero(
                    ((node_ids >= 2**level) & (neg_weights + pos_weights > 0))[
                        vectors.row
                    ]
                )
                if sample.seed is not None:
                    draws = _deterministic_uniform(
                        sample.seed,
                        node_ids[vectors.row[active]],
                        vectors.feature[active],
                    )
                    active = active[draws < num_features**-0.5]
                rows = vectors.row[active]
                bins, bin_indices = np.unique(
                    node_ids[rows] << 32 | pair_ids[active], return_inverse=True
                )
                bin_nodes, bin_pairs = np.divmod(bins, 1 << 32)
                columns = {
                    "tree": np.full(len(bins), tree_id),
                    "node": bin_nodes,
                    "node_downs": tree["downs"][bin_nodes],
                    "node_ups": tree["ups"][bin_nodes],
                    "feature": pair_features[bin_pairs],
                    "value": pair_values[bin_pairs],
                    "downs": np.bincount(bin_indices, neg_weights[rows]).astype(
                        np.int64
                    ),
                    "ups": np.bincount(bin_indices, pos_weights[rows]).astype(np.int64),
                }
                histograms.append(pa.record_batch(columns))
            yield pa.concat_batches(histograms)

    return instances.mapInArrow(build_histograms, _HISTOGRAM_SCHEMA)


def _find_best_splits(partial_histograms: DataFrame) -> DataFrame:
    """Return each node's highest-gain split, with the ``downs, ups`` counts above its threshold."""
    node_columns = ["tree", "node", "node_downs", "node_ups"]
    histogram = partial_histograms.groupBy(*node_columns, "feature", "value").agg(
        F.sum("downs").alias("downs"), F.sum("ups").alias("ups")
    )
    # Documents without the feature have no entry; their counts are implied by the node totals.
    descending_window = Window.partitionBy("tree", "node", "feature").orderBy(
        desc("value")
    )
    candidate_splits = histogram.select(
        *node_columns,
        "feature",
        ((col("value") + lead("value", default=0.0).over(descending_window)) / 2).alias(
            "threshold"
        ),
        F.sum("downs").over(descending_window).alias("downs"),
        F.sum("ups").over(descending_window).alias("ups"),
    )
    n_above = expr("double(downs + ups)")
    n_total = expr("double(node_downs + node_ups)")
    excess_pos = col("ups") * n_total - col("node_ups") * n_above
    gain = try_divide(
        2 * excess_pos * excess_pos, n_total * n_above * (n_total - n_above)
    )
    split = struct("gain", "feature", "threshold", "downs", "ups")
    return (
        candidate_splits.withColumn("gain", gain)
        .where("gain > 0")
        .groupBy(node_columns)
        .agg(min_by(split, struct(-col("gain"), "feature", "threshold")).alias("split"))
        .select(*node_columns, "split.*")
    )


class _SparseBatch:
    """A batch of sparse vectors in coordinate (COO) format: flat ``row, feature, value`` arrays."""

    def __init__(self, indices: pa.ListArray, values: pa.ListArray):
        self.row = indices.value_parent_indices().to_numpy()
        self.feature = indices.flatten().to_numpy()
        self.value = np.append(values.flatten().to_numpy(), 0)
        self._row_starts = np.arange(len(indices)) << 32
        # Sorted (row, feature) keys, with a trailing sentinel to keep binary searches in bounds.
        self._cells = np.append(
            self._row_starts[self.row] + self.feature, len(indices) << 32
        )

    def distinct_entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each entry's index into the distinct (feature, value) pairs, and those pairs."""
        values, value_ids = np.unique(self.value[:-1], return_inverse=True)
        pairs, pair_ids = np.unique(
            self.feature.astype(np.int64) << 32 | value_ids, return_inverse=True
        )
        return pair_ids, (pairs >> 32).astype(np.int32), values[pairs & 0xFFFFFFFF]

    def descend(self, tree: np.ndarray, max_depth: int) -> np.ndarray:
        """Return the ID of the node each vector reaches after at most ``max_depth`` splits."""
        node_ids = np.ones_like(self._row_starts)
        for _ in range(max_depth):
            nodes = tree[node_ids]
            search_keys = self._row_starts + nodes["feature"]
            positions = np.searchsorted(self._cells, search_keys)
            is_above = (self._cells[positions] == search_keys) & (
                self.value[positions] > nodes["threshold"]
            )
            node_ids = np.where(nodes["gain"] > 0, 2 * node_ids + is_above, node_ids)
        return node_ids


def _compute_sample_weights(batch: pa.RecordBatch, sample: TreeSample) -> np.ndarray:
    """Return how many times each document appears in the sample, with one row per label."""
    weight = (batch["fold"].to_numpy() != sample.held_out).astype(np.int64)
    if sample.seed is not None:
        weight *= np.searchsorted(
            _POISSON_CDF, _deterministic_uniform(sample.seed, batch["id"].to_numpy())
        )
    label = batch["label"].to_numpy()
    return np.array([weight * (1 - label), weight * label])


def _positive_fraction(nodes: np.ndarray) -> np.ndarray:
    total = nodes["downs"] + nodes["ups"]
    return np.divide(nodes["ups"], total, out=np.full(len(nodes), 0.5), where=total > 0)


def _deterministic_uniform(seed: int, *keys: np.ndarray) -> np.ndarray:
    """Hash each key combination to a uniform value in [0, 1), identical on every executor."""
    hashes = hash_array(np.array([seed + 1]))
    for key in keys:
        hashes = hash_array(hashes ^ key.astype(np.uint64))
    return hashes / 2.0**64
