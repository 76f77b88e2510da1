"""Connected components by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from textsignal.core.joins import Lookup
from textsignal.core.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id, component`` for each non-root vertex in the ``high, low`` edge list.

    ``component`` is the root: the smallest id reachable from the vertex. Each iteration moves both
    endpoints of every edge to their smallest neighbour, which also halves paths, and materializes
    the edges in shared storage.
    """
    edges = materialize(
        edges.select("high", "low").filter(col("high") > col("low")).distinct()
    )
    while True:
        parents = Lookup(
            edges.groupBy("high").agg(F.min("low")).toDF("id", "component"), ["id"]
        )
        with_parents = _with_parent(edges, parents, "high", "parent")
        with_parents = _with_parent(with_parents, parents, "low", "above")
        src = when(col("low") == col("parent"), col("high")).otherwise(col("parent"))
        dst = coalesce("above", "low")
        moved = (src != col("high")) | (dst != col("low"))
        endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
        next_edges = with_parents.filter(src != dst).select(
            *endpoints, moved.alias("moved")
        )
        edges = materialize(
            next_edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        if not edges.filter("moved").count():
            return parents.rows


def _with_parent(
    edges: DataFrame, parents: Lookup, endpoint_col: str, output_col: str
) -> DataFrame:
    """Add an endpoint's smallest lower-id neighbour. A large component's root is a hot key."""
    joined = parents.join(edges.withColumn("id", col(endpoint_col)), "left")
    return joined.select(*edges.columns, col("component").alias(output_col))


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one ``high, low`` edge per non-root id, preserving components."""
    ids, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        endpoints = parents[endpoints]
    is_non_root = parents != np.arange(len(ids))
    return ids[is_non_root], ids[parents[is_non_root]]
