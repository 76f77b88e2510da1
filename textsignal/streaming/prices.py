"""Streaming label updates from fetched prices."""

from __future__ import annotations

from pyspark.sql import DataFrame

from textsignal.incremental.prices import LatestLabelStore
from textsignal.streaming.runner import run_available_now


def track_price_labels(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each stock's latest price change and label, handling late and corrected prices."""
    store = LatestLabelStore(fetches.sparkSession, f"{output_dir}/latest_labels")
    run_available_now(fetches, store.apply, output_dir)
    return store.read()
