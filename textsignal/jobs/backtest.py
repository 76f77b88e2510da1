"""Backtest any predictor's daily predictions against historical prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.outputs import publish
from textsignal.operators.backtest import compute_daily_values, summarize_backtest
from textsignal.sources.tables import read_table


def run_backtest(
    spark: SparkSession, predictions: str, prices: str, output_dir: str
) -> DataFrame:
    """Compare holding each stock only after a predicted rise with a buy-and-hold baseline.

    Both inputs are paths to Parquet tables. See ``publish_backtest`` for the outputs.
    """
    prices_df = read_table(spark, prices, "stock_prices")
    return publish_backtest(spark.read.parquet(predictions), prices_df, output_dir)


def publish_backtest(
    predictions: DataFrame, prices_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write ``backtest_days`` and the per-symbol ``backtest_report``, and return the former."""
    daily_df = publish(
        compute_daily_values(predictions, prices_df), output_dir, "backtest_days"
    )
    publish(summarize_backtest(daily_df), output_dir, "backtest_report")
    return daily_df
