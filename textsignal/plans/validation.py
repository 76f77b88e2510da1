"""Data quality checks to run on the landing files and source tables before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.outputs import publish
from textsignal.operators import validation
from textsignal.plans.inputs import (
    load_headline_texts,
    restore_headline_files,
    restore_post_files,
)
from textsignal.sources.delimited import read_records
from textsignal.sources.headline_files import parse_headlines
from textsignal.sources.landing import read_lines
from textsignal.sources.post_files import POST_FORMAT, parse_posts
from textsignal.sources.tables import load_table

__all__ = [
    "headline_file_validation",
    "post_file_validation",
    "post_file_column_types",
    "post_day_validation",
    "headline_label_audit",
    "headline_split_balance",
]


def headline_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report on whether each headline file is non-empty with valid header, dates and labels."""
    landing_dir = restore_headline_files(spark, data_dir)
    parsed = parse_headlines(read_lines(spark, landing_dir), landing_dir)
    return publish(
        validation.headline_file_report(parsed), output_dir, "headline_file_report"
    )


def post_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a report of each post file's record counts by outcome, including rejection reasons."""
    landing_dir = restore_post_files(spark, data_dir)
    parsed = parse_posts(read_lines(spark, landing_dir), landing_dir)
    return publish(
        validation.build_outcome_report(parsed), output_dir, "post_file_report"
    )


def post_file_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the post files as strings and infer each file's column types to detect schema drift."""
    landing_dir = restore_post_files(spark, data_dir)
    records = read_records(read_lines(spark, landing_dir), landing_dir, POST_FORMAT)
    return validation.build_column_type_report(records)


def post_day_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a daily report of missing values, untitled threads and conflicting index changes."""
    report = validation.post_day_report(load_table(spark, data_dir, "posts"))
    return publish(report, output_dir, "post_day_report")


def headline_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source headline labels against the collected stock prices."""
    headlines = load_table(spark, data_dir, "daily_headlines")
    return validation.audit_labels(
        headlines, load_table(spark, data_dir, "stock_prices")
    )


def headline_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's sample size and class balance before and after the train/test cutoff."""
    return validation.summarize_splits(load_headline_texts(spark, data_dir))
