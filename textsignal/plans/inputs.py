"""Loaders for the prepared inputs shared by several query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.folders import Folder
from textsignal.core.joins import Lookup
from textsignal.core.session import run_concurrently
from textsignal.core.storage import create_scratch_folder
from textsignal.operators.bag_of_words import BagOfWords
from textsignal.operators.corpus import build_document_bag
from textsignal.operators.headlines import (
    DAY_KEYS,
    build_headline_texts,
    tokenize_headlines,
    with_day,
)
from textsignal.operators.naive_bayes import NaiveBayesModel
from textsignal.operators.prices import compute_daily_changes
from textsignal.operators.relevance import get_dated_relevant_comments, stock_comments
from textsignal.sources.landing import restore_files
from textsignal.sources.tables import load_stop_words, load_table, load_text_table


def load_headline_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``daily_headlines`` table and apply ``build_headline_texts``."""
    return build_headline_texts(
        with_day(load_text_table(spark, data_dir, "daily_headlines"))
    )


def load_headline_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``daily_headlines`` texts and apply ``tokenize_headlines``."""
    return tokenize_headlines(load_headline_texts(spark, data_dir))


def load_index_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dated, labelled comments from the threads in ``posts`` that are about the index."""
    return get_dated_relevant_comments(load_text_table(spark, data_dir, "posts"))


def load_document_bag(spark: SparkSession, data_dir: str) -> BagOfWords:
    """Build the bag of words for the daily documents about the index."""
    return build_document_bag(
        load_index_comments(spark, data_dir), load_stop_words(spark, data_dir)
    )


def save_index_model(
    spark: SparkSession, data_dir: str, output_dir: str, refit: bool = True
) -> str:
    """Fit naive Bayes on ``load_document_bag``, save it in ``output_dir`` and return its path.

    If ``refit`` is false, an existing model at that path is reused.
    """
    path = f"{output_dir}/naive_bayes_model"
    if refit or not Folder(spark, path).exists():
        NaiveBayesModel.fit(load_document_bag(spark, data_dir)).save(path)
    return path


def load_stock_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dated comments from ``posts``, one row per comment and stock matching its thread."""
    keywords = load_table(spark, data_dir, "stock_keywords")
    return stock_comments(load_text_table(spark, data_dir, "posts"), keywords)


def load_priced_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stock comments posted on the stock's trading days, with ``pct_change`` and ``label``."""
    changes = compute_daily_changes(load_table(spark, data_dir, "stock_prices"))
    comments, price_lookup = run_concurrently(
        spark,
        [
            lambda: load_stock_comments(spark, data_dir),
            lambda: Lookup(changes, DAY_KEYS),
        ],
    )
    return price_lookup.join(comments).select(*comments.columns, "pct_change", "label")


def restore_headline_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``headline_files`` archive to a temporary landing folder and return its path."""
    archive = load_text_table(spark, data_dir, "headline_files")
    return restore_files(archive, create_scratch_folder(spark), tags=["symbol"])


def restore_post_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the ``post_files`` archive to a temporary landing folder and return its path."""
    return restore_files(
        load_text_table(spark, data_dir, "post_files"), create_scratch_folder(spark)
    )
