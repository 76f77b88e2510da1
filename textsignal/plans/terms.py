"""Comment-level train/test split, n-gram counts, frequent terms and term correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.outputs import publish
from textsignal.core.session import run_concurrently
from textsignal.core.storage import resolve_output_folder
from textsignal.functions.splits import is_test, is_train, split_by_hash
from textsignal.operators import term_statistics
from textsignal.operators.relevance import extract_comments, get_labelled_comments
from textsignal.plans.inputs import load_index_comments
from textsignal.sources.tables import load_stop_words, load_table, load_text_table

__all__ = [
    "comment_random_split",
    "comment_ngram_counts",
    "approx_frequent_words",
    "approx_vocabulary_size",
    "term_change_correlation",
]


def comment_random_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deterministic 70/30 split of the labelled comments to training and test tables."""
    output_dir = resolve_output_folder(spark, output_dir)
    comments = get_labelled_comments(load_table(spark, data_dir, "posts"))
    split_comments = comments.withColumn("split", split_by_hash("row_idx"))
    write_tasks = [
        lambda: publish(
            split_comments.filter(is_train()), output_dir, "train_comments"
        ),
        lambda: publish(split_comments.filter(is_test()), output_dir, "test_comments"),
    ]
    train, test = run_concurrently(spark, write_tasks)
    return train.union(test).select("row_idx", "label", "split")


def comment_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigrams and trigrams by up/down label, keeping those in at least two comments."""
    comments = get_labelled_comments(load_text_table(spark, data_dir, "posts"))
    return term_statistics.count_ngrams(comments, load_stop_words(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms have at least 0.1% frequency per up/down label, in bounded memory."""
    comments = get_labelled_comments(load_text_table(spark, data_dir, "posts"))
    return term_statistics.estimate_frequent_terms(
        comments, load_stop_words(spark, data_dir)
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unigram, bigram and trigram counts to size n-gram feature spaces."""
    comments = extract_comments(load_text_table(spark, data_dir, "posts"))
    return term_statistics.estimate_distinct_ngrams(
        comments, load_stop_words(spark, data_dir)
    )


def term_change_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each term's daily relative frequency in index threads with the index change."""
    comments = load_index_comments(spark, data_dir)
    return term_statistics.compute_change_correlations(
        comments, load_stop_words(spark, data_dir)
    )
