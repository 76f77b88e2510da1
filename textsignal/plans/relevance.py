"""Select forum threads about the index and their comments, by exact match or Bloom filter."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, min_by

from textsignal.core.joins import union_all
from textsignal.core.session import run_concurrently
from textsignal.core.storage import checkpoint
from textsignal.functions.text import contains_any_keyword
from textsignal.operators import relevance
from textsignal.operators.bloom import BloomFilter
from textsignal.sources.tables import load_table

__all__ = [
    "keyword_threads",
    "relevant_comments",
    "bloom_relevant_comments",
    "bloom_error_sweep",
]

ERROR_RATE_GRID = (0.1, 0.01, 0.001, 1e-9)


def keyword_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return threads whose title mentions the index, each with its first matching title."""
    titles = relevance.filter_by_title_keywords(load_table(spark, data_dir, "posts"))
    return titles.groupBy("post_id").agg(
        count("*").alias("matching_rows"), min_by("title", "row_idx").alias("title")
    )


def relevant_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact set of index thread comments, labelled with that day's index direction."""
    posts = load_table(spark, data_dir, "posts")
    return relevance.in_keyword_threads(relevance.get_labelled_comments(posts), posts)


def bloom_relevant_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled comments whose thread passes a Bloom filter of the index threads."""
    posts = load_table(spark, data_dir, "posts")
    return relevance.through_thread_filter(
        relevance.get_labelled_comments(posts).drop("sp500"), posts
    )


def bloom_error_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the thread Bloom filter's bit size and error counts per target false positive rate."""
    has_keyword = coalesce(
        bool_or(contains_any_keyword("title", relevance.INDEX_KEYWORDS)), lit(False)
    )
    posts = load_table(spark, data_dir, "posts").dropna(subset="post_id")
    is_member = col("member")
    threads = checkpoint(posts.groupBy("post_id").agg(has_keyword.alias("member")))
    members = threads.filter(is_member)
    capacity = members.count()

    def evaluate_filter(rate: float) -> DataFrame:
        bloom = BloomFilter(members, "post_id", capacity, rate)
        passes_filter = col("passes")
        return bloom.with_answer(threads, "passes").agg(
            lit(rate).alias("target_rate"),
            count_if(is_member).alias("members"),
            count_if(~is_member).alias("non_members"),
            lit(bloom.bits).cast("bigint").alias("filter_bits"),
            count_if(is_member & ~passes_filter).alias("false_negatives"),
            count_if(~is_member & passes_filter).alias("false_positives"),
        )

    return union_all(
        run_concurrently(
            spark, [partial(evaluate_filter, rate) for rate in ERROR_RATE_GRID]
        )
    )
