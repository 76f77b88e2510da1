"""Select forum threads about the index or a stock, along with their comments.

A thread's relevance depends on its titles in any row of the table. Comment text is not considered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    sequence,
    substring,
)

from textsignal.core.joins import Lookup, lookup_join
from textsignal.core.session import run_concurrently
from textsignal.core.storage import checkpoint
from textsignal.functions.dates import utc_day
from textsignal.functions.text import contains_any_keyword
from textsignal.functions.values import all_not_null, direction, is_finite
from textsignal.operators.bloom import BloomFilter

# A title that contains one of these is about the index.
INDEX_KEYWORDS = ("SP500", "S&P500")
THREAD_FILTER_ERROR_RATE = 1e-9

_PREFIX_BYTES = 4


def filter_by_title_keywords(
    posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS
) -> DataFrame:
    """Keep rows with a non-null ``post_id`` whose title contains a keyword, ignoring case."""
    return posts.filter(
        all_not_null("post_id", "title") & contains_any_keyword("title", keywords)
    )


def find_keyword_thread_ids(
    posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS
) -> DataFrame:
    """Return the distinct ``post_id`` values from ``filter_by_title_keywords``."""
    return filter_by_title_keywords(posts, keywords).select("post_id").distinct()


def extract_comments(posts: DataFrame) -> DataFrame:
    """Return non-null comments, lower-cased, as ``row_idx, post_id, day, comment_text, sp500``."""
    return posts.filter(col("comment_text").isNotNull()).select(
        "row_idx",
        "post_id",
        utc_day("posted_at").alias("day"),
        lower("comment_text").alias("comment_text"),
        "sp500",
    )


def get_labelled_comments(posts: DataFrame) -> DataFrame:
    """Extract comments with a finite index change and add its direction as ``label``."""
    change = col("sp500")
    return (
        extract_comments(posts)
        .filter(is_finite(change))
        .withColumn("label", direction(change))
    )


def in_keyword_threads(
    rows: DataFrame, posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS
) -> DataFrame:
    """Keep the ``rows`` whose thread has a matching title in ``posts``, using an exact semi-join."""
    thread_ids = find_keyword_thread_ids(posts, keywords)
    return lookup_join(rows, thread_ids, ["post_id"], "left_semi").select(rows.columns)


def through_thread_filter(
    rows: DataFrame,
    posts: DataFrame,
    keywords: Sequence[str] = INDEX_KEYWORDS,
    error_rate: float = THREAD_FILTER_ERROR_RATE,
) -> DataFrame:
    """Approximate ``in_keyword_threads`` with a Bloom filter, which is far smaller than the id set.

    ``error_rate`` is the false positive rate per thread. A false positive keeps all of its rows.
    """
    thread_ids = checkpoint(find_keyword_thread_ids(posts, keywords))
    return BloomFilter(thread_ids, "post_id", thread_ids.count(), error_rate).keep(rows)


def get_dated_relevant_comments(
    posts: DataFrame, keywords: Sequence[str] = INDEX_KEYWORDS
) -> DataFrame:
    """Return the dated, labelled comments in keyword threads, used to train day-level models."""
    dated_comments = get_labelled_comments(posts.filter(col("posted_at").isNotNull()))
    return in_keyword_threads(dated_comments, posts, keywords)


def find_stock_keyword_matches(
    posts: DataFrame, stock_keywords: DataFrame
) -> DataFrame:
    """Return ``symbol, post_id, keyword`` for every occurrence of a stock keyword in a title.

    The keyword table grows with the number of stocks, so two equi-joins replace a cross join. The
    first finds the title positions that match a keyword prefix, along with the lengths of those
    keywords. The second looks up only the substrings of those lengths.
    """

    def to_lowercase_bytes(column_name: str) -> Column:
        return lower(column_name).cast("binary").alias(column_name)

    keywords = stock_keywords.filter("keyword != ''").select(
        "symbol", to_lowercase_bytes("keyword")
    )
    prefixes = keywords.select(
        substring("keyword", 1, _PREFIX_BYTES).alias("head"),
        length("keyword").alias("length"),
    )
    keyword_lookup, prefix_lookup, prefix_lengths = run_concurrently(
        posts.sparkSession,
        [
            lambda: Lookup(keywords.distinct(), ["keyword"]),
            lambda: Lookup(prefixes.distinct(), ["head"]),
            lambda: prefixes.agg(collect_set(length("head"))).first()[0],
        ],
    )
    positions = (
        posts.filter(all_not_null("post_id", "title"))
        .select("post_id", to_lowercase_bytes("title"))
        .withColumn("width", explode(lit(prefix_lengths).cast("array<int>")))
        .withColumn("at", explode(sequence(lit(1), length("title"))))
        .withColumn("head", substring("title", "at", "width"))
    )
    candidates = prefix_lookup.join(positions).select(
        "post_id", substring("title", "at", "length").alias("keyword")
    )
    matches = keyword_lookup.join_occurrences(candidates)
    return matches.select("symbol", "post_id", col("keyword").cast("string"))


def stock_comments(posts: DataFrame, stock_keywords: DataFrame) -> DataFrame:
    """Return ``symbol, row_idx, post_id, day, comment_text`` per dated comment and matched stock."""
    comments = extract_comments(posts.filter(col("posted_at").isNotNull())).drop(
        "sp500"
    )
    stock_threads = (
        find_stock_keyword_matches(posts, stock_keywords)
        .select("symbol", "post_id")
        .distinct()
    )
    return lookup_join(comments, stock_threads, ["post_id"]).select(
        "symbol", *comments.columns
    )
