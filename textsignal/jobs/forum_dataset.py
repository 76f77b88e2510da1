"""Convert raw forum data into the post files that the classifier job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsignal.core.outputs import publish
from textsignal.operators.social import forum_posts
from textsignal.sources.post_files import write_post_files
from textsignal.sources.tables import read_table


def run_forum_dataset(
    spark: SparkSession, threads: str, comments: str, prices: str, output_dir: str
) -> DataFrame:
    """Join forum threads and comments with the daily index price changes.

    The three inputs are paths to Parquet tables. Writes the result as the table ``forum_posts``
    and as delimited ``post_files``, and returns it. A rerun overwrites both.
    """
    posts = forum_posts(
        read_table(spark, threads, "forum_threads"),
        read_table(spark, comments, "forum_comments"),
        read_table(spark, prices, "index_prices"),
    )
    saved_posts = publish(posts, output_dir, "forum_posts")
    write_post_files(saved_posts, f"{output_dir}/post_files")
    return saved_posts
