"""Tokenize the wide headline table, which has 25 headlines per row."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat_ws,
    count,
    explode,
    octet_length,
    spark_partition_id,
)

from textsignal.functions.dates import leading_date
from textsignal.functions.splits import CUTOFF_DATE, split_by_date
from textsignal.functions.text import words
from textsignal.sources.tables import HEADLINE_COLUMNS

DAY_KEYS = ("symbol", "day")

# Target minimum and maximum text size per word-count task.
MIN_TASK_TEXT_BYTES = 1 << 18
TASK_TEXT_BYTES = 8 << 20

# Many headlines were saved as Python byte strings, b'...', whose prefix is not a word.
BYTES_PREFIX = "b"

# Matches exactly the texts that contain a word other than BYTES_PREFIX. The dotted capital I and
# the Kelvin sign are the two non-ASCII characters that lower-case to an ASCII letter.
_HAS_WORD_PATTERN = r"[0-9ac-zAC-Z\x{130}\x{212A}]|[bB]{2}"


def with_day(daily_headlines: DataFrame) -> DataFrame:
    """Replace the ``news_date`` string with a parsed ``day``, dropping rows without a valid date."""
    day = leading_date("news_date").alias("day")
    return daily_headlines.select("symbol", day, "label", *HEADLINE_COLUMNS).dropna(
        subset="day"
    )


def build_headline_texts(
    headlines: DataFrame, cut: date = CUTOFF_DATE, repeat_first: bool = True
) -> DataFrame:
    """Concatenate each row of dated headlines, returning ``symbol, day, split, label, text``.

    Rows with no words are dropped. The top headline counts twice unless ``repeat_first`` is false.
    """
    repeated_cols = HEADLINE_COLUMNS[:1] if repeat_first else ()
    return headlines.select(
        *DAY_KEYS,
        split_by_date(col("day"), cut).alias("split"),
        "label",
        concat_ws(" ", *repeated_cols, *HEADLINE_COLUMNS).alias("text"),
    ).filter(col("text").rlike(_HAS_WORD_PATTERN))


def extract_headline_words() -> Column:
    """Extract the words from the ``text`` column produced by ``build_headline_texts``."""
    return array_remove(words("text"), BYTES_PREFIX)


def tokenize_headlines(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one ``symbol, day, split, label, passthrough_cols..., word`` row per token."""
    word = explode(extract_headline_words()).alias("word")
    return texts.select(*DAY_KEYS, "split", "label", *passthrough_cols, word)


def estimate_task_count(texts: DataFrame) -> int:
    """Estimate the number of tasks needed to bound the amount of text per task."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    min_tasks = min(math.ceil(total_bytes / MIN_TASK_TEXT_BYTES), parallelism)
    return max(math.ceil(total_bytes / TASK_TEXT_BYTES), min_tasks)


def count_headline_tokens(texts: DataFrame, num_partitions: int) -> DataFrame:
    """Partially aggregate ``tokenize_headlines`` output into ``occurrences`` counts.

    Texts are shuffled before being exploded into words. To avoid skew from high-volume days, each
    input partition is counted separately, so the same day and word may appear in several rows.
    """
    repartitioned = texts.withColumn("_from", spark_partition_id()).repartition(
        num_partitions, "_from", *DAY_KEYS
    )
    tokens = tokenize_headlines(repartitioned, "_from")
    return (
        tokens.groupBy(tokens.columns)
        .agg(count("*").alias("occurrences"))
        .drop("_from")
    )
