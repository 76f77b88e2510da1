"""Nearest-neighbour prediction of daily labels.

Each day is represented by the set of frequent up-day words in its texts. A test day is assigned the
label of the training day with the most similar set. The input is ``tokens``: one row per word
occurrence, with ``day``, ``word``, ``label`` and ``split``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    lit,
    pmod,
    when,
)

from textsignal.core.joins import Lookup, occurrences, select_token_columns
from textsignal.core.storage import checkpoint
from textsignal.functions.splits import is_train
from textsignal.operators.jaccard import find_top_k_similar, find_most_similar
from textsignal.operators.metrics import accuracy_aggregates

MIN_COUNT = 50
NUM_NEIGHBORS = 5
PIECE_WORDS = 16_384
# Maximum bytes of stored text per task. To aggregate ``day_sets``, Spark sorts all of a task's
# tokens, which take tens of times more space than the source text.
SET_TASK_BYTES = 2 << 20


def fit_up_day_vocabulary(tokens: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return ``word, occurrences`` for words seen at least ``min_count`` times on training up days."""
    return (
        tokens.filter(is_train() & (col("label") == 1) & col("word").isNotNull())
        .groupBy("word")
        .agg(F.sum(occurrences(tokens)).alias("occurrences"))
        .filter(col("occurrences") >= min_count)
    )


def build_vocabulary_lookup(vocabulary: DataFrame) -> Lookup:
    """Wrap a vocabulary in the ``Lookup`` that ``day_sets`` expects."""
    return Lookup(vocabulary.withColumnRenamed("occurrences", "frequency"), ["word"])


def day_sets(
    tokens: DataFrame, vocabulary: Lookup, by: Sequence[str] = ()
) -> DataFrame:
    """Collect the distinct vocabulary words in each day's labelled rows.

    Returns ``by..., day, split, piece, words``. A large vocabulary is partitioned into pieces, and a
    set has one row per non-empty piece. This bounds the row size regardless of how much text a day
    has. Any extra vocabulary columns are used as grouping keys and kept in the output.
    """
    day_keys = [*by, "day", "split"]
    labelled_tokens = select_token_columns(
        tokens.filter(col("label").isNotNull()), *day_keys, "word"
    )
    piece = _assign_word_piece(vocabulary).alias("piece")
    extra_keys = [
        name for name in vocabulary.rows.columns if name not in ("word", "frequency")
    ]
    matched_tokens = vocabulary.join_occurrences(labelled_tokens)
    return matched_tokens.groupBy(*day_keys, piece, *extra_keys).agg(
        collect_set("word").alias("words")
    )


def fit_day_sets(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Fit the default vocabulary and checkpoint the resulting ``day_sets`` for comparison."""
    return checkpoint(
        day_sets(tokens, build_vocabulary_lookup(fit_up_day_vocabulary(tokens)), by)
    )


def merge_sets(sets: DataFrame) -> DataFrame:
    """Merge partial ``day_sets`` built from different rows of the same days."""
    merged_words = array_distinct(flatten(collect_list("words"))).alias("words")
    return sets.groupBy([name for name in sets.columns if name != "words"]).agg(
        merged_words
    )


def day_labels(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``by..., day, label``, using the minimum label of each day's rows."""
    return rows.groupBy(*by, "day").agg(F.min("label").alias("label"))


def predict_nearest(
    sets: DataFrame, labels: DataFrame, by: Sequence[str] = (), keep_ties: bool = True
) -> DataFrame:
    """Predict each test day's label from the most similar training day in ``day_sets``.

    Returns ``by..., test_day, train_day, jaccard, prediction, label``, with one row per tied
    training day. If ``keep_ties`` is false, only the earliest is kept.
    """
    matches = (
        find_most_similar(sets, by) if keep_ties else find_top_k_similar(sets, 1, by)
    )
    return with_labels(matches, labels, by)


def predict_by_vote(
    sets: DataFrame, labels: DataFrame, by: Sequence[str] = (), k: int = NUM_NEIGHBORS
) -> DataFrame:
    """Predict a rise if more than half of a test day's ``k`` nearest training days rose."""
    neighbour_count = count("*")
    up_votes = count_if(col("prediction") == 1)
    return (
        with_labels(find_top_k_similar(sets, k, by), labels, by)
        .groupBy(*by, col("test_day").alias("day"))
        .agg(
            neighbour_count.cast("int").alias("neighbours"),
            up_votes.cast("int").alias("up_votes"),
            avg("jaccard").alias("mean_jaccard"),
            (2 * up_votes > neighbour_count).cast("int").alias("prediction"),
            F.min("label").alias("label"),
        )
    )


def with_labels(
    matches: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the training day's label as ``prediction`` and the test day's ``label`` to each match."""
    predicted = labels.withColumnsRenamed({"day": "train_day", "label": "prediction"})
    actual = labels.withColumnRenamed("day", "test_day")
    matches = matches.drop("shared_words", "union_words")
    return (
        matches.join(predicted, [*by, "train_day"], "left")
        .join(actual, [*by, "test_day"], "left")
        .select(*matches.columns, "prediction", "label")
    )


def pair_accuracy_aggregates(by: Sequence[str] = ()) -> list[Column]:
    """Return the aggregates ``test_days, pairs, correct, accuracy``, counting every tied pair."""
    test_days = count_distinct(*by, "test_day").alias("test_days")
    return [test_days, *accuracy_aggregates(counted="pairs")]


def _assign_word_piece(vocabulary: Lookup) -> Column:
    """Hash-partition words into pieces of about ``PIECE_WORDS`` words.

    The most frequent words, which make up most of any set, all go to piece 0.
    """
    if vocabulary.size <= PIECE_WORDS:
        return lit(0)
    total_frequency = vocabulary.rows.agg(F.sum("frequency")).first()[0]
    hashed_piece = 1 + pmod(F.hash("word"), math.ceil(vocabulary.size / PIECE_WORDS))
    return when(col("frequency") >= total_frequency / PIECE_WORDS, 0).otherwise(
        hashed_piece
    )
