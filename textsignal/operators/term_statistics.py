"""Counts, sketches and correlations of the terms and n-grams in comments."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode_outer,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    split,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from textsignal.core.joins import Lookup, join_group_summary
from textsignal.core.storage import materialize
from textsignal.core.word_lists import WordCollection
from textsignal.functions.text import (
    nullify_terminators,
    ngrams,
    terms,
    tokenize_with_terminators,
)
from textsignal.functions.values import MIN_CORRELATION_PAIRS, clip, has_multiple_values
from textsignal.operators.corpus import DOCUMENT_KEYS

# The error of a frequent-items sketch with m counters is at most this factor * total occurrences / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5
# 2**14 HyperLogLog registers give a standard error below 1%.
_HLL_REGISTER_BITS = 14


def with_terms(comments: DataFrame, stop_words: WordCollection) -> DataFrame:
    """Replace ``comment_text`` with its ``terms``, excluding stop words."""
    return stop_words.remove(comments, terms("comment_text"), "terms").drop(
        "comment_text"
    )


def explode_terms(comments: DataFrame, stop_words: WordCollection) -> DataFrame:
    """Explode the output of ``with_terms`` into one row per ``term`` occurrence."""
    # With a plain explode, Spark would infer a filter that tokenises each text a second time.
    exploded = with_terms(comments, stop_words).withColumn(
        "term", explode_outer("terms")
    )
    return exploded.filter(col("term").isNotNull()).drop("terms")


def with_sentences(comments: DataFrame, stop_words: WordCollection) -> DataFrame:
    """Replace ``comment_text`` with ``sentences``, the input to ``ngrams``."""
    tokenised = stop_words.remove(
        comments, tokenize_with_terminators("comment_text"), "sentences"
    )
    return tokenised.withColumn("sentences", nullify_terminators("sentences")).drop(
        "comment_text"
    )


def count_ngrams(
    comments: DataFrame,
    stop_words: WordCollection,
    orders: Sequence[int] = (2, 3),
    min_comments: int = 2,
) -> DataFrame:
    """Count n-grams in labelled comments, returning ``ngram, n, comments, up_count, down_count``.

    Sorting each comment's n-grams makes duplicates adjacent, so a single aggregation can count both
    comments and occurrences.
    """
    sorted_ngrams = with_sentences(comments, stop_words).select(
        "label", sort_array(ngrams("sentences", *orders)).alias("grams")
    )
    occurrences = sorted_ngrams.select(
        "*", posexplode_outer("grams").alias("at", "ngram")
    )
    is_repeat = col("ngram").eqNullSafe(get("grams", col("at") - 1))
    counts = (
        occurrences.filter(col("ngram").isNotNull())
        .select("ngram", "label", is_repeat.alias("is_repeat"))
        .groupBy("ngram")
        .agg(
            array_size(split("ngram", " ")).alias("n"),
            count_if(~col("is_repeat")).alias("comments"),
            count_if(col("label") == 1).alias("up_count"),
            count_if(col("label") == 0).alias("down_count"),
        )
    )
    return counts.filter(col("comments") >= min_comments)


def estimate_distinct_ngrams(
    comments: DataFrame, stop_words: WordCollection, orders: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Estimate the number of distinct n-grams of each order with HyperLogLog.

    Returns ``n, occurrences, distinct_estimate``. Only one sketch per task and order is shuffled.
    """
    positions = with_sentences(comments, stop_words).select(
        "sentences", posexplode_outer("sentences").alias("at", "term")
    )
    ngram_hashes = {}
    for n in orders:
        tokens = [get("sentences", col("at") + offset) for offset in range(n)]
        is_complete = reduce(operator.and_, (token.isNotNull() for token in tokens))
        ngram_hashes[n] = when(is_complete, xxhash64(*tokens)).alias(f"gram_{n}")
    estimates = [
        struct(
            lit(n).alias("n"),
            count(f"gram_{n}").alias("occurrences"),
            hll_sketch_estimate(hll_sketch_agg(f"gram_{n}", _HLL_REGISTER_BITS)).alias(
                "distinct_estimate"
            ),
        )
        for n in orders
    ]
    aggregated = positions.select(*ngram_hashes.values()).agg(
        array(estimates).alias("estimates")
    )
    return aggregated.select(inline("estimates"))


def estimate_frequent_terms(
    comments: DataFrame,
    stop_words: WordCollection,
    min_share: float = 0.001,
    error: float = 0.0002,
) -> DataFrame:
    """Return ``label, term, estimate, label_total`` using one frequent-items sketch per label.

    Estimates are accurate to within ``error * label_total``. Every term with a relative frequency of
    at least ``min_share`` is reported, and none below ``min_share - 2 * error``. Memory usage
    depends only on ``error``.
    """
    if not 0 < error < min_share:
        raise ValueError(
            "The error must be positive and below the smallest share asked for"
        )
    cutoff = min_share - error
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / error)
    sketches = (
        explode_terms(comments, stop_words)
        .groupBy("label")
        .agg(
            expr(f"approx_top_k(term, {num_counters}, {num_counters})").alias("top"),
            count("*").alias("label_total"),
        )
    )
    estimates = sketches.select(
        "label", inline("top").alias("term", "estimate"), "label_total"
    )
    return estimates.filter(col("estimate") >= cutoff * col("label_total"))


def compute_change_correlations(
    comments: DataFrame, stop_words: WordCollection, min_documents: int = 2
) -> DataFrame:
    """Correlate each term's relative frequency (rate) in the daily documents with ``sp500``.

    Returns ``term, n_documents, correlation``. Documents without the term have a rate of 0. They are
    accounted for through global aggregates, so the term-document matrix stays sparse.
    """
    term_counts = materialize(
        explode_terms(comments, stop_words).groupBy(*DOCUMENT_KEYS, "term").count()
    )
    documents = Lookup(
        term_counts.groupBy(*DOCUMENT_KEYS).agg(F.sum("count").alias("length")),
        DOCUMENT_KEYS,
    )
    global_stats = documents.rows.agg(
        avg("sp500").alias("overall_change"),
        when(has_multiple_values("sp500"), var_pop("sp500")).alias("change_variance"),
    )
    rate = col("count") / col("length")
    term_stats = (
        documents.join(term_counts)
        .groupBy("term")
        .agg(
            count("*").alias("n_documents"),
            avg(rate).alias("rate"),
            avg("sp500").alias("change"),
            when(has_multiple_values(rate), var_pop(rate))
            .otherwise(0.0)
            .alias("variance"),
            covar_pop(rate, "sp500").alias("covariance"),
        )
        .filter(col("n_documents") >= min_documents)
    )

    # Pool the moments of the documents with and without the term.
    rate = col("rate")
    doc_fraction = try_divide("n_documents", lit(documents.size))
    variance = doc_fraction * (col("variance") + (1 - doc_fraction) * rate * rate)
    covariance = doc_fraction * (
        col("covariance") + rate * (col("change") - col("overall_change"))
    )
    correlation = clip(
        try_divide(covariance, sqrt(variance * col("change_variance"))), 1.0
    )
    has_enough_documents = lit(documents.size >= MIN_CORRELATION_PAIRS)
    return join_group_summary(term_stats, global_stats).select(
        "term",
        "n_documents",
        when(has_enough_documents, correlation).alias("correlation"),
    )
