"""Daily documents about the index, and the classifier features extracted from them."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from textsignal.core.outputs import publish
from textsignal.core.storage import checkpoint
from textsignal.functions.text import words
from textsignal.operators.bag_of_words import build_term_index_lookup
from textsignal.operators.corpus import (
    DOCUMENT_KEYS,
    build_daily_documents,
    build_document_bag,
    document_chunks,
    concat_chunks,
)
from textsignal.operators.relevance import in_keyword_threads, get_labelled_comments
from textsignal.operators.sentiment import with_sentiment
from textsignal.plans.inputs import load_document_bag, load_index_comments
from textsignal.sources.tables import load_lexicon, load_stop_words, load_table

__all__ = [
    "daily_corpus",
    "corpus_day_lookup",
    "corpus_vocabulary",
    "corpus_count_vectors",
    "day_feature_assembly",
]

DEFAULT_LOOKUP_DAY = date(2022, 5, 4)


def daily_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write cleaned, labelled daily documents from index thread comments, stored in chunks."""
    chunks = document_chunks(load_index_comments(spark, data_dir))
    return concat_chunks(publish(chunks, output_dir, "daily_corpus"))


def corpus_day_lookup(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_LOOKUP_DAY
) -> DataFrame:
    """Return the cleaned classifier input text for one day, reading only that day's comments."""
    posts = load_table(spark, data_dir, "posts")
    start = datetime.combine(day, time(), UTC)
    posted_at = col("posted_at")
    day_posts = posts.filter(
        (posted_at >= start) & (posted_at < start + timedelta(days=1))
    )
    return build_daily_documents(
        in_keyword_threads(get_labelled_comments(day_posts), posts)
    ).drop("label")


def corpus_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the terms found in at least two training documents, indexed by frequency."""
    return publish(
        load_document_bag(spark, data_dir).vocabulary(), output_dir, "vocabulary"
    )


def corpus_count_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a labelled sparse count vector per document and return the vector entries."""
    bag = load_document_bag(spark, data_dir)
    term_lookup = build_term_index_lookup(bag.vocabulary())
    vectors = bag.vectors(term_lookup).withColumn("size", lit(term_lookup.size))
    publish(vectors, output_dir, "count_vectors")
    entries = term_lookup.join(bag.term_counts)
    return entries.select(*DOCUMENT_KEYS, "term", "split", "occurrences", "term_index")


def day_feature_assembly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write term vectors with comment and sentiment word counts appended; return their entries."""
    comments = load_index_comments(spark, data_dir)
    scored = with_sentiment(
        comments, words("comment_text"), load_lexicon(spark, data_dir)
    )
    sums = [F.sum(name).alias(name) for name in ("positive_words", "negative_words")]
    extra_features = checkpoint(
        scored.groupBy(*DOCUMENT_KEYS).agg(count("*").alias("comments"), *sums)
    )

    bag = build_document_bag(comments, load_stop_words(spark, data_dir))
    term_lookup = build_term_index_lookup(bag.vocabulary())
    size = lit(term_lookup.size + len(extra_features.drop(*DOCUMENT_KEYS).columns))
    publish(
        bag.vectors(term_lookup, extra_features).withColumn("size", size),
        output_dir,
        "feature_vectors",
    )

    column_mapping = {
        "term": "feature",
        "occurrences": "value",
        "term_index": "feature_index",
    }
    term_entries = term_lookup.join(bag.term_counts.withColumn("kind", lit("term")))
    extra_entries = bag.extra_entries(extra_features, term_lookup.size).withColumn(
        "kind", lit("extra")
    )
    entries = term_entries.withColumnsRenamed(column_mapping).unionByName(extra_entries)
    return entries.select(
        *DOCUMENT_KEYS, "kind", "feature", "split", "label", "value", "feature_index"
    )
