"""End-to-end pipeline from raw forum and microblog data to a report comparing all approaches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, lower

from textsignal.core.joins import join_group_summary, lookup_join, union_all
from textsignal.core.outputs import ensure
from textsignal.core.word_lists import Lexicon, WordCollection
from textsignal.functions.dates import utc_day
from textsignal.functions.splits import is_test, is_train, split_by_cycle
from textsignal.functions.text import ngrams, words
from textsignal.functions.values import direction
from textsignal.jobs.comparison import (
    APPROACHES,
    compare_approaches,
    predict_by_all_approaches,
)
from textsignal.operators.bag_of_words import BagOfWords, count_terms
from textsignal.operators.conversations import keyword_conversations
from textsignal.operators.corpus import tokenize_comments
from textsignal.operators.metrics import compute_confusion_metrics
from textsignal.operators.prices import index_changes
from textsignal.operators.relevance import INDEX_KEYWORDS, through_thread_filter
from textsignal.operators.sentiment import with_sentiment
from textsignal.operators.social import social_items
from textsignal.operators.term_statistics import with_sentences
from textsignal.sources.tables import load_lexicon, load_stop_words, load_table

# Baselines that are not trained on the text: lexicon sentiment and the majority training label.
LEXICON = "lexicon"
MAJORITY = "majority"

_COLLECTIONS = ("forum_threads", "forum_comments", "microblog_posts")


def run_collection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    keywords: Sequence[str] = INDEX_KEYWORDS,
) -> DataFrame:
    """Predict the index direction from forum and microblog text with every approach.

    Each stage is written as a table in ``output_dir``. A rerun reuses completed stages and resumes
    at the first missing one, so use a new directory for new data. Returns one row per
    ``approach``: ``train_days, test_days, correct, accuracy, tp, fp, tn, fn, auc``.
    """

    def run_stage(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return ensure(spark, f"{output_dir}/{name}", build)

    def load_input(name: str) -> DataFrame:
        return load_table(spark, data_dir, name)

    items = run_stage("items", lambda: social_items(*map(load_input, _COLLECTIONS)))
    changes = run_stage(
        "index_changes", lambda: index_changes(load_input("index_prices"))
    )
    texts = run_stage(
        "relevant_texts", lambda: _select_relevant_texts(items, changes, keywords)
    )
    ngram_counts = run_stage(
        "day_ngrams",
        lambda: _count_daily_ngrams(texts, load_stop_words(spark, data_dir)),
    )
    bag = BagOfWords(ngram_counts, ("day",))
    predictions = run_stage(
        "predictions", lambda: _predictions(texts, bag, load_lexicon(spark, data_dir))
    )
    return run_stage("report", lambda: _build_report(predictions, bag))


def _select_relevant_texts(
    items: DataFrame, changes: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Return labelled trading-day texts from threads and conversations that match a keyword."""

    def filter_by_source(source: str) -> DataFrame:
        return items.filter(col("source") == source)

    titles = (
        filter_by_source("thread").select("item_id", "text").toDF("post_id", "title")
    )
    comments = (
        filter_by_source("comment")
        .dropna(subset="text")
        .select("source", "parent_id", utc_day("posted_at"), lower("text"))
        .toDF("source", "post_id", "day", "comment_text")
    )
    messages = (
        filter_by_source("microblog")
        .selectExpr("bigint(item_id)", "bigint(parent_id)", "text", "posted_at")
        .toDF("message_id", "reply_to_id", "body", "created_at")
    )
    forum = through_thread_filter(comments, titles, keywords).drop("post_id")
    microblog = keyword_conversations(messages, keywords).withColumn(
        "source", lit("microblog")
    )
    labelled = lookup_join(
        forum.union(microblog.select(forum.columns)), changes, ["day"]
    )
    return labelled.withColumn("split", split_by_cycle("day"))


def _count_daily_ngrams(texts: DataFrame, stop_words: WordCollection) -> DataFrame:
    return count_terms(
        with_sentences(texts, stop_words), ["day"], ngrams("sentences", 1, 2)
    )


def _predictions(texts: DataFrame, bag: BagOfWords, lexicon: Lexicon) -> DataFrame:
    lexicon_predictions = (
        with_sentiment(texts.filter(is_test()), words("comment_text"), lexicon)
        .groupBy("day", "label")
        .agg(direction(F.sum("score")).alias("prediction"))
    )
    net_up_days = 2 * count_if(col("label") == 1) - count("*")
    majority_label = bag.documents.filter(is_train()).agg(
        direction(net_up_days).alias("prediction")
    )
    majority_predictions = join_group_summary(
        bag.documents.filter(is_test()).drop("split"), majority_label
    )
    return union_all(
        [
            predict_by_all_approaches(tokenize_comments(texts), bag),
            lexicon_predictions.withColumn("approach", lit(LEXICON)),
            majority_predictions.withColumn("approach", lit(MAJORITY)),
        ]
    )


def _build_report(predictions: DataFrame, bag: BagOfWords) -> DataFrame:
    accuracies = compare_approaches(
        predictions, bag.documents, (*APPROACHES, LEXICON, MAJORITY)
    )
    return accuracies.join(
        compute_confusion_metrics(predictions, ["approach"]), "approach", "left"
    )
