"""Train five classifiers on post files and evaluate their default and tuned versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit

from textsignal.core.outputs import publish
from textsignal.core.word_lists import WordCollection
from textsignal.functions.splits import TRAIN_FRACTION, is_test, is_train
from textsignal.operators.classifiers import FeatureSet
from textsignal.operators.corpus import build_document_bag, with_unique_order
from textsignal.operators.metrics import CONFUSION_COUNTS, compute_confusion_metrics
from textsignal.operators.relevance import (
    INDEX_KEYWORDS,
    in_keyword_threads,
    get_labelled_comments,
    through_thread_filter,
)
from textsignal.operators.tuning import (
    MODEL_NAMES,
    ModelSettings,
    default_and_tuned_predictions,
)
from textsignal.sources.post_files import load_post_files
from textsignal.sources.tables import english_stop_words


def run_text_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    keywords: Sequence[str] = INDEX_KEYWORDS,
    stop_words: WordCollection | None = None,
    separator: str = "",
    bloom_filter: bool = False,
    models: ModelSettings = ModelSettings(),
    seed: int | None = None,
    train_share: float = TRAIN_FRACTION,
) -> DataFrame:
    """Train classifiers on daily documents from threads whose title contains any of ``keywords``.

    Writes the loaded ``posts`` and their quarantined rows, ``test_predictions`` and
    ``test_scores``. Returns ``test_scores``: one row per ``model`` and ``tuned``, with the split
    sizes, the confusion counts and ``auc``. The confusion counts and ``auc`` are null if the
    training set is missing a class or has no features.

    By default, seven days in ten are used for training. With a ``seed``, a random ``train_share``
    of the documents is used instead.
    """
    posts = load_post_files(spark, input_dir, output_dir)
    required_cols = ["row_idx", "post_id", "comment_text", "posted_at", "sp500"]
    filter_threads = through_thread_filter if bloom_filter else in_keyword_threads
    relevant_posts = filter_threads(
        posts.select(required_cols).dropna(), posts, keywords
    )
    comments = get_labelled_comments(with_unique_order(relevant_posts))
    bag = build_document_bag(comments, stop_words or english_stop_words(), separator)
    if seed is not None:
        bag = bag.at_random(train_share, seed)
    features = FeatureSet(bag)
    predictions = default_and_tuned_predictions(bag, features, models)
    scores = compute_confusion_metrics(
        publish(predictions, output_dir, "test_predictions"), ["model", "tuned"]
    )

    split_sizes = bag.documents.agg(
        count_if(is_train()).alias("train_docs"),
        count_if(is_test()).alias("test_docs"),
        count_if(is_test() & (col("label") == 1)).alias("test_up"),
    )
    report = (
        split_sizes.withColumn("model", explode(lit(list(MODEL_NAMES))))
        .withColumn("tuned", explode(lit([False, True])))
        .join(scores, ["model", "tuned"], "left")
        .select("model", "tuned", *split_sizes.columns, *CONFUSION_COUNTS, "auc")
    )
    if features.can_train():
        report = report.fillna(0, subset=CONFUSION_COUNTS)
    return publish(report, output_dir, "test_scores")
