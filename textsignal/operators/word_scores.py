"""The word-score predictor.

A frequent word's score is the log ratio of its relative frequencies on up days and on down days.
A day is predicted to rise if its word scores sum to more than zero. The input is *tokens*:
one row per word occurrence, with ``word``, ``label`` and ``split``. For fitting and
predicting, rows may be pre-aggregated with an ``occurrences`` count.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    inline,
    lit,
    ln,
    struct,
    trunc,
    try_divide,
    when,
)

from textsignal.core.joins import (
    Lookup,
    join_group_summary,
    occurrences,
    select_token_columns,
    with_group_aggregates,
)
from textsignal.core.ordering import top_k_per_group
from textsignal.core.storage import checkpoint
from textsignal.functions.splits import is_test, is_train
from textsignal.functions.values import clip, direction, round_for_ranking, sum_if
from textsignal.operators.metrics import accuracy_aggregates

MIN_TOTAL = 100
SCORE_BOUND = 0.5
# Shares are percentages. The floor keeps the logarithm finite for words seen in only one class.
SHARE_FLOOR = 1e-7


def count_words_by_class(
    tokens: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``group_keys..., word, pos, neg``: training word counts for label 1 and label 0."""
    label = col("label")
    weight = occurrences(tokens)
    return (
        tokens.filter(is_train() & label.isin(0, 1) & col("word").isNotNull())
        .groupBy(*group_keys, "word")
        .agg(
            sum_if(label == 1, weight).alias("pos"),
            sum_if(label == 0, weight).alias("neg"),
        )
    )


def fit_scores(
    counts: DataFrame,
    group_keys: Sequence[str] = (),
    min_total: int = MIN_TOTAL,
    bound: float = SCORE_BOUND,
) -> DataFrame:
    """Keep words seen more than ``min_total`` times and add ``pos_share, neg_share, score``.

    With ``group_keys``, a separate model is fitted for each group.
    """
    frequent_words = counts.filter(_total() > min_total)
    with_totals = with_group_aggregates(
        frequent_words, group_keys, pos_total=F.sum("pos"), neg_total=F.sum("neg")
    )
    return with_totals.select(
        *counts.columns,
        _class_percentage("pos", "pos_total").alias("pos_share"),
        _class_percentage("neg", "neg_total").alias("neg_share"),
        _score("pos_total", "neg_total", bound).alias("score"),
    )


def build_score_lookup(
    scores: DataFrame, group_keys: Sequence[str] = (), stored: bool = False
) -> Lookup:
    """Build the lookup table of fitted scores used by ``predict_days`` and ``explain_days``."""
    return Lookup(
        scores.select(*group_keys, "word", "score"), [*group_keys, "word"], stored
    )


def sum_word_scores(score_column: str = "score") -> Column:
    """Return an aggregate that sums scores weighted by ``occurrences``, ignoring unscored words."""
    return coalesce(F.sum(col("occurrences") * col(score_column)), lit(0.0))


def predict_days(tokens: DataFrame, scores: Lookup, keys: Sequence[str]) -> DataFrame:
    """Return ``keys..., label, total_score, prediction, correct`` for each test day.

    Unscored words contribute zero, and a day's label is the minimum label of its rows.
    """
    test_tokens = select_token_columns(tokens.filter(is_test()), *keys, "label", "word")
    return _predict_from_scores(scores.join_occurrences(test_tokens, "left"), keys)


def fit_and_predict(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model with the default settings on the training days and predict the test days."""
    return predict_days(
        tokens, build_score_lookup(fit_scores(count_words_by_class(tokens))), keys
    )


def explain_days(
    tokens: DataFrame, scores: Lookup, keys: Sequence[str], k: int = 5
) -> DataFrame:
    """Return the top ``k`` words by absolute contribution to each test day's score.

    The output columns are ``keys..., place, word, occurrences, contribution``.
    """
    contributions = (
        scores.join_occurrences(tokens.filter(is_test()).select(*keys, "word"))
        .groupBy(*keys, "word", "score")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("contribution", col("occurrences") * col("score"))
    )
    order = [round_for_ranking(F.abs("contribution")).desc(), "word"]
    top_words = top_k_per_group(contributions, keys, order, k)
    return top_words.select(*keys, "place", "word", "occurrences", "contribution")


def rank_words(scores: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words in each of the "frequent", "up" and "down" rankings.

    The output columns are ``ranking, place, word, total, score``.
    """
    score = round_for_ranking(col("score"))
    ranking_metrics = create_map(
        lit("frequent"), _total().cast("double"), lit("up"), score, lit("down"), -score
    )
    entries = scores.select(
        "word",
        _total().alias("total"),
        "score",
        explode(ranking_metrics).alias("ranking", "strength"),
    )
    ranked = top_k_per_group(entries, ["ranking"], [desc("strength"), "word"], k)
    return ranked.select("ranking", "place", "word", "total", "score")


def sweep_settings(
    tokens: DataFrame,
    keys: Sequence[str],
    min_totals: Sequence[int],
    bounds: Sequence[float],
) -> DataFrame:
    """Compute test accuracy for each combination of ``min_total`` and ``score_bound``.

    Each combination is a column of one model table, so the text is read once for all of them.
    """
    settings = {
        f"score_{i}": setting for i, setting in enumerate(product(min_totals, bounds))
    }
    is_frequent = {min_total: _total() > min_total for min_total in min_totals}
    counts = checkpoint(
        count_words_by_class(tokens).filter(is_frequent[min(min_totals)])
    )
    totals = {
        f"{column}_{n}": sum_if(is_frequent[n], column)
        for n in is_frequent
        for column in ("pos", "neg")
    }
    scores = [
        when(
            is_frequent[min_total],
            _score(f"pos_{min_total}", f"neg_{min_total}", bound),
        ).alias(name)
        for name, (min_total, bound) in settings.items()
    ]
    score_lookup = Lookup(
        with_group_aggregates(counts, **totals).select("word", *scores), ["word"]
    )

    daily_scores = (
        score_lookup.join_occurrences(
            tokens.filter(is_test()).select(*keys, "label", "word"), "left"
        )
        .groupBy(*keys)
        .agg(
            F.min("label").alias("label"),
            *(sum_word_scores(name).alias(name) for name in settings),
        )
    )
    metrics = daily_scores.agg(
        *(
            struct(accuracy_aggregates(_is_correct(name))).alias(name)
            for name in settings
        )
    )
    vocab_sizes = counts.agg(
        *(count_if(is_frequent[n]).alias(f"words_{n}") for n in is_frequent)
    )
    rows = [
        struct(
            lit(min_total).alias("min_total"),
            lit(float(bound)).alias("score_bound"),
            col(f"words_{min_total}").alias("scored_words"),
            f"{name}.*",
        )
        for name, (min_total, bound) in settings.items()
    ]
    return join_group_summary(metrics, vocab_sizes).select(inline(array(rows)))


def evaluate_walk_forward(
    tokens: DataFrame,
    keys: Sequence[str],
    min_total: int = MIN_TOTAL,
    bound: float = SCORE_BOUND,
) -> DataFrame:
    """Compute accuracy per ``month_start``, using a model trained on all days before that month.

    No refitting is needed: a word's prior counts are a running sum over its months, and
    only the words that occur in a month are scored for that month.
    """
    tokens = tokens.select(
        trunc("day", "month").alias("month_start"), *keys, "label", "word"
    )
    monthly_counts = checkpoint(_compute_monthly_word_counts(tokens))
    monthly_totals = Lookup(
        _compute_monthly_totals(monthly_counts, min_total), ["month_start"]
    )
    scores = monthly_totals.join(monthly_counts.filter(_total() > min_total)).select(
        "month_start", "word", _score("pos_total", "neg_total", bound).alias("score")
    )
    scored_tokens = Lookup(scores, ["month_start", "word"]).join_occurrences(
        tokens, "left"
    )
    predictions = monthly_totals.join(
        _predict_from_scores(scored_tokens, ["month_start", *keys])
    )
    return predictions.groupBy("month_start", "scored_words").agg(
        *accuracy_aggregates(col("correct"))
    )


def _compute_monthly_word_counts(tokens: DataFrame) -> DataFrame:
    """Count each word within each month (``new_pos, new_neg``) and before it (``pos, neg``)."""
    label = col("label")
    monthly_counts = (
        tokens.dropna(subset="word")
        .groupBy("word", "month_start")
        .agg(
            count_if(label == 1).alias("new_pos"), count_if(label == 0).alias("new_neg")
        )
    )
    return monthly_counts.withColumns(
        {
            column: _sum_prior_months(f"new_{column}", "word")
            for column in ("pos", "neg")
        }
    )


def _compute_monthly_totals(monthly_counts: DataFrame, min_total: int) -> DataFrame:
    """Return the model's ``scored_words, pos_total, neg_total`` as of the start of each month."""
    pos, neg, new_pos, new_neg = (
        col(name) for name in ("pos", "neg", "new_pos", "new_neg")
    )
    was_frequent = (pos + neg > min_total).cast("bigint")
    is_frequent = (pos + neg + new_pos + new_neg > min_total).cast("bigint")
    deltas = {
        "scored_words": is_frequent - was_frequent,
        "pos_total": is_frequent * (pos + new_pos) - was_frequent * pos,
        "neg_total": is_frequent * (neg + new_neg) - was_frequent * neg,
    }
    monthly_deltas = monthly_counts.groupBy("month_start").agg(
        *(F.sum(delta).alias(name) for name, delta in deltas.items())
    )
    return monthly_deltas.withColumns(
        {name: _sum_prior_months(name) for name in deltas}
    )


def _sum_prior_months(count_column: str, *group_keys: str) -> Column:
    """Return a running sum that excludes the current month. Assumes one row per group and month."""
    window = Window.partitionBy(*group_keys).orderBy("month_start")
    return F.sum(count_column).over(window) - col(count_column)


def _predict_from_scores(scored_tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    daily_scores = scored_tokens.groupBy(*keys).agg(
        F.min("label").alias("label"), sum_word_scores().alias("total_score")
    )
    return daily_scores.withColumns(
        {
            "prediction": direction(col("total_score")),
            "correct": _is_correct("total_score"),
        }
    )


def _is_correct(score_column: str) -> Column:
    return coalesce((col("label") == 1) == (col(score_column) > 0), lit(False))


def _total() -> Column:
    return col("pos") + col("neg")


def _class_percentage(count_column: str, total_column: str) -> Column:
    return greatest(
        try_divide(col(count_column) * 100.0, total_column), lit(SHARE_FLOOR)
    )


def _score(pos_total: str, neg_total: str, bound: float) -> Column:
    return clip(
        ln(_class_percentage("pos", pos_total) / _class_percentage("neg", neg_total)),
        bound,
    )
