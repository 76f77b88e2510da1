"""Tests for the five classifiers: Spark ML parity, held-out accuracy and cross-validation."""

import math
import pickle
import random
import tracemalloc
from collections import defaultdict
from dataclasses import replace
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark import RDD
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    NaiveBayes,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    concat,
    count,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    transform,
)

from tests.support import assert_same_records, records, collect_sorted_tuples
from textsignal.functions.splits import TEST_FOLD, is_test, is_train, split_by_cycle
from textsignal.operators import linear
from textsignal.operators.bag_of_words import BagOfWords, with_ml_vector
from textsignal.operators.classifiers import (
    CLASSIFIERS,
    DECISION_TREE,
    LINEAR_SVC,
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    FeatureSet,
)
from textsignal.operators.importance import compute_term_importance
from textsignal.operators.metrics import compute_confusion_metrics, score_auc
from textsignal.operators.naive_bayes import NaiveBayesModel, held_out_predictions
from textsignal.operators.tuning import (
    MODEL_NAMES,
    default_predictions,
    search_parameters,
)
from textsignal.plans import classifiers

CLASSIFIER_PARAMS = {
    "argnames": "classifier",
    "argvalues": CLASSIFIERS,
    "ids": lambda clf: clf.name,
}


def generate_days_with_signal(n_days=400, seed=0):
    """Yield noisy daily documents where "bull" terms signal up days and "bear" terms down days."""
    rng = random.Random(seed)
    for offset in range(n_days):
        label = rng.randrange(2)
        sentiments = rng.choices(
            ["bear", "bull"], weights=[4 - 3 * label, 1 + 3 * label], k=12
        )
        signal_words = [f"{sentiment}{rng.randrange(3)}" for sentiment in sentiments]
        noise_words = [f"noise{rng.randrange(60)}" for _ in range(20)]
        yield date(2021, 1, 1) + timedelta(
            days=offset
        ), label, signal_words + noise_words


def build_bag_of_words(spark, rows):
    df = spark.createDataFrame(list(rows), "day date, label int, words array<string>")
    df = df.withColumn("split", split_by_cycle("day"))
    return BagOfWords.count(df, ["day"], col("words"))


@pytest.fixture(scope="module")
def bag(spark):
    return build_bag_of_words(
        spark,
        [
            *generate_days_with_signal(),
            (date(2020, 1, 5), 1, []),
            (date(2020, 1, 1), 0, []),
        ],
    )


@pytest.fixture(scope="module")
def features(bag):
    return FeatureSet(bag)


@pytest.fixture(scope="module")
def ml_rows(features):
    return with_ml_vector(features.vectors, features.size)


def test_naive_bayes_matches_spark_ml_after_save_and_load(
    spark, bag, ml_rows, tmp_path
):
    expected_df = (
        NaiveBayes()
        .fit(ml_rows.filter(is_train()))
        .transform(ml_rows.filter(is_test()))
    )
    NaiveBayesModel.fit(bag).save(f"{tmp_path}/model")
    actual_df = NaiveBayesModel.load(spark, f"{tmp_path}/model").predict(bag)
    assert dict(
        collect_sorted_tuples(actual_df.select("day", "probability"))
    ) == pytest.approx({row.day: row.probability[1] for row in expected_df.collect()})


def test_logistic_regression_converges_to_spark_ml_solution(bag, ml_rows, monkeypatch):
    monkeypatch.setattr("textsignal.operators.classifiers.PARTITION_ENTRIES", 3000)
    expected = LogisticRegression(regParam=0.1, elasticNetParam=0.8).fit(
        ml_rows.filter(is_train())
    )
    classifier = replace(LOGISTIC_REGRESSION, max_iterations=50)
    actual = FeatureSet(bag).fit(classifier, [0.3, 0.1], [0, TEST_FOLD])[0.1, TEST_FOLD]
    assert actual.coefficients == pytest.approx(
        expected.coefficients.toArray(), abs=0.005
    )
    assert actual.intercept == pytest.approx(expected.intercept, abs=0.02)


@pytest.mark.parametrize(
    "classifier, days",
    [(LOGISTIC_REGRESSION, 60), (LINEAR_SVC, 400)],
    ids=["more features than documents", "more documents than features"],
)
def test_blockwise_fit_matches_driver_fit(spark, monkeypatch, classifier, days):
    monkeypatch.setattr("textsignal.operators.classifiers.PARTITION_ENTRIES", 10 * days)
    features = FeatureSet(
        build_bag_of_words(
            spark, [*generate_days_with_signal(days), (date(2020, 1, 1), 0, [])]
        )
    )
    fit_args = classifier, classifier.candidates, [1, TEST_FOLD]
    expected = features.fit(*fit_args)
    monkeypatch.setattr(linear, "DRIVER_COEFFICIENTS", 0)
    monkeypatch.setattr(linear, "BLOCK_ENTRIES", 6 * days)
    for trial, model in features.fit(*fit_args).items():
        assert model.coefficients == pytest.approx(
            expected[trial].coefficients, abs=1e-9
        )
        assert model.intercept == pytest.approx(expected[trial].intercept, abs=1e-9)


def fit_wide_models(spark):
    """Fit four models on 40 documents with 200,000 features; return total coefficient bytes."""
    n_features = 200_000
    doc_id = col("id").cast("int")
    indices = sequence(doc_id, lit(n_features - 1), 20 + doc_id)
    values = transform(indices, lambda index: 1.0 + pmod(F.hash(index, doc_id), 3))
    documents_df = spark.range(40, numPartitions=2).select(
        doc_id % 2, doc_id % 3, indices, values
    )
    documents_df = documents_df.toDF("label", "fold", "indices", "values")
    configs = [linear.FitConfig(fold, 0.0, 0.1, 0.0) for fold in (0, 1, 2, TEST_FOLD)]
    models = linear.fit_linear(
        documents_df, n_features, configs, linear.log_loss, iterations=3
    )
    assert all(model.coefficients.any() for model in models)
    return sum(model.coefficients.nbytes for model in models)


def test_peak_driver_memory_is_small_multiple_of_model_size(spark):
    tracemalloc.start()
    try:
        model_bytes = fit_wide_models(spark)
        assert tracemalloc.get_traced_memory()[1] < 4 * model_bytes
    finally:
        tracemalloc.stop()


@pytest.fixture
def received(spark, monkeypatch):
    """Record the serialized size in bytes of each result collected to the driver."""
    sizes = []

    def track_result_size(collect):
        def wrapper(dataset):
            result = collect(dataset)
            sizes.append(len(pickle.dumps(result)))
            return result

        return wrapper

    for cls in (RDD, type(spark.range(0))):
        monkeypatch.setattr(cls, "collect", track_result_size(cls.collect))
    return sizes


def test_wide_fit_does_not_collect_intermediate_vectors(spark, received):
    model_bytes = fit_wide_models(spark)
    assert sum(received) < 1.1 * model_bytes


def test_large_grid_of_narrower_fits_collects_only_final_models(spark, received):
    rng = random.Random(0)
    rows = [
        (
            day,
            label,
            [*words, *(f"w{term_id}" for term_id in rng.sample(range(30_000), 6000))],
        )
        for day, label, words in generate_days_with_signal(30)
    ]
    fast_svc = replace(LINEAR_SVC, max_iterations=2)
    features = FeatureSet(build_bag_of_words(spark, rows))
    models = features.fit(fast_svc, fast_svc.candidates, [0, 1, 2, TEST_FOLD]).values()
    assert sum(received) < 1.1 * sum(model.coefficients.nbytes for model in models)


@pytest.fixture(scope="module")
def wide_features(spark):
    rng = random.Random(0)
    rows = [
        (
            day,
            label,
            [*words, *(f"w{term_id}" for term_id in rng.sample(range(60_000), 12_000))],
        )
        for day, label, words in generate_days_with_signal(30)
    ]
    return FeatureSet(build_bag_of_words(spark, rows))


def test_tuning_and_scoring_do_not_collect_wide_models(wide_features, received):
    fast_svc = replace(LINEAR_SVC, candidates=(0.1, 1.0), max_iterations=2)
    refit_model = search_parameters(wide_features, [fast_svc]).models[fast_svc.name][
        0.1, TEST_FOLD
    ]
    assert (
        len(
            refit_model.transform(wide_features.vectors)
            .select("day", "margin")
            .collect()
        )
        == 30
    )
    assert sum(received) < refit_model.coefficients.nbytes / 10


def test_blockwise_grid_search_matches_driver_predictions_without_collecting_models(
    wide_features, received, monkeypatch
):
    fast_classifiers = [
        replace(clf, max_iterations=2) for clf in (LOGISTIC_REGRESSION, LINEAR_SVC)
    ]
    blockwise_result = search_parameters(wide_features, fast_classifiers)
    bytes_per_model = 8 * wide_features.size
    assert sum(received) < bytes_per_model / 10
    monkeypatch.setattr(linear, "DRIVER_COEFFICIENTS", math.inf)
    assert collect_sorted_tuples(blockwise_result.calls) == collect_sorted_tuples(
        search_parameters(wide_features, fast_classifiers).calls
    )


def test_term_broadcast_does_not_grow_with_smoothing_grid(bag, monkeypatch):
    original_broadcast = broadcast
    broadcast_dfs = []

    def broadcast_spy(df):
        broadcast_dfs.append(df)
        return original_broadcast(df)

    grid = (0.5, 1.0, 20.0, 5000.0)
    with monkeypatch.context() as patch:
        patch.setattr(F, "broadcast", broadcast_spy)
        held_out_predictions(bag, grid[:1])
        predictions_df = held_out_predictions(bag, grid).filter(
            col("fold") == TEST_FOLD
        )
    single_table, grid_table = (
        df.toArrow() for df in broadcast_dfs if "term" in df.columns
    )
    assert len(grid_table) == bag.vocabulary().count()
    assert grid_table.sort_by("term") == single_table.sort_by("term")
    for smoothing in (grid[0], grid[-1]):
        expected_df = NaiveBayesModel.fit(bag, smoothing=smoothing).predict(bag)
        actual_df = predictions_df.filter(col("smoothing") == smoothing)
        columns = ["day", "prediction"]
        assert collect_sorted_tuples(
            actual_df.select(columns)
        ) == collect_sorted_tuples(expected_df.select(columns))


@pytest.mark.parametrize(
    "days", [0, 20, 402], ids=["no documents", "a few", "more than features"]
)
def test_blockwise_model_scores_match_driver_model(features, monkeypatch, days):
    monkeypatch.setattr(linear, "DRIVER_COEFFICIENTS", 0)
    monkeypatch.setattr(linear, "BLOCK_ENTRIES", 4000)
    model = features.fit(replace(LINEAR_SVC, max_iterations=1), [0.1], [0, 1])[0.1, 1]
    monkeypatch.setattr(linear, "BLOCK_ENTRIES", 4 * days + 1)
    documents_df = features.vectors.orderBy("day").limit(days)
    duplicated_df = documents_df.union(documents_df)
    expected_df = linear.LinearModel(model.coefficients, model.intercept).transform(
        duplicated_df
    )
    assert_same_records(records(model.transform(duplicated_df)), records(expected_df))


def test_decision_tree_matches_spark_ml(features, ml_rows):
    expected_df = (
        DecisionTreeClassifier(maxDepth=2)
        .fit(ml_rows.filter(is_train()))
        .transform(ml_rows)
    )
    (model,) = features.fit(DECISION_TREE, [2], [TEST_FOLD]).values()
    columns = ["day", "prediction"]
    assert collect_sorted_tuples(
        model.transform(features.vectors).select(columns)
    ) == collect_sorted_tuples(expected_df.select(columns))


def test_leaf_probability_equals_training_positive_rate(features):
    rows = features.predict_all(DECISION_TREE).collect()
    labels_by_leaf = defaultdict(list)
    for row in rows:
        labels_by_leaf[row.leaf] += [row.label] if row.split == "train" else []
    assert 2 <= len(labels_by_leaf) <= 8
    assert all(row.probability == mean(labels_by_leaf[row.leaf]) for row in rows)


def test_batched_forest_fit_matches_individual_fit(features):
    batched_model = features.fit(RANDOM_FOREST, [3, 2], [0, 1])[2, 1]
    individual_model = features.fit(RANDOM_FOREST, [2], [1])[2, 1]

    def collect_scores(model):
        return collect_sorted_tuples(
            model.transform(features.vectors).select("day", "probability")
        )

    assert collect_scores(batched_model) == collect_scores(individual_model)
    assert batched_model.weights() == individual_model.weights()


@pytest.mark.parametrize(**CLASSIFIER_PARAMS)
def test_held_out_auc_exceeds_threshold(features, classifier):
    held_out_df = features.predict_all(classifier).filter(is_test())
    assert score_auc(held_out_df, classifier.outputs[-1]).first().score_auc > 0.85


def test_linear_models_beat_constant_baseline_on_training_loss(features):
    rows = features.predict_all(LOGISTIC_REGRESSION).filter(is_train()).collect()
    positive_rate = mean(row.label for row in rows)

    def log_loss(probabilities):
        return -mean(
            math.log(p if row.label else 1 - p) for row, p in zip(rows, probabilities)
        )

    assert log_loss(row.probability for row in rows) < log_loss(
        [positive_rate] * len(rows)
    )
    assert all(row.prediction == (row.probability > 0.5) for row in rows)

    rows = features.predict_all(LINEAR_SVC).filter(is_train()).collect()
    assert mean(max(0, 1 - (2 * row.label - 1) * row.margin) for row in rows) < 1
    assert all(row.prediction == (row.margin > 0) for row in rows)


def test_models_ignore_test_documents_and_row_order(bag, features):
    train_features = FeatureSet(
        BagOfWords(bag.rows.filter(is_train()).repartition(7), bag.keys)
    )
    for classifier in CLASSIFIERS:
        expected_df = features.predict_all(classifier).filter(is_train())
        assert collect_sorted_tuples(
            train_features.predict_all(classifier)
        ) == collect_sorted_tuples(expected_df)


def test_rare_term_in_large_vocabulary_gets_its_own_feature(spark):
    # Every day has the same 300,000 terms twice. The only predictive term is also the rarest.
    days_df = spark.range(4).select(
        date_from_unix_date("id").alias("day"),
        (col("id") % 2).cast("int").alias("label"),
    )
    common_words = transform(
        sequence(lit(0), lit(599_999)), lambda n: F.hex(n % 300_000)
    )
    words = concat(common_words, array_repeat(lit("telling"), col("label")))
    large_bag = BagOfWords.count(
        days_df.withColumn("split", lit("train")), ["day"], words
    )
    assert FeatureSet(large_bag).size == 300_001
    importance_df = compute_term_importance(large_bag).filter(
        col("model") != RANDOM_FOREST.name
    )
    assert (
        collect_sorted_tuples(importance_df.select("direction", "term", "importance"))
        == [("up", "telling", 1.0)] * 4
    )


def test_extra_features_are_indexed_after_terms(spark):
    bag = build_bag_of_words(
        spark,
        [(day, label, ["same"]) for day, label, _ in generate_days_with_signal(40)],
    )
    up_days_df = bag.documents.filter("label = 1")
    extra_features_df = up_days_df.select("day", lit(0).alias("a"), lit(2.5).alias("b"))
    features = FeatureSet(bag, extra_features_df)
    assert features.fit_default(DECISION_TREE).weights() == {2: 1.0}
    assert features.predict_all(LINEAR_SVC).filter("prediction != label").isEmpty()


def test_cv_auc_equals_mean_of_separately_fitted_folds(features):
    report_df = search_parameters(
        features, [replace(LINEAR_SVC, candidates=(0.1, 10.0))]
    ).report
    fold_aucs = []
    for fold in range(3):
        (model,) = features.fit(LINEAR_SVC, [10.0], [fold]).values()
        rows = model.transform(features.vectors).filter(is_train()).collect()
        held_out = [
            row for row in rows if (row.day - date(1970, 1, 1)).days % 3 == fold
        ]
        recalls = (
            mean(r.prediction == c for r in held_out if r.label == c) for c in (0, 1)
        )
        fold_aucs.append(mean(recalls))
    assert report_df.filter("candidate = 2").first().cv_auc == pytest.approx(
        mean(fold_aucs)
    )


def test_scoring_works_in_session_with_observed_metrics(spark, features):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert len(features.predict_all(LOGISTIC_REGRESSION).collect()) == 402


def test_prediction_and_probability_auc_match_spark_ml(features):
    scored_df = features.predict_all(DECISION_TREE).withColumn(
        "hard", col("prediction") * 1.0
    )
    prediction_auc, probability_auc = (
        BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0).evaluate(
            scored_df
        )
        for column in ("hard", "probability")
    )
    assert compute_confusion_metrics(scored_df).first().auc == pytest.approx(
        prediction_auc
    )
    assert score_auc(scored_df, "probability").first().score_auc == pytest.approx(
        probability_auc
    )


def test_signal_terms_have_highest_importance(bag):
    top_terms = compute_term_importance(bag).filter("place = 1").collect()
    assert {row.model for row in top_terms} == set(MODEL_NAMES)
    assert {(row.direction, row.term[:4]) for row in top_terms} == {
        ("up", "bull"),
        ("down", "bear"),
    }
    assert all(0 < row.importance <= 1 for row in top_terms)


@pytest.mark.parametrize("flaw", ["one label", "no feature"])
def test_degenerate_training_data_produces_no_model(spark, flaw):
    rows = [
        (day, 1, words) if flaw == "one label" else (day, label, [str(day)])
        for day, label, words in generate_days_with_signal(20)
    ]
    degenerate_bag = build_bag_of_words(spark, rows)
    features = FeatureSet(degenerate_bag)
    assert NaiveBayesModel.fit(degenerate_bag).predict(degenerate_bag).isEmpty()
    assert all(features.predict_all(classifier).isEmpty() for classifier in CLASSIFIERS)
    assert search_parameters(features).report.isEmpty()
    fallback_counts_df = (
        default_predictions(degenerate_bag).groupBy("prediction").count()
    )
    assert collect_sorted_tuples(fallback_counts_df) == [(0, 6 * len(MODEL_NAMES))]


def test_folds_without_both_labels_have_null_auc(spark):
    rows = [(date(1970, 1, 1), 1, ["a", "a"]), (date(1970, 1, 2), 0, ["a"])]
    report_df = search_parameters(
        FeatureSet(build_bag_of_words(spark, rows)), [DECISION_TREE, LINEAR_SVC]
    ).report
    scores_df = report_df.select("candidate", "cv_auc", "best", "test_auc").distinct()
    assert collect_sorted_tuples(scores_df) == [
        (candidate, None, candidate == 1, None) for candidate in (1, 2, 3)
    ]


def test_cross_validation_reports_test_auc_for_best_candidates(
    spark, odd_dir, tmp_path
):
    report = classifiers.classifier_cross_validation(
        spark, odd_dir, str(tmp_path)
    ).collect()
    metrics_df = compute_confusion_metrics(
        spark.read.parquet(f"{tmp_path}/tuned_predictions"), ["model"]
    )
    test_aucs = dict(collect_sorted_tuples(metrics_df.select("model", "auc")))
    for classifier in CLASSIFIERS:
        rows = sorted(row for row in report if row.model == classifier.name)
        best_row = max(rows, key=lambda row: row.cv_auc)
        assert tuple(row.parameter_value for row in rows) == classifier.candidates
        assert [(row.best, row.test_auc) for row in rows] == [
            (True, test_aucs[classifier.name]) if row is best_row else (False, None)
            for row in rows
        ]
        assert best_row.test_auc > 0.6


@pytest.mark.parametrize(**CLASSIFIER_PARAMS)
def test_each_query_reports_auc_of_test_predictions(
    spark, odd_dir, tmp_path, classifier
):
    query = getattr(classifiers, f"{classifier.name}_predictions")
    held_out_df = query(spark, odd_dir, str(tmp_path)).filter(is_test())
    metrics_df = spark.read.parquet(f"{tmp_path}/{classifier.name}_metrics")
    assert collect_sorted_tuples(metrics_df) == collect_sorted_tuples(
        compute_confusion_metrics(held_out_df)
    )
    assert score_auc(held_out_df, classifier.outputs[-1]).first().score_auc > 0.7
