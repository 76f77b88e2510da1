"""End-to-end tests for the jobs, their output tables and the CLI."""

import json
import math

import pytest
from pyspark.sql.functions import date_from_unix_date, lit, spark_partition_id

from tests.odd_rows import HEADLINE_HEADER, make_headline_line
from tests.support import assert_same_records, records, run_sql, collect_sorted_tuples
from textsignal import cli
from textsignal.core.storage import checkpoint
from textsignal.core.word_lists import WordList
from textsignal.jobs import collection_report
from textsignal.jobs.comparison import APPROACHES, run_headline_comparison
from textsignal.operators import headlines
from textsignal.operators.metrics import compute_confusion_metrics
from textsignal.operators.tuning import MODEL_NAMES
from textsignal.plans import ingestion, whole_jobs, whole_jobs_sql
from textsignal.sources.post_files import load_post_files


@pytest.fixture
def headline_file(tmp_path):
    days = [
        ("2020-01-01", "1", "boom " * 60),
        ("2020-01-02", "0", "bust " * 60 + "boom"),
        ("2020-02-01", "1", "boom"),
        ("2020-02-02", "0", "bust"),
        ("2020-02-03", "1", "unseen"),
    ]
    file = tmp_path / "index.csv"
    file.write_text(
        "\n".join([HEADLINE_HEADER, *(make_headline_line(*day) for day in days)])
    )
    return str(file)


def test_word_score_command(spark, headline_file, tmp_path, capsys):
    output = str(tmp_path / "out")
    options = [
        "--input-dir",
        headline_file,
        "--output-dir",
        output,
        "--cut",
        "2020-02-01",
    ]
    cli.main(["word-score", *options, "--save", output], spark)
    assert "accuracy" in capsys.readouterr().out
    assert collect_sorted_tuples(spark.read.parquet(f"{output}/word-score")) == [
        (2, 3, 2, 2 / 3)
    ]
    scores = spark.read.parquet(f"{output}/word_scores").select(
        "word", "pos", "neg", "score"
    )
    assert collect_sorted_tuples(scores) == [
        ("boom", 120, 2, 0.5),
        ("bust", 0, 120, -0.5),
    ]
    predictions = spark.read.parquet(f"{output}/day_predictions").select(
        "total_score", "prediction"
    )
    assert collect_sorted_tuples(predictions) == [(-1.0, 0), (0.0, 0), (1.0, 1)]
    assert spark.read.parquet(f"{output}/top_words").count() == 6


@pytest.mark.parametrize(
    ("ties", "expected"),
    [("--keep-ties", (1, 1, 2, 1, 0.5)), ("--no-keep-ties", (1, 1, 1, 1, 1.0))],
)
def test_nearest_day_command(spark, headline_file, tmp_path, ties, expected):
    output = str(tmp_path / "out")
    options = [
        "--input-dir",
        headline_file,
        "--output-dir",
        output,
        "--cut",
        "2020-02-01",
    ]
    cli.main(["nearest-day", *options, ties, "--save", output], spark)
    assert collect_sorted_tuples(spark.read.parquet(f"{output}/nearest-day")) == [
        expected
    ]


def test_cli_lists_and_runs_queries(spark, tiny_dir, capsys):
    assert "stream_nearest_day" in cli.build_parser().format_help()
    cli.main(
        ["corpus_day_lookup", "--data-dir", tiny_dir, "--day", "2022-05-04"], spark
    )
    assert "2022-05-04" in capsys.readouterr().out


def test_classifier_job_evaluates_ten_models(spark, odd_dir, tmp_path):
    report = whole_jobs.text_classifier_job(spark, odd_dir, str(tmp_path))
    rows = report.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (m, t) for m in MODEL_NAMES for t in (0, 1)
    )
    for row in rows:
        assert (
            row.tp + row.fn == row.test_up
            and row.fp + row.tn == row.test_docs - row.test_up
        )
        assert row.auc == pytest.approx(
            (row.tp / row.test_up + row.tn / (row.fp + row.tn)) / 2
        )
    naive_bayes = records(report.filter("model = 'naive_bayes'").drop("model", "auc"))
    assert_same_records(
        naive_bayes, run_sql(whole_jobs_sql.NAIVE_BAYES_TEST_SCORES, odd_dir)
    )
    predictions = spark.read.parquet(f"{tmp_path}/test_predictions")
    assert predictions.count() == 10 * rows[0].test_docs


def test_comparison_predicts_every_test_day_with_every_approach(
    spark, odd_dir, tmp_path
):
    report = records(whole_jobs.approach_comparison_job(spark, odd_dir, str(tmp_path)))
    exact_scores = [row for row in report if row["approach"] in APPROACHES[:3]]
    assert_same_records(
        exact_scores, run_sql(whole_jobs_sql.EXACT_APPROACH_ACCURACIES, odd_dir)
    )
    by_approach = spark.read.parquet(f"{tmp_path}/approach_predictions").groupBy(
        "approach"
    )
    assert dict(collect_sorted_tuples(by_approach.count())) == dict.fromkeys(
        APPROACHES, exact_scores[0]["test_days"]
    )


def test_comparison_scales_partition_count_with_text_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(headlines, "TASK_TEXT_BYTES", 10_000, raising=False)
    cores = spark.sparkContext.defaultParallelism
    partition_sizes = []
    # Each day has 100 words in 500 bytes, so a task should get about 2,000 word-count rows.
    text = lit("".join(f"w{i} " for i in range(100, 200)))
    days = spark.range(100 * cores).select(
        lit("A"), date_from_unix_date("id"), lit("train"), lit(1), text
    )

    def record_sizes_and_fail(counts, bag_of_words):
        for df in (counts, bag_of_words.term_counts):
            partition_sizes.append(
                [n for _, n in df.groupBy(spark_partition_id()).count().collect()]
            )
        raise RuntimeError("stopped")

    monkeypatch.setattr(
        "textsignal.jobs.comparison.predict_by_all_approaches", record_sizes_and_fail
    )
    texts = checkpoint(days.toDF("symbol", "day", "split", "label", "text"))
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError, match="stopped"):
        run_headline_comparison(texts, WordList([]), str(tmp_path))
    assert [sum(sizes) for sizes in partition_sizes] == [10_000 * cores] * 2
    assert max(map(max, partition_sizes)) < 7000
    assert spark.conf.getAll == original_conf


def test_collection_report_resumes_from_failed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(collection_report, "predict_by_all_approaches", fail)
        whole_jobs.collection_to_report_job(spark, odd_dir, str(tmp_path))
    for completed_step in ("social_items", "keyword_conversations", "count_terms"):
        monkeypatch.setattr(collection_report, completed_step, fail)
    report = whole_jobs.collection_to_report_job(spark, odd_dir, str(tmp_path))

    accuracy = dict(collect_sorted_tuples(report.select("approach", "accuracy")))
    assert set(accuracy) == {*APPROACHES, "lexicon", "majority"}
    assert accuracy["naive_bayes"] > accuracy["majority"] + 0.15


def test_jobs_report_no_scores_for_empty_input(spark, empty_dir):
    classifiers = whole_jobs.text_classifier_job(spark, empty_dir).drop(
        "model", "tuned"
    )
    assert (
        collect_sorted_tuples(classifiers)
        == [(0, 0, 0, None, None, None, None, None)] * 10
    )
    comparison = whole_jobs.approach_comparison_job(spark, empty_dir).drop("approach")
    assert collect_sorted_tuples(comparison) == [(0, 0, 0, None)] * 7
    assert whole_jobs.classifier_experiment_job(spark, empty_dir).isEmpty()


def test_forum_dataset_rerun_overwrites_both_outputs(spark, tiny_dir, tmp_path):
    for _ in range(2):
        row_count = ingestion.forum_dataset_job(spark, tiny_dir, str(tmp_path)).count()
    assert spark.read.parquet(f"{tmp_path}/forum_posts").count() == row_count
    assert (
        load_post_files(spark, f"{tmp_path}/post_files", str(tmp_path)).count()
        == row_count
    )


def test_experiment_tunes_and_evaluates_all_models_on_same_random_split(
    spark, odd_dir, tmp_path
):
    result = whole_jobs.classifier_experiment_job(spark, odd_dir, str(tmp_path), seed=7)
    documents = collect_sorted_tuples(
        result.select("day", "sp500", "split", "fold").distinct()
    )
    assert result.count() == len(MODEL_NAMES) * len(documents)
    assert {row[2:] for row in documents} == {
        ("test", None),
        *(("train", n) for n in range(3)),
    }
    train_count = sum(row[2] == "train" for row in documents)
    assert abs(train_count - 0.7 * len(documents)) < 2.5 * math.sqrt(len(documents))

    scores = (
        spark.read.parquet(f"{tmp_path}/cv_scores").orderBy("parameter_value").collect()
    )
    grids = {name: [row for row in scores if row.model == name] for name in MODEL_NAMES}
    assert [row.parameter_value for row in grids["random_forest"]] == [10, 20]
    best_scores = (max(grid, key=lambda row: row.cv_auc) for grid in grids.values())
    selected_params = result.select("model", "chosen_value", "cv_auc").distinct()
    assert collect_sorted_tuples(selected_params) == sorted(
        (row.model, row.parameter_value, row.cv_auc) for row in best_scores
    )

    test_scores = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/test_scores"))
    assert test_scores == collect_sorted_tuples(
        compute_confusion_metrics(result.filter("split = 'test'"), ["model"])
    )
    assert all(row[-1] > 0.6 for row in test_scores)
    assert (
        json.loads(spark.read.parquet(f"{tmp_path}/settings").first().settings)["seed"]
        == 7
    )
