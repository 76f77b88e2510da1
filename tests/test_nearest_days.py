"""Test that the nearest-day predictor keeps tasks small and that task size does not affect results."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import explode, spark_partition_id

from tests.odd_rows import at
from tests.support import (
    assert_same_records,
    records,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_queries_match_sql import SQL_BY_QUERY
from textsignal.operators import jaccard
from textsignal.operators import nearest_days as predictor
from textsignal.plans import nearest_days, whole_jobs
from textsignal.sources.headline_files import HEADLINE_FORMAT


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed synthetic headlines: a third duplicate one row, and a few are edge cases."""
    rng = random.Random(1)
    words, weights = zip(*((f"word{rank}", 1 / rank) for rank in range(1, 2000)))

    def make_row(index):
        day = date(2014, 9, 1) + timedelta(days=index % 500)
        text = " ".join(rng.choices(words, weights, k=40))
        return rng.choice("AB"), day.isoformat(), rng.randint(0, 1), text

    rows = [make_row(index) for index in range(800)] + [make_row(450)] * 400
    rows += [
        ("A", "2016-03-01", None, "word1 word2"),
        ("A", "2016-03-02", 1, None),
        ("A", "2016-03-03", 0, "unheard"),
        ("B", None, 1, "word1"),
    ]

    def make_file(symbol):
        symbol_rows = [
            (*values[1:], *[None] * 24) for values in rows if values[0] == symbol
        ]
        lines = (
            ",".join("" if value is None else str(value) for value in values)
            for values in [HEADLINE_FORMAT.header, *symbol_rows]
        )
        return f"{symbol}.csv", symbol, at("2020-01-01"), "\n".join(lines)

    tables = {
        "daily_headlines": rows,
        "headline_files": [make_file("A"), make_file("B")],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture
def gathered(spark, monkeypatch):
    """Capture the tokens passed to ``day_sets``, capping tasks at a fraction of each core's text."""
    captured_tokens = []
    original_day_sets = predictor.day_sets

    def spy_day_sets(tokens, *args):
        captured_tokens.append(tokens)
        return original_day_sets(tokens, *args)

    max_task_bytes = 16_384 // spark.sparkContext.defaultParallelism
    monkeypatch.setattr(predictor, "SET_TASK_BYTES", max_task_bytes)
    monkeypatch.setattr(predictor, "day_sets", spy_day_sets)
    return captured_tokens


def largest_share(df):
    counts = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(counts) / sum(counts)


def test_job_aggregates_sets_in_small_partitions_after_one_shuffle(
    spark, crowded_dir, gathered, capsys
):
    query = whole_jobs.nearest_day_job
    assert_same_records(
        records(query(spark, crowded_dir)), run_sql(SQL_BY_QUERY[query], crowded_dir)
    )
    (tokens,) = gathered
    assert largest_share(tokens) < 0.5 / spark.sparkContext.defaultParallelism
    tokens.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_sweep_aggregates_sets_in_small_partitions(spark, crowded_dir, gathered):
    query = nearest_days.nearest_day_threshold_sweep
    assert_same_records(
        records(query(spark, crowded_dir)), run_sql(SQL_BY_QUERY[query], crowded_dir)
    )
    (tokens,) = gathered
    assert largest_share(tokens) < 0.5 / spark.sparkContext.defaultParallelism


def test_sweep_shuffles_sets_once_for_all_thresholds(spark, tmp_path, monkeypatch):
    # Synthetic headlines. At thresholds above 25, B has no training word set and C has no test
    # word set. No word count reaches 200.
    rows = [
        ("A", "2015-01-01", 1, "often " * 60 + "some " * 30 + "rare " * 15),
        ("A", "2015-01-02", 0, "often"),
        *[("A", "2016-01-01", 0, "often rare")] * 2,
        ("A", "2016-01-02", None, "often"),
        ("A", "2016-01-03", 1, None),
        ("B", "2015-01-01", 0, "rare"),
        ("B", "2016-01-01", 0, "often"),
        ("C", "2015-01-01", 0, "often"),
        ("C", "2016-01-01", 1, "rare"),
        (None, "2015-01-01", 0, "often"),
        (None, "2016-01-01", 0, "often"),
    ]
    tiled_dfs = []
    original_assign_tiles = jaccard._assign_tiles

    def spy_assign_tiles(*args):
        tiled_dfs.append(original_assign_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(jaccard, "_assign_tiles", spy_assign_tiles)
    data_dir = write_tables(tmp_path, {"daily_headlines": rows})
    assert collect_sorted_tuples(
        nearest_days.nearest_day_threshold_sweep(spark, data_dir)
    ) == [
        (25, 3, 3, 3, 1, 1 / 3),
        (50, 2, 1, 1, 1, 1.0),
        (100, 1, 1, 2, 1, 0.5),
        (200, 0, 0, 0, 0, None),
    ]
    assert [df.select(explode("words")).count() for df in tiled_dfs] == [10]


def test_sweep_aggregation_handles_shards_emptied_by_threshold(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(predictor, "PIECE_WORDS", 10)
    monkeypatch.setattr(jaccard, "SHARD_MEMBERS", 200)
    query = nearest_days.nearest_day_threshold_sweep
    assert_same_records(
        records(query(spark, crowded_dir)), run_sql(SQL_BY_QUERY[query], crowded_dir)
    )
