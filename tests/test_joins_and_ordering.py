"""Test lookup joins on skewed data, and row indices and prefix sums across partitions."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    desc,
    explode,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tests.support import collect_sorted_tuples
from textsignal.core import joins
from textsignal.core.joins import (
    BROADCAST_SETTING,
    Lookup,
    join_group_summary,
    with_group_aggregates,
)
from textsignal.core.ordering import with_row_index, with_exclusive_prefix_sum
from textsignal.core.session import session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(0, 30_000, numPartitions=32).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(600).select(
        (col("id") % 400).alias("key"), col("id").alias("value")
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, dimension, how):
    assert collect_sorted_tuples(
        Lookup(dimension, ["key"]).join(facts, how)
    ) == collect_sorted_tuples(facts.join(dimension, "key", how))


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_keys_are_spread_across_partitions(spark, facts, dimension):
    with session_settings(spark, NO_COALESCE_CONF):
        joined = Lookup(dimension.dropDuplicates(["key"]), ["key"]).join(facts, "left")
        row_counts = joined.groupBy("key", spark_partition_id()).count()
        assert row_counts.agg(F.max("count")).first()[0] < 10_000 * 0.7


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_sampling_runs_before_tokenisation(spark, monkeypatch, capsys):
    original_hot_keys = joins.hot_keys
    monkeypatch.setattr(
        joins,
        "hot_keys",
        lambda sample, on: sample.explain() or original_hot_keys(sample, on),
    )
    tokens = spark.range(100).select("id", explode(sequence(lit(0), "id")).alias("key"))
    joined = Lookup(spark.range(5).toDF("key"), ["key"], stored=True).join_occurrences(
        tokens
    )
    plan = capsys.readouterr().out
    assert plan.index("Generate") < plan.index("xxhash64")
    assert joined.count() == 490


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    texts = spark.range(10).select("id", repeat(lit("x"), 1000).alias("text"))
    arrays = spark.range(10).select("id", array_repeat(struct("id"), 100).alias("ids"))
    with session_settings(spark, {BROADCAST_SETTING: "5000"}):
        assert Lookup(texts.select("id"), ["id"]).is_small
        assert not Lookup(texts, ["id"]).is_small
        assert not Lookup(arrays, ["id"]).is_small
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not Lookup(texts.select("id"), ["id"]).is_small


def test_aggregates_are_added_per_group_or_globally(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 4)], "key string, n int")
    assert collect_sorted_tuples(with_group_aggregates(df, total=F.sum("n"))) == [
        ("a", 1, 7),
        ("a", 2, 7),
        ("b", 4, 7),
    ]
    by_key = with_group_aggregates(df, ["key"], total=F.sum("n"))
    assert collect_sorted_tuples(by_key) == [("a", 1, 3), ("a", 2, 3), ("b", 4, 4)]
    assert join_group_summary(df, spark.range(0)).isEmpty()


def test_row_indices_and_prefix_sums_span_partitions(spark):
    df = spark.range(1000).select((col("id") * 7919 % 1000).alias("n"))
    with session_settings(spark, NO_COALESCE_CONF):
        indexed = collect_sorted_tuples(with_row_index(df, [desc("n")], "index"))
        prefix_sums = collect_sorted_tuples(
            with_exclusive_prefix_sum(df, ["n"], col("n"), "before")
        )
    assert indexed == [(n, 999 - n) for n in range(1000)]
    assert prefix_sums == list(zip(range(1000), accumulate(range(1000), initial=0)))
