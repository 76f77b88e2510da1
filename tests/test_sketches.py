"""Test the error bounds of Bloom filters, counting sketches and the random split."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, format_string, lit

from tests.support import records, run_sql, collect_sorted_tuples
from textsignal.core.word_lists import WordList
from textsignal.functions.splits import split_by_hash
from textsignal.operators.bloom import BloomFilter
from textsignal.operators.term_statistics import estimate_frequent_terms
from textsignal.plans import relevance, terms, terms_sql


@pytest.mark.parametrize("rate", [0.05, 1e-9])
def test_multi_block_bloom_filter_keeps_members_and_meets_false_positive_rate(
    spark, rate
):
    ids = spark.range(120_000).select(format_string("id%d", "id").alias("key"), "id")
    bloom = BloomFilter(ids.filter("id < 20000"), "key", 20_000, rate)
    filtered_df = bloom.keep(ids)
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert rate * 100_000 / 3 - 1 < false_positives <= rate * 100_000
    assert bloom.bits < 1.2 * 20_000 * -math.log(rate) / math.log(2) ** 2


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_bloom_error_sweep_reports_bounded_sizes_and_errors(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = relevance.bloom_error_sweep(spark, data_dir).collect()
    assert [row.target_rate for row in rows] == list(relevance.ERROR_RATE_GRID)
    assert {row.members for row in rows} == {
        relevance.keyword_threads(spark, data_dir).count()
    }
    for row in rows:
        assert row.false_negatives == 0
        assert row.false_positives <= 2 * row.target_rate * row.non_members + 10
        assert (
            0 < row.filter_bits <= 4.2 * row.members * -math.log(row.target_rate) + 1024
        )


def test_frequent_word_estimates_are_within_error_bounds(spark, odd_dir):
    rows = records(terms.approx_frequent_words(spark, odd_dir))
    estimates = {(row["label"], row["term"]): row for row in rows}
    for exact in run_sql(terms_sql.TERM_COUNTS_BY_LABEL, odd_dir):
        count = exact["occurrences"]
        total = exact["label_total"]
        if row := estimates.pop((exact["label"], exact["term"]), None):
            assert row["label_total"] == total
            assert (
                abs(row["estimate"] - count) <= 0.0002 * total
                and count >= 0.0006 * total
            )
        else:
            assert count < 0.001 * total
    assert not estimates


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    text = expr(
        "if(id % 1000 = 0, 'barely', if(id % 3 = 0, 'common', concat('rare', id)))"
    )
    comments = spark.range(600_000).select(
        lit(1).alias("label"), text.alias("comment_text")
    )
    frequent_terms = estimate_frequent_terms(comments, WordList([]))
    estimates = dict(collect_sorted_tuples(frequent_terms.select("term", "estimate")))
    assert estimates == pytest.approx(
        {"barely": 600, "common": 199_800}, abs=0.0002 * 600_000
    )


def test_vocabulary_sizes_are_within_five_percent(spark, odd_dir, empty_dir):
    exact = sorted(
        tuple(row.values()) for row in run_sql(terms_sql.DISTINCT_NGRAMS, odd_dir)
    )
    expected = [
        (n, total, pytest.approx(distinct, rel=0.05)) for n, total, distinct in exact
    ]
    assert (
        collect_sorted_tuples(terms.approx_vocabulary_size(spark, odd_dir)) == expected
    )
    empty_input_sizes = terms.approx_vocabulary_size(spark, empty_dir)
    assert collect_sorted_tuples(empty_input_sizes) == [(1, 0, 0), (2, 0, 0), (3, 0, 0)]


def test_random_split_is_balanced_disjoint_and_partition_independent(
    spark, odd_dir, tmp_path
):
    split_df = terms.comment_random_split(spark, odd_dir, str(tmp_path))
    sizes = split_df.rollup("label").agg(
        F.count("*"), count_if(col("split") == "train")
    )
    assert all(
        abs(n_train - 0.7 * n) <= 2.5 * math.sqrt(n)
        for _, n, n_train in sizes.collect()
    )

    train, test = (
        spark.read.parquet(f"{tmp_path}/{s}_comments") for s in ("train", "test")
    )
    assert train.join(test, "row_idx").isEmpty()
    assert train.count() + test.count() == split_df.count()
    assert (
        split_df.repartition(5)
        .filter(col("split") != split_by_hash("row_idx"))
        .isEmpty()
    )
