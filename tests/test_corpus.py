"""Tests for daily document term counts against counts from the fully concatenated text."""

import random
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, RegexTokenizer, StopWordsRemover

from tests.odd_rows import make_post
from tests.support import collect_sorted_tuples, write_tables
from textsignal.core.word_lists import WordList
from textsignal.functions.splits import is_train, split_by_cycle
from textsignal.operators.corpus import build_daily_documents, build_document_bag
from textsignal.plans import corpus
from textsignal.plans.inputs import load_index_comments
from textsignal.sources.tables import english_stop_words

COMMENT_SCHEMA = (
    "row_idx bigint, day date, sp500 double, label int, comment_text string"
)


@pytest.mark.parametrize("separator", ["", " "])
def test_tokens_at_comment_boundaries_match_concatenated_text(spark, separator):
    rng = random.Random(3)
    row_indices = {
        rng.randrange(-(2**bits), 2**bits)
        for bits in (8, 22, 43, 62)
        for _ in range(200)
    }
    texts = ["".join(rng.choices("ab1 .!é🚀", k=rng.randrange(6))) for _ in row_indices]
    rows = [
        (row_idx, date(2022, 1, rng.randint(1, 4)), 1.0, 1, text)
        for row_idx, text in zip(sorted(row_indices), texts)
    ]
    comments_df = spark.createDataFrame(rows, COMMENT_SCHEMA).repartition(5)
    expected = Counter(
        (document.day, word)
        for document in build_daily_documents(comments_df, separator).collect()
        for word in re.findall("[0-9a-z]+", document.text)
        if word != "ab"
    )
    bag = build_document_bag(comments_df, WordList(["ab"]), separator)
    assert {
        (row.day, row.term): row.occurrences for row in bag.term_counts.collect()
    } == expected
    assert bag.documents.count() == 4


def test_term_counts_match_spark_ml_on_concatenated_text(spark, odd_dir):
    comments_df = load_index_comments(spark, odd_dir)
    documents_df = build_daily_documents(comments_df).withColumn(
        "split", split_by_cycle("day")
    )
    stages = [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\w+", gaps=False),
        StopWordsRemover(inputCol="words", outputCol="terms"),
        CountVectorizer(inputCol="terms", outputCol="counts", minDF=2),
    ]
    pipeline_model = Pipeline(stages=stages).fit(documents_df.filter(is_train()))
    vocabulary = pipeline_model.stages[-1].vocabulary
    expected = sorted(
        (row.day, row.sp500, vocabulary[index], count)
        for row in pipeline_model.transform(documents_df).collect()
        for index, count in zip(row.counts.indices, row.counts.values)
    )
    bag = build_document_bag(comments_df, english_stop_words())
    counts_df = bag.term_counts.join(bag.vocabulary(), "term", "left_semi")
    assert (
        collect_sorted_tuples(counts_df.select("day", "sp500", "term", "occurrences"))
        == expected
    )


def test_day_lookup_returns_document_for_requested_date(spark, tmp_path):
    posts = [
        make_post(3, "t", comment="BAR!", time="2022-01-02 00:00"),
        make_post(1, "t", comment="foo,", time="2022-01-02 23:59:59.9"),
        make_post(2, "t", comment="next day", time="2022-01-03 00:00"),
        make_post(4, "t", title="sp500", time="2021-01-01"),
    ]
    data_dir = write_tables(tmp_path, {"posts": posts})
    result_df = corpus.corpus_day_lookup(spark, data_dir, date(2022, 1, 2))
    assert collect_sorted_tuples(result_df) == [(date(2022, 1, 2), 1.0, 2, "foobar ")]


def test_every_document_has_vector_matching_its_term_counts(spark, odd_dir, tmp_path):
    counts_df = corpus.corpus_count_vectors(spark, odd_dir, str(tmp_path))
    vectors = spark.read.parquet(f"{tmp_path}/count_vectors").collect()
    assert len(vectors) == corpus.daily_corpus(spark, odd_dir).count()
    assert any(not row.indices for row in vectors)
    vector_entries = sorted(
        (row.day, row.sp500, index, value)
        for row in vectors
        for index, value in zip(row.indices, row["values"])
    )
    assert vector_entries == collect_sorted_tuples(
        counts_df.select("day", "sp500", "term_index", "occurrences")
    )


def test_skewed_day_is_stored_in_bounded_chunks(spark, tmp_path):
    posts = [
        make_post(n, "t", "sp500", f"{n} ", f"2022-01-0{1 + (n % 3 == 0)}")
        for n in range(60_000)
    ]
    data_dir = write_tables(tmp_path, {"posts": posts})
    documents = (
        corpus.daily_corpus(spark, data_dir, f"{tmp_path}/out").orderBy("day").collect()
    )
    assert documents[0].text.split() == [str(n) for n in range(60_000) if n % 3]
    chunks_df = spark.read.parquet(f"{tmp_path}/out/daily_corpus")
    assert max(row.comments for row in chunks_df.collect()) < documents[0].comments / 3
