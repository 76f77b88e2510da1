"""Test column expressions against hand-computed values."""

import math
import sys
from datetime import date, datetime

import pytest
from pyspark.ml.feature import NGram
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, decode, lit, lpad, unhex

from tests.support import records
from textsignal.core.word_lists import WordList
from textsignal.functions import dates, splits, text
from textsignal.functions.values import clip, direction, is_finite, parse_decimal
from textsignal.operators.headlines import (
    build_headline_texts,
    extract_headline_words,
    with_day,
)
from textsignal.operators.term_statistics import with_sentences, with_terms
from textsignal.sources.tables import HEADLINE_COLUMNS, SCHEMAS

STOP_WORDS = WordList(["The", "of", "don't"])


@pytest.fixture
def evaluate(spark):
    def run(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [
            row["out"]
            for row in records(df.select(function(col("value")).alias("out")))
        ]

    return run


def test_words_split_on_anything_but_ascii_alphanumerics(evaluate):
    tokens = evaluate(text.words, ["Café don't a_b S&P500", "", None])
    assert tokens == [["caf", "don", "t", "a", "b", "s", "p500"], [], None]


def test_terms_keep_underscores_and_drop_stop_words(spark):
    comments = spark.createDataFrame([("THE a_b of don't",)], "comment_text string")
    assert with_terms(comments, STOP_WORDS).first().terms == ["a_b", "don", "t"]


def test_strip_punctuation_removes_or_replaces_marks_and_keeps_backticks(evaluate):
    stripped = evaluate(text.strip_punctuation, ["don't a-b c!d e\"f `g` [\\]^_ é…"])
    assert stripped == ["dont ab c d e f `g`  é…"]


def test_ngrams_span_stop_words_but_not_sentence_boundaries(spark):
    comments = spark.createDataFrame(
        zip(["a of b c. d\ne f", "a", ""]), "comment_text string"
    )
    bigrams = with_sentences(comments, STOP_WORDS).select(text.ngrams("sentences", 2))
    assert [row[0] for row in bigrams.collect()] == [["a b", "b c", "e f"], [], []]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_ngrams_match_spark_ml(spark, n):
    df = spark.createDataFrame(
        [(list("abcab"[:size]),) for size in range(6)], "t array<string>"
    )
    ngrams_df = NGram(n=n, inputCol="t", outputCol="expected").transform(df)
    assert ngrams_df.filter(col("expected") != text.ngrams("t", n)).isEmpty()


def test_keywords_match_literally_and_ignore_case(evaluate):
    titles = ["xs&P500", "S&P 500", "a.c", "abc"]
    actual = evaluate(
        lambda value: text.contains_any_keyword(value, ["S&P500", "a.c", ""]), titles
    )
    assert actual == [True, False, True, False]


def test_leading_date_parses_only_valid_iso_dates(evaluate):
    values = [
        "2016-02-29 late",
        "2015-02-29",
        "2015-9-17",
        "17/09/2015",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate(dates.leading_date, values) == [date(2016, 2, 29), *[None] * 6]


def test_timestamps_and_dates_use_utc(evaluate):
    values = ["2022-05-04 23:59:59", "1969-12-31 23:59:59", "2022-05-04 24:00:00"]
    assert evaluate(dates.parse_utc_timestamp, values)[0] == datetime(
        2022, 5, 4, 23, 59, 59
    )
    days = evaluate(
        lambda value: dates.utc_day(dates.parse_utc_timestamp(value)), values
    )
    assert days == [date(2022, 5, 4), date(1969, 12, 31), None]


def test_numeric_functions(evaluate):
    values = [2.0, 0.0, -2.0, None]
    assert evaluate(direction, values, "double") == [1, 0, 0, None]
    assert evaluate(lambda v: clip(v, 0.5), values, "double") == [0.5, 0.0, -0.5, None]
    finite = evaluate(is_finite, [math.nan, math.inf, 1e308], "double")
    assert finite == [False, False, True]
    decimals = evaluate(parse_decimal, ["-1.5", "1e-3", " 1", "1d", "NaN", "1e999"])
    assert decimals == [-1.5, 0.001, None, None, None, None]


def test_split_by_cycle_assigns_seven_of_ten_days_to_train(evaluate):
    days = [date(1969, 12, 31), *(date(1970, 1, day) for day in range(1, 11))]
    assert evaluate(splits.split_by_cycle, days, "date") == [
        "test",
        *["train"] * 7,
        *["test"] * 3,
    ]


@pytest.mark.parametrize(
    ("repeat_first", "expected"), [(True, ["oil", "oil", "up"]), (False, ["oil", "up"])]
)
def test_repeat_first_duplicates_top_headline(spark, repeat_first, expected):
    row = ("A", "2015-09-17", 1, "b'Oil'", None, 'b"up"', *[None] * 22)
    headlines = with_day(spark.createDataFrame([row], SCHEMAS["daily_headlines"]))
    texts = build_headline_texts(headlines, repeat_first=repeat_first)
    assert tuple(texts.select("split", extract_headline_words()).first()) == (
        "test",
        expected,
    )


def test_headline_is_kept_iff_it_contains_a_word(spark):
    code_points = spark.range(sys.maxunicode + 1).filter(
        "id NOT BETWEEN 55296 AND 57343"
    )
    characters = code_points.select(decode(unhex(lpad(F.hex("id"), 8, "0")), "UTF-32"))
    expected = characters.toDF("text").filter(F.size(extract_headline_words()) > 0)
    null_cols = dict.fromkeys(
        ["symbol", "label", *HEADLINE_COLUMNS[1:]], lit(None).cast("string")
    )
    headlines = characters.toDF("top1").withColumns(
        {**null_cols, "day": current_date()}
    )
    actual = build_headline_texts(headlines, repeat_first=False).select("text")
    assert sorted(actual.collect()) == sorted(expected.collect())
