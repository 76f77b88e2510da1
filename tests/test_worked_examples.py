"""Test against hand-computed results on small synthetic tables, including ties and nulls."""

import math
from datetime import date, timedelta
from statistics import correlation

import pytest

from tests.odd_rows import (
    HEADLINE_HEADER,
    NOON,
    POST_HEADER,
    make_headline_line,
    make_post,
)
from tests.support import collect_sorted_tuples, write_tables
from textsignal.jobs.backtest import run_backtest
from textsignal.plans import (
    naive_bayes,
    nearest_days,
    sentiment,
    similar_days,
    stocks,
    terms,
    validation,
    word_scores,
)
from textsignal.sources.tables import table_path


def october_date(day_of_month):
    return date(2015, 10, day_of_month)


def day(offset):
    """Return the date ``offset`` days after the epoch. Days 0 to 6 are train; 7 to 9 are test."""
    return date(1970, 1, 1) + timedelta(days=offset)


def comment(row_idx, day_offset, text, change):
    return make_post(
        row_idx, "t", comment=text, time=str(day(day_offset)), sp500=change
    )


def assert_rows(df, expected):
    def approx_if_float(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert collect_sorted_tuples(df) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


# The price changes on days 1, 2, 3 and 7 are 10, -10, 20 and 0 percent.
PRICES = {0: 100.0, 1: 110.0, 2: 99.0, 3: 118.8, 4: None, 7: 118.8}
PRICE_CHANGES = [10, -10, 20, 0]

TABLES = {
    "daily_headlines": [
        ("A", "2015-08-03", 1, None, "up " * 120 + "flat " * 60 + "rare " * 30),
        ("A", "2015-08-04", 0, None, "down " * 150 + "flat " * 60),
        ("A", "2015-10-01", 1, None, "up flat"),
        ("A", "2015-10-02", 0, "flat", "down"),
        ("A", "2015-10-05", 1, None, "rare"),
        ("A", "2015-10-06", 0, None, "flat"),
        ("A", "2015-10-07", None, None, "up down"),
        ("B", "2015-10-01", 0, None, "up"),
        ("C", "2015-10-32", 1, None, "up"),
    ],
    "posts": [
        make_post(0, "t", title="SP500 and $X, x corp", time=str(day(1)), sp500=-1.0),
        comment(1, 1, "Good good", 10.0),
        comment(2, 2, "bad good", -10.0),
        comment(3, 3, "good good good bad", 20.0),
        comment(4, 5, "the", None),
        comment(5, 7, "bad", 0.0),
        comment(6, 9, "good", math.nan),
        make_post(7, None, comment="stray", time=None, sp500=None),
    ],
    "stock_keywords": [
        ("X", "$x"),
        ("X", "X Corp"),
        ("X", "x corp"),
        ("X", ""),
        ("Y", "corp"),
    ],
    "stock_prices": [
        *(("X", day(offset), price, NOON) for offset, price in PRICES.items()),
        *(
            ("A", date(2015, 9, 30) + timedelta(days=n), 10.0 + n, NOON)
            for n in range(3)
        ),
    ],
    "index_prices": [
        ("SP500", day(offset), price, NOON) for offset, price in PRICES.items()
    ],
    "sentiment_lexicon": [("good", 1), ("GOOD", 1), ("bad", -1)],
    "stop_words": [("the",)],
    "headline_files": [
        ("good", "A", NOON, f"{HEADLINE_HEADER}\n{make_headline_line('2015-01-01')}"),
        ("page", "A", NOON, "<html>"),
        (
            "worn",
            "A",
            NOON,
            "\n".join([HEADLINE_HEADER, "a,b", make_headline_line("", "up")]),
        ),
    ],
    "post_files": [
        ("empty", NOON, ""),
        (
            "worn",
            NOON,
            f'{POST_HEADER}\n1¥t¥¥5"¥¥¥1.5¥\nx¥t¥¥¥¥¥2¥\nshort\n2¥"open\n3¥t¥¥¥¥¥¥',
        ),
    ],
}

# With min_total=100, "up" and "down" score 0.5 and -0.5, and "flat" has relative frequencies of
# 60 / 180 and 60 / 210. With min_total=25, "rare" is also included, so "flat" scores 0.
FLAT_WORD_SCORE = math.log(7 / 6)
EXPECTED_SWEEP = {
    25: (4, [4, 4, 4]),
    50: (3, [1, 2, 2]),
    100: (3, [1, 2, 2]),
    200: (0, [3, 3, 3]),
}

EXPECTED = {
    word_scores.word_score_walk_forward: [
        (date(2015, 8, 1), 0, 2, 1, 0.5),
        (october_date(1), 3, 6, 2, 1 / 3),
    ],
    word_scores.word_score_parameter_sweep: [
        (min_total, bound, vocab_size, 6, correct, correct / 6)
        for min_total, (vocab_size, correct_counts) in EXPECTED_SWEEP.items()
        for bound, correct in zip((0.25, 0.5, 1.0), correct_counts)
    ],
    word_scores.word_score_explanations: [
        ("A", october_date(1), 1, "up", 1, 0.5),
        ("A", october_date(1), 2, "flat", 1, FLAT_WORD_SCORE),
        ("A", october_date(2), 1, "down", 1, -0.5),
        ("A", october_date(2), 2, "flat", 2, 2 * FLAT_WORD_SCORE),
        ("A", october_date(6), 1, "flat", 1, FLAT_WORD_SCORE),
        ("A", october_date(7), 1, "down", 1, -0.5),
        ("A", october_date(7), 2, "up", 1, 0.5),
        ("B", october_date(1), 1, "up", 1, 0.5),
    ],
    word_scores.word_score_accuracy_by_symbol: [
        ("A", 3, 5, 2, 0.4, False),
        ("B", 0, 1, 1, 1.0, True),
        ("C", 0, 0, 0, None, False),
    ],
    # The training sets are {up, flat} (an up day) and {flat} (a down day). Ties predict down.
    nearest_days.nearest_days_vote: [
        ("A", october_date(1), 2, 1, 0.75, 0, 1),
        ("A", october_date(2), 2, 1, 0.75, 0, 0),
        ("A", october_date(6), 2, 1, 0.75, 0, 0),
    ],
    nearest_days.nearest_day_threshold_sweep: [
        (25, 3, 4, 4, 4, 1.0),
        (50, 2, 3, 3, 3, 1.0),
        (100, 1, 1, 1, 1, 1.0),
        (200, 0, 0, 0, 0, None),
    ],
    nearest_days.predictor_agreement: [("A", 3, 2, 0, 1, 0)],
    stocks.stock_thread_matches: [("X", "t", 2, 6), ("Y", "t", 1, 6)],
    stocks.post_price_merge_job: [
        ("X", 1, "t", day(1), "good good", 10.0, 1),
        ("X", 2, "t", day(2), "bad good", -10.0, 0),
        ("X", 3, "t", day(3), "good good good bad", 20.0, 1),
        ("X", 5, "t", day(7), "bad", 0.0, 0),
    ],
    stocks.posts_next_trading_day: [
        ("X", 1, day(1), day(1), 10.0, 1),
        ("X", 2, day(2), day(2), -10.0, 0),
        ("X", 3, day(3), day(3), 20.0, 1),
        ("X", 4, day(5), day(7), 0.0, 0),
        ("X", 5, day(7), day(7), 0.0, 0),
        ("X", 6, day(9), None, None, None),
        *(
            ("Y", row, day(n), None, None, None)
            for row, n in enumerate([1, 2, 3, 5, 7, 9], 1)
        ),
    ],
    # "bad" has likelihoods of 2 / 8 and 2 / 4, and the class priors are 3 / 5 and 2 / 5.
    stocks.per_stock_classifiers: [("X", day(7), 0, math.log(3 / 4), 0)],
    terms.term_change_correlation: [
        ("bad", 3, correlation([0, 0.5, 0.25, 1], PRICE_CHANGES)),
        ("good", 3, correlation([1, 0.5, 0.75, 0], PRICE_CHANGES)),
    ],
    sentiment.sentiment_index_correlation: [
        (0, 4, correlation([2, 0, 2, -1], PRICE_CHANGES)),
        (1, 3, correlation([2, 0, 2], PRICE_CHANGES[1:])),
        (2, 2, None),
        (3, 1, None),
    ],
    sentiment.stock_sentiment_correlation: [
        ("X", 4, correlation([2, 0, 2, -1], PRICE_CHANGES))
    ],
    validation.headline_file_validation: [
        ("good", True, 1, 0, 0, 0, 1, True),
        ("page", False, 0, 0, 0, 0, 0, False),
        ("worn", True, 2, 1, 1, 0, 0, False),
    ],
    validation.post_file_validation: [
        ("empty", "empty_file", 1),
        *(
            ("worn", name, 1)
            for name in ("accepted", "bad_row_idx", "malformed", "unclosed_quote")
        ),
    ],
    validation.post_file_column_types: [
        ("worn", 1, 0, 1, 0, 0, 0, 1, "string"),
        ("worn", 2, 0, 0, 0, 0, 0, 2, "string"),
        ("worn", 3, 2, 0, 0, 0, 0, 0, "string"),
        ("worn", 4, 1, 0, 0, 0, 0, 1, "string"),
        ("worn", 5, 2, 0, 0, 0, 0, 0, "string"),
        ("worn", 6, 2, 0, 0, 0, 0, 0, "string"),
        ("worn", 7, 0, 1, 1, 0, 0, 0, "double"),
        ("worn", 8, 2, 0, 0, 0, 0, 0, "string"),
    ],
    validation.post_day_validation: [
        (None, 1, 0, 1, 1, 0, False),
        (day(1), 2, 1, 0, 0, 2, True),
        (day(2), 1, 0, 0, 0, 1, False),
        (day(3), 1, 0, 0, 0, 1, False),
        (day(5), 1, 0, 1, 0, 0, False),
        (day(7), 1, 0, 0, 0, 1, False),
        (day(9), 1, 0, 1, 0, 0, False),
    ],
    validation.headline_label_audit: [
        ("A", 7, 0, 1, 4, 1, 1),
        ("B", 1, 0, 0, 1, 0, 0),
        ("C", 1, 1, 0, 0, 0, 0),
    ],
    validation.headline_split_balance: [
        ("A", "test", october_date(1), october_date(7), 5, 2, 2, 9),
        ("A", "train", date(2015, 8, 3), date(2015, 8, 4), 2, 1, 1, 420),
        ("B", "test", october_date(1), october_date(1), 1, 0, 1, 1),
    ],
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, worked_dir, query):
    assert_rows(query(spark, worked_dir), EXPECTED[query])


def test_smoothing_search_breaks_ties_by_smallest_value(spark, tmp_path):
    # Only day 5 has a noisy label, so its fold has an AUC of 0.5 and the other two have 1.
    samples = [*[("good", 1.0)] * 3, *[("bad", -1.0)] * 2, ("good", -1.0)]
    posts = [comment(i, i, *sample) for i, sample in enumerate(samples)]
    posts += [
        comment(7, 7, "good", 1.0),
        comment(8, 8, "bad", -1.0),
        make_post(9, "t", title="sp500"),
    ]
    data_dir = write_tables(tmp_path, {"posts": posts})
    search_df = naive_bayes.naive_bayes_smoothing_search(spark, data_dir)
    unselected = [
        (smoothing, 5 / 6, False, None) for smoothing in (0.4, 0.6, 0.8, 1.0, 1.5, 2.0)
    ]
    assert_rows(search_df, [(0.2, 5 / 6, True, 1.0), *unselected])


def test_lsh_nearest_day_uses_minimum_neighbour_label(spark, tmp_path):
    headlines = [
        ("A", "2015-01-01", 1, "one two"),
        ("A", "2015-01-01", 0, "three"),
        ("B", "2015-01-02", None, "four"),
        ("C", "2015-10-01", 1, "one two three"),
        ("C", "2015-10-02", 1, "four"),
        ("C", "2015-10-03", 1, "five"),
    ]
    data_dir = write_tables(tmp_path, {"daily_headlines": headlines})
    assert collect_sorted_tuples(similar_days.lsh_nearest_day(spark, data_dir)) == [
        ("C", october_date(1), "A", date(2015, 1, 1), 1.0, 0),
        ("C", october_date(2), "B", date(2015, 1, 2), 1.0, None),
        ("C", october_date(3), None, None, None, None),
    ]


def test_backtest_trades_on_previous_day_prediction(spark, worked_dir, tmp_path):
    # Day 2 has no prediction, and day 7 is after the last prediction.
    signals = [("X", day(0), 1), ("X", day(1), 1), ("X", day(3), 1), ("Y", day(0), 1)]
    signals_path = f"{tmp_path}/signals"
    output_dir = f"{tmp_path}/out"
    spark.createDataFrame(
        signals, "symbol string, day date, prediction int"
    ).write.parquet(signals_path)
    assert_rows(
        run_backtest(
            spark, signals_path, table_path(worked_dir, "stock_prices"), output_dir
        ),
        [
            ("X", day(1), 10.0, 1, 1.1, 1.1, 0.0),
            ("X", day(2), -10.0, 1, 0.99, 0.99, 0.1),
            ("X", day(3), 20.0, 0, 0.99, 1.188, 0.1),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{output_dir}/backtest_report"),
        [("X", 3, 2, 0.99, 1.188, 0.1)],
    )
