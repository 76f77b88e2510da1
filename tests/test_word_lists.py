"""Test that query results do not depend on the size of stop word lists and lexicons."""

import pytest

from tests.support import assert_same_records, records, run_sql, write_tables
from tests.test_queries_match_sql import SQL_BY_QUERY, name_of
from textsignal.core.word_lists import WordList, WordTable
from textsignal.plans import corpus, sentiment, similar_days, streams, terms
from textsignal.sources.tables import load_lexicon, load_stop_words

QUERIES = [
    sentiment.lexicon_sentiment_job,
    corpus.corpus_vocabulary,
    terms.comment_ngram_counts,
    similar_days.similar_days_across_symbols,
    streams.stream_daily_sentiment,
]


@pytest.fixture(scope="module")
def long_lists_dir(data_root, tmp_path_factory):
    unseen_words = [f"unheard{i}" for i in range(200_000)]
    rows_by_table = {
        "stop_words": [(word,) for word in unseen_words],
        "sentiment_lexicon": [(word, 1) for word in unseen_words]
        + [("THE", -1)] * 200_000,
    }
    return write_tables(
        tmp_path_factory.mktemp("long_lists"), rows_by_table, base=data_root / "sf0.001"
    )


def test_only_high_cardinality_word_lists_use_joins(spark, long_lists_dir):
    word_lists = [
        load_stop_words(spark, long_lists_dir),
        *load_lexicon(spark, long_lists_dir),
    ]
    assert list(map(type, word_lists)) == [WordTable, WordTable, WordList]


@pytest.mark.parametrize("query", QUERIES, ids=name_of)
def test_queries_match_sql_with_large_word_lists(spark, long_lists_dir, query):
    expected = run_sql(SQL_BY_QUERY[query], long_lists_dir)
    assert_same_records(records(query(spark, long_lists_dir)), expected)
