"""Check physical plans for column pruning, predicate pushdown and shuffles."""

import re

import pytest

from textsignal.core.session import session_settings
from textsignal.plans import corpus, relevance, sentiment, word_scores


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(query):
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            query(spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


def test_keyword_threads_prunes_comment_columns(plan_of):
    plan = plan_of(relevance.keyword_threads)
    assert "ReadSchema: struct<row_idx:bigint,post_id:string,title:string>" in plan
    assert "IsNotNull(title)" in plan


def test_day_lookup_pushes_down_time_range_filter(plan_of):
    plan = plan_of(corpus.corpus_day_lookup)
    assert "GreaterThanOrEqual(posted_at," in plan and "LessThan(posted_at," in plan


@pytest.mark.parametrize(
    "query", [relevance.relevant_comments, relevance.bloom_relevant_comments]
)
def test_comment_filtering_avoids_shuffle(plan_of, query):
    plan = plan_of(query)
    assert "hashpartitioning" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [word_scores.word_score_predictions, sentiment.headline_lexicon_predictions],
)
def test_day_scoring_tokenises_once_and_shuffles_only_partial_sums(plan_of, query):
    plan = plan_of(query)
    assert plan.count("regexp_extract_all") == 1
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)#\d+, \d+\)", plan) == [
        ("symbol", "day")
    ]
    assert plan.count("hashpartitioning") == 1
