"""Exact similarity search in DuckDB SQL, using all-pairs word overlap between days."""

from textsignal.plans.inputs_sql import (
    HEADLINE_TOKENS,
    STOP_WORDS_SUBQUERY,
    STORED_HEADLINES,
)

_MEMBERS = f"""{STORED_HEADLINES}, {HEADLINE_TOKENS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, day) AS size
    FROM (SELECT DISTINCT symbol, day, trains, word FROM tokens WHERE word NOT IN {STOP_WORDS_SUBQUERY}))"""

OVERLAPPING_DAYS = f"""WITH {_MEMBERS}
SELECT test.symbol AS test_symbol, test.day AS test_day,
       train.symbol AS train_symbol, train.day AS train_day, count(*) AS shared_words,
       count(*) / (min(test.size) + min(train.size) - count(*)) AS jaccard
FROM members test JOIN members train USING (word)
WHERE train.trains AND NOT test.trains GROUP BY ALL"""

HIGH_SIMILARITY_DAYS = f"{OVERLAPPING_DAYS} HAVING jaccard >= 0.6::DOUBLE"

DAY_OVER_DAY_SIMILARITY = f"""WITH {_MEMBERS}
SELECT symbol, day, lag(day) OVER w AS previous_day,
       len(list_intersect(words, lag(words) OVER w))
       / len(list_distinct(words || lag(words) OVER w)) AS jaccard
FROM (SELECT symbol, day, list(word) AS words FROM members GROUP BY ALL)
WINDOW w AS (PARTITION BY symbol ORDER BY day) QUALIFY previous_day IS NOT NULL"""
