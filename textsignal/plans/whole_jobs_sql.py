"""End-to-end jobs in DuckDB SQL, limited to models with a closed-form solution."""

from textsignal.plans.ingestion_sql import HEADLINE_RECORDS, LOADED_POSTS
from textsignal.plans.inputs_sql import (
    HEADLINE_TOKENS,
    STOP_WORDS_SUBQUERY,
    STORED_HEADLINES,
    price_change_ctes,
)
from textsignal.plans.naive_bayes_sql import HELD_OUT_PREDICTIONS, NAIVE_BAYES
from textsignal.plans.nearest_days_sql import PAIR_ACCURACY, day_pairs_ctes
from textsignal.plans.word_scores_sql import (
    DAY_PREDICTIONS,
    GLOBAL_WORD_SCORE_MODEL,
    SELECT_WORD_SCORE_ACCURACY,
)

_FILE_TOKENS = (
    f"{HEADLINE_RECORDS}, headlines AS (FROM loaded_headlines), {HEADLINE_TOKENS}"
)
_STOCK_DAY = "{'symbol': symbol, 'day': day} AS doc"

WORD_SCORE_ACCURACY = (
    f"WITH {_FILE_TOKENS}, {GLOBAL_WORD_SCORE_MODEL} {SELECT_WORD_SCORE_ACCURACY}"
)

NEAREST_DAY_ACCURACY = f"WITH {_FILE_TOKENS}, {day_pairs_ctes()} SELECT {PAIR_ACCURACY}"

NAIVE_BAYES_TEST_SCORES = f"""WITH posts AS ({LOADED_POSTS}), {HELD_OUT_PREDICTIONS},
chosen AS (
    SELECT false AS tuned, 1.0 AS smoothing
    UNION ALL SELECT true, smoothing FROM smoothings WHERE best)
SELECT tuned, (SELECT count(*) FROM docs WHERE trains) AS train_docs, count(*) AS test_docs,
       count(*) FILTER (label = 1) AS test_up,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn
FROM held_out_calls JOIN chosen USING (smoothing) WHERE fold = 3 GROUP BY tuned"""

EXACT_APPROACH_ACCURACIES = f"""WITH
tokens AS (
    WITH {STORED_HEADLINES}, {HEADLINE_TOKENS} SELECT * FROM tokens WHERE label IN (0, 1)),
{GLOBAL_WORD_SCORE_MODEL}, {day_pairs_ctes()},
docs AS (
    SELECT 0 AS model, {_STOCK_DAY}, min(label) AS label, trains
    FROM tokens GROUP BY symbol, day, trains),
uses AS (SELECT {_STOCK_DAY}, word AS term FROM tokens WHERE word NOT IN {STOP_WORDS_SUBQUERY}),
{NAIVE_BAYES},
hits AS (
    SELECT 'word_score' AS approach, count(*) FILTER (correct) AS correct FROM scored_days
    UNION ALL
    SELECT 'nearest_day', count(*) FILTER (prediction = label AND place = 1) FROM pairs
    UNION ALL
    SELECT 'naive_bayes', count(*) FILTER (coalesce(prediction, 0) = docs.label)
    FROM docs LEFT JOIN calls USING (doc) WHERE NOT trains)
SELECT approach, (SELECT count(*) FROM docs WHERE trains) AS train_days, test_days, correct,
       correct / nullif(test_days, 0) AS accuracy
FROM hits, (SELECT count(*) AS test_days FROM docs WHERE NOT trains)"""

BACKTEST_VALUES = f"""WITH signals AS ({DAY_PREDICTIONS}), {price_change_ctes("stock_prices")},
spans AS (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM signals GROUP BY symbol),
positions AS (
    SELECT c.symbol, trade_date, pct_change, coalesce(prediction, 0) AS held,
           price / previous_price AS growth
    FROM changes c JOIN spans USING (symbol)
    LEFT JOIN signals s ON s.symbol = c.symbol AND s.day = previous_date
    WHERE previous_date >= first_day AND trade_date <= last_day),
valued AS (
    SELECT symbol, trade_date, pct_change, held AS "position",
           product(if(held = 1, growth, 1)) OVER w AS strategy_value,
           product(growth) OVER w AS hold_value
    FROM positions WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))
SELECT * EXCLUDE (fall), if(fall < 1e-9, 0, fall) AS drawdown FROM (
    SELECT *, 1 - strategy_value / greatest(1, max(strategy_value) OVER w) AS fall
    FROM valued WINDOW w AS (PARTITION BY symbol ORDER BY trade_date))"""
