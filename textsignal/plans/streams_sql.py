"""Batch queries in DuckDB SQL that compute the final results of the streaming jobs."""

from textsignal.plans.inputs_sql import (
    COMMENTS,
    CURRENT_COMMENTS,
    HEADLINE_TOKENS,
    MESSAGES,
    STORED_HEADLINES,
    HEADLINE_COLUMNS_SQL,
    price_change_ctes,
    to_utc,
)
from textsignal.plans.naive_bayes_sql import BODY_TERMS, DAILY_MODEL, settled
from textsignal.plans.nearest_days_sql import day_pairs_ctes
from textsignal.plans.sentiment_sql import sentiment_ctes
from textsignal.plans.word_scores_sql import GLOBAL_WORD_SCORE_MODEL

CURRENT_COMMENT_VERSIONS = f"""WITH {CURRENT_COMMENTS}
SELECT comment_id, post_id, body, votes, posted_at, first_fetched_at,
       {to_utc("fetched_at")} AS fetched_at
FROM current_comments
JOIN (SELECT comment_id, {to_utc("min(fetched_at)")} AS first_fetched_at
      FROM forum_comments GROUP BY comment_id) USING (comment_id)"""

DATED_RELEVANT_COMMENTS = f"""WITH {COMMENTS}
SELECT row_idx, post_id, day, comment_text, label FROM relevant"""

LATEST_PRICE_LABELS = f"""WITH {price_change_ctes("stock_prices")}
SELECT symbol, trade_date, price, previous_date, pct_change, label FROM prices
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)"""

DAILY_MESSAGE_SENTIMENT = f"""WITH {MESSAGES}, {sentiment_ctes("messages", "body")}
SELECT day, count(*) AS messages, sum(positive_words)::BIGINT AS positive_words,
       sum(negative_words)::BIGINT AS negative_words, (sum(score) > 0)::INT AS prediction
FROM scored GROUP BY day"""

DAILY_MESSAGE_PREDICTIONS = f"""WITH {DAILY_MODEL}, {MESSAGES}
SELECT day, count(DISTINCT message_id) AS messages,
       {settled("coalesce(sum(weight), 0) + prior")} AS log_odds, (log_odds > 0)::INT AS prediction
FROM (SELECT message_id, day, {BODY_TERMS} AS term FROM messages WHERE body IS NOT NULL)
LEFT JOIN likelihoods USING (term), priors
GROUP BY day, prior"""

SCORED_TEST_DAYS = f"""WITH {STORED_HEADLINES}, {HEADLINE_TOKENS}, {GLOBAL_WORD_SCORE_MODEL},
editions AS (
    SELECT symbol, day, count(*) AS n_rows FROM headlines
    WHERE len([w FOR w IN regexp_extract_all(lower(concat_ws(' ', {HEADLINE_COLUMNS_SQL})), '[0-9a-z]+')
               IF w <> 'b']) > 0
    GROUP BY ALL)
SELECT symbol, day, n_rows, total_score, prediction
FROM scored_days JOIN editions USING (symbol, day)"""

EARLIEST_NEAREST_DAYS = f"""WITH {STORED_HEADLINES}, {HEADLINE_TOKENS}, {day_pairs_ctes()}
SELECT symbol, test_day AS day, train_day, jaccard, prediction FROM pairs WHERE place = 1"""
