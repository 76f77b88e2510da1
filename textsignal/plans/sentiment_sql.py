"""Lexicon-based sentiment queries in DuckDB SQL."""

from textsignal.plans.inputs_sql import (
    COMMENTS,
    CURRENT_COMMENTS,
    HEADLINE_TOKENS,
    MESSAGES,
    POLARITY,
    POLARITY_COUNTS,
    STOCK_COMMENTS,
    STORED_HEADLINES,
    correlation,
    price_change_ctes,
    to_utc,
)


def sentiment_ctes(table: str, text_expr: str) -> str:
    """Build CTEs ending in ``scored``, which adds word counts and a score for ``text_expr``.

    ``table`` must not contain duplicate rows.
    """
    return f"""{POLARITY},
counted AS (
    SELECT t.* EXCLUDE (word), count(t.word) AS words, {POLARITY_COUNTS}
    FROM (SELECT *, unnest(regexp_extract_all(lower(coalesce({text_expr}, '')), '[0-9a-z]+') || [NULL])
                    AS word
          FROM {table}) t
    LEFT JOIN polarity p ON t.word = p.word GROUP BY ALL),
scored AS (SELECT *, positive_words - negative_words AS score FROM counted)"""


POST_SENTIMENT = f"""WITH {sentiment_ctes("posts", "concat_ws(' ', title, comment_text)")}
SELECT row_idx, post_id, {to_utc("posted_at")}::DATE AS day,
       words, positive_words, negative_words, score
FROM scored"""

HEADLINE_SENTIMENT = f"""WITH {STORED_HEADLINES}, {HEADLINE_TOKENS}, {POLARITY}
SELECT symbol, day, {POLARITY_COUNTS}, positive_words - negative_words AS score,
       (score > 0)::INT AS prediction, min(label) AS label
FROM tokens LEFT JOIN polarity USING (word) GROUP BY symbol, day"""

DAILY_SENTIMENT_BY_SOURCE = f"""WITH {CURRENT_COMMENTS}, {MESSAGES},
{price_change_ctes("index_prices")},
bodies AS (
    SELECT 'forum' AS source, comment_id AS id, posted_at::DATE AS day, body FROM current_comments
    UNION ALL SELECT 'microblog', message_id::VARCHAR, day, body FROM messages),
{sentiment_ctes("bodies", "body")}
SELECT source, day, count(*) AS texts, count(*) FILTER (scored.score > 0) AS positive_texts,
       count(*) FILTER (scored.score < 0) AS negative_texts, sum(scored.score)::BIGINT AS score,
       pct_change AS sp500
FROM scored LEFT JOIN changes ON symbol = 'SP500' AND day = trade_date
WHERE body IS NOT NULL GROUP BY ALL"""

INDEX_CORRELATIONS = f"""WITH {COMMENTS}, {sentiment_ctes("index_comments", "comment_text")},
{price_change_ctes("index_prices")},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY trade_date) AS n FROM changes WHERE symbol = 'SP500'),
paired AS (
    SELECT later.n - same.n AS lag_days, sentiment, later.pct_change
    FROM (SELECT day, sum(score) / count(*) AS sentiment FROM scored GROUP BY day)
    JOIN numbered same ON day = same.trade_date
    JOIN numbered later ON later.n BETWEEN same.n AND same.n + 3)
SELECT lag_days::INT AS lag_days, count(pct_change) AS pairs,
       {correlation("sentiment", "pct_change")} AS correlation
FROM range(4) AS t(lag_days) LEFT JOIN paired USING (lag_days) GROUP BY ALL"""

STOCK_CORRELATIONS = f"""WITH {STOCK_COMMENTS}, {sentiment_ctes("priced_comments", "comment_text")}
SELECT symbol, count(*) AS n_days, {correlation("sentiment", "pct_change")} AS correlation
FROM (SELECT symbol, day, pct_change, sum(score) / count(*) AS sentiment FROM scored GROUP BY ALL)
GROUP BY symbol"""
