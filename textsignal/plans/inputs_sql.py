"""Common table expressions (CTEs) shared by the DuckDB queries in this package.

These are reference implementations for testing, written for readability rather than scale.
"""

from __future__ import annotations

from textsignal.sources.tables import HEADLINE_COLUMNS

HEADLINE_COLUMNS_SQL = ", ".join(HEADLINE_COLUMNS)


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts an instant to a UTC timestamp without time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def try_parse_date(text_expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` date, yielding null if invalid."""
    pattern = r"\d\d\d\d-\d\d-\d\d"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN try_cast({text_expr} AS DATE) END"


def try_parse_timestamp(text_expr: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd HH:mm:ss`` timestamp, yielding null if invalid."""
    pattern = r"\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN try_cast({text_expr} AS TIMESTAMP) END"


def correlation(x: str, y: str) -> str:
    """Return SQL for Pearson correlation; null with fewer than three pairs or a constant input."""
    return (
        f"CASE WHEN count({y}) >= 3 AND min({x}) < max({x}) AND min({y}) < max({y}) "
        f"THEN corr({x}, {y}) END"
    )


def price_change_ctes(table: str) -> str:
    """Build the ``prices`` and ``changes`` CTEs from the latest valid price per symbol and day."""
    return f"""
current_prices AS (
    SELECT symbol, trade_date, arg_max(close_price, fetched_at) AS price,
           {to_utc("max(fetched_at)")} AS fetched_at
    FROM {table} WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL),
prices AS (
    SELECT *, lag(trade_date) OVER w AS previous_date, lag(price) OVER w AS previous_price,
           100 * (price / previous_price - 1) AS pct_change, (pct_change > 0)::INT AS label
    FROM current_prices WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
changes AS (SELECT * FROM prices WHERE previous_date IS NOT NULL)"""


STOP_WORDS_SUBQUERY = "(SELECT lower(word) FROM stop_words)"
EPOCH_DAY = "(day - DATE '1970-01-01')"
IS_TRAINING_DAY = f"({EPOCH_DAY} % 10 + 10) % 10 < 7"

POLARITY = """
polarity AS (
    SELECT lower(word) AS word, bool_or(polarity = 1) AS positive,
           bool_or(polarity = -1) AS negative
    FROM sentiment_lexicon GROUP BY 1)"""
POLARITY_COUNTS = """count(*) FILTER (positive) AS positive_words,
       count(*) FILTER (negative) AS negative_words"""

STORED_HEADLINES = f"""
headlines AS (
    SELECT symbol, {try_parse_date("news_date[:10]")} AS day, label, {HEADLINE_COLUMNS_SQL}
    FROM daily_headlines WHERE day IS NOT NULL)"""

HEADLINE_TOKENS = f"""
tokens AS (
    SELECT * FROM (
        SELECT symbol, day, day < DATE '2015-09-17' AS trains, label,
               unnest(regexp_extract_all(lower(concat_ws(' ', top1, {HEADLINE_COLUMNS_SQL})), '[0-9a-z]+')) AS word
        FROM headlines)
    WHERE word <> 'b')"""

COMMENTS = f"""
comments AS (
    SELECT row_idx, post_id, {to_utc("posted_at")}::DATE AS day, lower(comment_text) AS comment_text,
           sp500, (sp500 > 0)::INT AS label, posts.comment_text AS original
    FROM posts WHERE comment_text IS NOT NULL),
index_titles AS (
    SELECT * FROM posts WHERE post_id IS NOT NULL AND regexp_matches(lower(title), 's&?p500')),
index_comments AS (SELECT * FROM comments SEMI JOIN index_titles USING (post_id)),
relevant AS (SELECT * FROM index_comments WHERE isfinite(sp500) AND day IS NOT NULL)"""

COMMENT_TOKENS = f"""
tokens AS (
    SELECT '' AS symbol, day, {IS_TRAINING_DAY} AS trains, label,
           unnest(regexp_extract_all(comment_text, '[0-9a-z]+') || [NULL]) AS word
    FROM relevant)"""

STOCK_COMMENTS = f"""{COMMENTS},
keyword_hits AS (
    SELECT DISTINCT symbol, post_id, lower(keyword) AS keyword
    FROM (SELECT post_id, lower(title) AS title FROM posts WHERE title IS NOT NULL)
    JOIN stock_keywords ON contains(title, lower(keyword))
    WHERE keyword <> '' AND post_id IS NOT NULL),
stock_comments AS (
    SELECT symbol, row_idx, post_id, day, comment_text
    FROM comments JOIN (SELECT DISTINCT symbol, post_id FROM keyword_hits) USING (post_id)
    WHERE day IS NOT NULL),
{price_change_ctes("stock_prices")},
priced_comments AS (
    SELECT s.*, pct_change, label
    FROM stock_comments s JOIN changes c ON s.symbol = c.symbol AND day = trade_date)"""

CURRENT_COMMENTS = """
current_comments AS (
    SELECT *, make_timestamp(created_utc * 1000000) AS posted_at FROM forum_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)"""

MESSAGES = f"""
messages AS (SELECT DISTINCT *, {to_utc("created_at")}::DATE AS day FROM microblog_posts)"""
