"""Per-stock queries in DuckDB SQL."""

from textsignal.plans.inputs_sql import (
    IS_TRAINING_DAY,
    STOCK_COMMENTS,
    STOP_WORDS_SUBQUERY,
    price_change_ctes,
)
from textsignal.plans.naive_bayes_sql import NAIVE_BAYES

_STOCK_TERMS = f"""{STOCK_COMMENTS},
stock_terms AS (
    SELECT * FROM (
        SELECT symbol, day, label, unnest(regexp_extract_all(comment_text, '[0-9a-z_]+')) AS term
        FROM priced_comments)
    WHERE term NOT IN {STOP_WORDS_SUBQUERY})"""
_STOCK_DAY = "{'symbol': symbol, 'day': day} AS doc"

PRICE_LABELS = f"""WITH {price_change_ctes("stock_prices")}
SELECT symbol, trade_date, price, previous_date, previous_price, pct_change, label FROM changes"""

THREAD_MATCHES = f"""WITH {STOCK_COMMENTS}
SELECT symbol, post_id, count(*) AS keywords,
       (SELECT count(*) FROM comments c WHERE c.post_id = h.post_id) AS comments
FROM keyword_hits h GROUP BY symbol, post_id"""

PRICED_COMMENTS = f"WITH {STOCK_COMMENTS} SELECT * FROM priced_comments"

NEXT_TRADING_DAYS = f"""WITH {STOCK_COMMENTS}
SELECT s.symbol, row_idx, day, trade_date, pct_change, label
FROM stock_comments s ASOF LEFT JOIN changes c ON s.symbol = c.symbol AND day <= trade_date"""

STOCK_DAY_TERMS = f"""WITH {_STOCK_TERMS}
SELECT symbol, day, term, count(*) AS occurrences, label FROM stock_terms GROUP BY ALL"""

STOCK_DAY_PREDICTIONS = f"""WITH {_STOCK_TERMS},
docs AS (
    SELECT DISTINCT symbol AS model, {_STOCK_DAY}, label, {IS_TRAINING_DAY} AS trains FROM stock_terms),
uses AS (SELECT {_STOCK_DAY}, term FROM stock_terms), {NAIVE_BAYES}
SELECT doc.symbol, doc.day, label, log_odds, prediction FROM calls"""
