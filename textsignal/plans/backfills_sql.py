"""DuckDB reference queries that fully recompute the expected state of the incremental stores."""

from textsignal.plans.ingestion_sql import HEADLINE_RECORDS
from textsignal.plans.inputs_sql import (
    HEADLINE_TOKENS,
    STORED_HEADLINES,
    HEADLINE_COLUMNS_SQL,
    price_change_ctes,
)

LATEST_HEADLINES = f"""WITH {STORED_HEADLINES}, {HEADLINE_RECORDS}
SELECT symbol, day, file_name, label, {HEADLINE_COLUMNS_SQL}
FROM (SELECT * FROM headlines
      UNION ALL BY NAME
      SELECT h.*, landed_at FROM loaded_headlines h JOIN headline_files USING (file_name))
QUALIFY rank() OVER (
    PARTITION BY symbol, day ORDER BY landed_at DESC NULLS LAST, file_name DESC) = 1"""

TRAINING_WORD_COUNTS = f"""WITH {STORED_HEADLINES}, {HEADLINE_TOKENS}
SELECT word, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg,
       count(*) AS total
FROM tokens WHERE trains AND label IN (0, 1) GROUP BY word"""

CURRENT_PRICES = f"""WITH {price_change_ctes("stock_prices")}
SELECT symbol, trade_date, price, fetched_at, pct_change, label FROM prices"""
