"""Data quality reports in DuckDB SQL."""

from textsignal.plans.ingestion_sql import HEADLINE_RECORDS, POST_RECORDS
from textsignal.plans.inputs_sql import (
    HEADLINE_TOKENS,
    STORED_HEADLINES,
    price_change_ctes,
    to_utc,
    try_parse_date,
    try_parse_timestamp,
)

HEADLINE_FILE_REPORT = f"""WITH {HEADLINE_RECORDS}
SELECT file_name, file_name IN (SELECT file_name FROM headed) AS header_ok,
       count(outcome) AS records, count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'bad_date') AS bad_date,
       count(*) FILTER (outcome = 'bad_label') AS bad_label,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       accepted > 0 AND accepted = count(outcome) AS passed
FROM headline_files LEFT JOIN judged USING (file_name) GROUP BY file_name"""

POST_FILE_REPORT = f"""WITH {POST_RECORDS}
SELECT file_name, outcome, count(*) AS n_rows FROM judged GROUP BY ALL
UNION ALL
SELECT file_name, if(file_name IN (SELECT file_name FROM pieces), 'bad_header', 'empty_file'), 1
FROM post_files ANTI JOIN headed USING (file_name)"""

POST_COLUMN_TYPES = f"""WITH {POST_RECORDS},
kinds AS (
    SELECT file_name, column_no,
           CASE WHEN v IS NULL THEN 'empty'
                WHEN regexp_full_match(v, '-?[0-9]{{1,18}}') THEN 'integer'
                WHEN regexp_full_match(v, '-?[0-9]+[.][0-9]+') THEN 'decimal'
                WHEN {try_parse_timestamp("v")} IS NOT NULL THEN 'timestamp'
                WHEN {try_parse_date("v")} IS NOT NULL THEN 'date' ELSE 'other' END AS kind
    FROM (SELECT file_name, unnest(f) AS v, generate_subscripts(f, 1) AS column_no FROM records))
SELECT file_name, column_no::INT AS column_no, count(*) FILTER (kind = 'empty') AS n_empty,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'timestamp') AS n_timestamp,
       count(*) FILTER (kind = 'date') AS n_date, count(*) FILTER (kind = 'other') AS n_other,
       CASE string_agg(DISTINCT kind, ' ' ORDER BY kind) FILTER (kind <> 'empty')
           WHEN 'integer' THEN 'bigint' WHEN 'decimal' THEN 'double'
           WHEN 'decimal integer' THEN 'double' WHEN 'timestamp' THEN 'timestamp'
           WHEN 'date' THEN 'date' ELSE 'string' END AS inferred_type
FROM kinds GROUP BY file_name, column_no"""

POST_DAY_REPORT = f"""
SELECT {to_utc("posted_at")}::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (comment_text IS NULL) AS no_comment,
       count(*) FILTER (sp500 IS NULL OR NOT isfinite(sp500)) AS no_change,
       count(*) FILTER (post_id IS NULL OR titles = 0) AS untitled,
       count(DISTINCT sp500) FILTER (isfinite(sp500)) AS change_values,
       count(DISTINCT sp500 > 0) FILTER (isfinite(sp500)) = 2 AS label_conflict
FROM (SELECT *, count(title) OVER (PARTITION BY post_id) AS titles FROM posts) GROUP BY 1"""

LABEL_AUDIT = f"""WITH {price_change_ctes("stock_prices")},
verdicts AS (
    SELECT h.symbol,
           CASE WHEN day IS NULL THEN 'bad_date'
                WHEN h.label IS NULL OR h.label NOT IN (0, 1) THEN 'bad_label'
                WHEN c.label IS NULL THEN 'no_price'
                WHEN c.label = h.label THEN 'agreeing' ELSE 'disagreeing' END AS verdict
    FROM (SELECT symbol, label, {try_parse_date("news_date[:10]")} AS day FROM daily_headlines) h
    LEFT JOIN changes c ON h.symbol = c.symbol AND day = trade_date)
SELECT symbol, count(*) AS n_rows, count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'bad_label') AS bad_label,
       count(*) FILTER (verdict = 'no_price') AS no_price,
       count(*) FILTER (verdict = 'agreeing') AS agreeing,
       count(*) FILTER (verdict = 'disagreeing') AS disagreeing
FROM verdicts GROUP BY symbol"""

SPLIT_BALANCE = f"""WITH {STORED_HEADLINES}, {HEADLINE_TOKENS}
SELECT symbol, if(trains, 'train', 'test') AS split, min(day) AS first_day, max(day) AS last_day,
       count(*) AS n_days, count(*) FILTER (label = 1) AS up_days,
       count(*) FILTER (label = 0) AS down_days, sum(uses)::BIGINT AS words
FROM (SELECT symbol, day, trains, min(label) AS label, count(*) AS uses FROM tokens GROUP BY ALL)
GROUP BY symbol, trains"""
