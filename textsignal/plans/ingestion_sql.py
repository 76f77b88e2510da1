"""DuckDB SQL for ingesting files and raw collections into structured tables."""

from textsignal.plans.inputs_sql import (
    CURRENT_COMMENTS,
    MESSAGES,
    price_change_ctes,
    to_utc,
    try_parse_date,
    try_parse_timestamp,
)
from textsignal.sources.tables import HEADLINE_COLUMNS


def parse_file_records(
    table: str, separator: str, header: str, record_pattern: str, unquoted_pattern: str
) -> str:
    """Build CTEs ``headed`` (valid-header files) and ``records`` (fields ``f``, null if malformed)."""
    field_pattern = f'("(?:[^"]|"")*"|{unquoted_pattern})'
    return f"""
pieces AS (
    SELECT file_name, unnest(found) AS record, generate_subscripts(found, 1) AS record_no
    FROM (SELECT file_name, [piece FOR piece IN regexp_extract_all(
              replace(regexp_replace(content, '^\\x{{FEFF}}', ''), chr(13) || chr(10), chr(10)),
              '{record_pattern}') IF piece <> ''] AS found
          FROM {table})),
headed AS (SELECT file_name FROM pieces WHERE record_no = 1 AND record = '{header}'),
records AS (
    SELECT file_name, record,
           CASE WHEN regexp_full_match(
                         record, '{field_pattern}({separator}{field_pattern}){{{header.count(separator)}}}')
           THEN [nullif(if(v[1] = '"', replace(v[2:-2], '""', '"'), v), '')
                 FOR v IN regexp_extract_all(record || '{separator}', '{field_pattern}{separator}', 1)]
           END AS f
    FROM pieces JOIN headed USING (file_name) WHERE record_no > 1)"""


def _parse_number(text_expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text_expr}, '{pattern}') THEN try_cast({text_expr} AS DOUBLE) END"


_HEADLINE_HEADER = ",".join(
    name.capitalize() for name in ("date", "label", *HEADLINE_COLUMNS)
)
_TOP_FIELDS = ", ".join(
    f"f[{idx}] AS {name}" for idx, name in enumerate(HEADLINE_COLUMNS, 3)
)
_POST_HEADER = "¥ID¥title¥comment¥timestamp¥time_key¥SP500¥TESLA"
_LINE_PATTERN = r"[^\n]+"
_OPEN_QUOTED_PATTERN = '"(?:[^"]|"")*'
_UNQUOTED_PATTERN = r'(?:[^"¥\n][^¥\n]*)?'
_COMPLETE_FIELD_PATTERN = f'(?:{_OPEN_QUOTED_PATTERN}")?{_UNQUOTED_PATTERN}'
_UNCLOSED_QUOTE_PATTERN = rf"(?:{_COMPLETE_FIELD_PATTERN}¥)*{_OPEN_QUOTED_PATTERN}\z"
_POST_RECORD_PATTERN = rf"{_UNCLOSED_QUOTE_PATTERN}|{_COMPLETE_FIELD_PATTERN}(?:¥{_COMPLETE_FIELD_PATTERN})*"
_HEADLINE_FILES = parse_file_records(
    "headline_files", ",", _HEADLINE_HEADER, _LINE_PATTERN, '[^",]*'
)
_POST_FILES = parse_file_records(
    "post_files", "¥", _POST_HEADER, _POST_RECORD_PATTERN, _UNQUOTED_PATTERN
)

HEADLINE_RECORDS = f"""{_HEADLINE_FILES},
judged AS (
    SELECT *, {try_parse_date("f[1][:10]")} AS day,
           CASE WHEN f IS NULL THEN 'malformed' WHEN day IS NULL THEN 'bad_date'
                WHEN f[2] NOT IN ('0', '1') THEN 'bad_label' ELSE 'accepted' END AS outcome
    FROM records),
loaded_headlines AS (
    SELECT file_name, symbol, day, f[2]::INT AS label, {_TOP_FIELDS}
    FROM judged JOIN headline_files USING (file_name) WHERE outcome = 'accepted')"""

POST_RECORDS = f"""{_POST_FILES},
judged AS (
    SELECT file_name, try_cast(regexp_extract(f[1], '^[+-]?[0-9]+$') AS BIGINT) AS row_idx,
           f[2] AS post_id, f[3] AS title, f[4] AS comment_text,
           {try_parse_timestamp("f[5]")} AS posted_at, f[6] AS time_key,
           {_parse_number("f[7]")} AS sp500, {_parse_number("f[8]")} AS tesla,
           CASE WHEN regexp_full_match(record, '{_UNCLOSED_QUOTE_PATTERN}') THEN 'unclosed_quote'
                WHEN f IS NULL THEN 'malformed' WHEN row_idx IS NULL THEN 'bad_row_idx'
                WHEN f[5] IS NOT NULL AND posted_at IS NULL THEN 'bad_posted_at'
                WHEN f[7] IS NOT NULL AND isfinite(sp500) IS NOT TRUE THEN 'bad_sp500'
                WHEN f[8] IS NOT NULL AND isfinite(tesla) IS NOT TRUE THEN 'bad_tesla'
                ELSE 'accepted' END AS outcome
    FROM records)"""

LOADED_HEADLINES = f"WITH {HEADLINE_RECORDS} SELECT * FROM loaded_headlines"

LOADED_POSTS = f"""WITH {POST_RECORDS}
SELECT * EXCLUDE (outcome) FROM judged WHERE outcome = 'accepted'"""

_FORUM_ITEMS = f"""{CURRENT_COMMENTS},
forum_items AS (
    SELECT 'thread' AS kind, post_id AS item_id, post_id, title, NULL AS comment_text,
           make_timestamp(created_utc * 1000000) AS posted_at
    FROM forum_threads QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY fetched_at DESC) = 1
    UNION ALL SELECT 'comment', comment_id, post_id, NULL, body, posted_at FROM current_comments)"""

FORUM_POSTS = f"""WITH {_FORUM_ITEMS}, {price_change_ctes("index_prices")}
SELECT i.*, strftime(posted_at, '%Y-%m-%d') AS time_key,
       s.pct_change AS sp500, t.pct_change AS tesla
FROM forum_items i
LEFT JOIN changes s ON s.symbol = 'SP500' AND s.trade_date = posted_at::DATE
LEFT JOIN changes t ON t.symbol = 'TESLA' AND t.trade_date = posted_at::DATE"""

SOCIAL_ITEMS = f"""WITH {_FORUM_ITEMS}, {MESSAGES}
SELECT kind AS source, item_id, CASE WHEN kind = 'comment' THEN post_id END AS parent_id,
       coalesce(title, comment_text) AS text, posted_at
FROM forum_items
UNION ALL
SELECT 'microblog', message_id::VARCHAR, reply_to_id::VARCHAR, body, {to_utc("created_at")}
FROM messages"""

_CONVERSATIONS = f"""RECURSIVE {MESSAGES},
rooted AS (
    SELECT message_id, message_id AS root_id, 0 AS depth FROM messages WHERE reply_to_id IS NULL
    UNION ALL
    SELECT reply.message_id, root_id, depth + 1
    FROM messages reply JOIN rooted ON reply.reply_to_id = rooted.message_id)"""

CONVERSATION_ROOTS = f"""WITH {_CONVERSATIONS}
SELECT message_id, root_id, depth FROM messages LEFT JOIN rooted USING (message_id)"""

INDEX_MESSAGES = f"""WITH {_CONVERSATIONS}, {price_change_ctes("index_prices")}
SELECT m.message_id, root_id, m.day, lower(m.body) AS comment_text, pct_change AS sp500, label
FROM messages m JOIN rooted USING (message_id) JOIN messages root ON root.message_id = root_id
JOIN changes ON symbol = 'SP500' AND trade_date = m.day
WHERE m.body IS NOT NULL AND regexp_matches(lower(root.body), 's&?p500')"""
