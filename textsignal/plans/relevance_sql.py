"""DuckDB SQL for selecting index threads and their comments."""

from textsignal.plans.inputs_sql import COMMENTS

KEYWORD_THREADS = f"""WITH {COMMENTS}
SELECT post_id, count(*) AS matching_rows, arg_min(title, row_idx) AS title
FROM index_titles GROUP BY post_id"""

RELEVANT_COMMENTS = f"""WITH {COMMENTS}
SELECT row_idx, post_id, day, comment_text, sp500, label
FROM index_comments WHERE isfinite(sp500)"""

RELEVANT_COMMENT_LABELS = f"SELECT * EXCLUDE (sp500) FROM ({RELEVANT_COMMENTS})"
