"""Exact term and n-gram statistics in DuckDB SQL."""

from textsignal.plans.inputs_sql import COMMENTS, STOP_WORDS_SUBQUERY, correlation


def ngram_ctes(table: str) -> str:
    """Build CTEs ending in ``grams``, which explodes the comments in ``table`` into n-grams.

    Each row is one occurrence of a ``term`` of ``n`` tokens, for ``n`` from 1 to 3.
    """
    return f"""
sentences AS (
    SELECT row_idx, day, sp500, label, unnest(parts) AS sentence,
           generate_subscripts(parts, 1) AS sentence_no
    FROM (SELECT *, regexp_split_to_array(comment_text, '[.!?\\n]') AS parts FROM {table})),
sentence_terms AS (
    SELECT * FROM (
        SELECT * EXCLUDE (sentence, found), unnest(found) AS token,
               generate_subscripts(found, 1) AS token_no
        FROM (SELECT *, regexp_extract_all(sentence, '[0-9a-z_]+') AS found FROM sentences))
    WHERE token NOT IN {STOP_WORDS_SUBQUERY}),
sequences AS (
    SELECT *, token || ' ' || lead(token) OVER w AS pair,
           pair || ' ' || lead(token, 2) OVER w AS triple
    FROM sentence_terms WINDOW w AS (PARTITION BY row_idx, sentence_no ORDER BY token_no)),
grams AS (
    SELECT * FROM (
        SELECT row_idx, day, sp500, label, unnest([1, 2, 3]) AS n,
               unnest([token, pair, triple]) AS term
        FROM sequences)
    WHERE term IS NOT NULL)"""


NGRAM_COUNTS = f"""WITH {COMMENTS}, {ngram_ctes("comments")}
SELECT term AS ngram, n, count(DISTINCT row_idx) AS comments,
       count(*) FILTER (label = 1) AS up_count, count(*) FILTER (label = 0) AS down_count
FROM grams WHERE n > 1 AND isfinite(sp500) GROUP BY ALL HAVING count(DISTINCT row_idx) >= 2"""

TERM_COUNTS_BY_LABEL = f"""WITH {COMMENTS}, {ngram_ctes("comments")}
SELECT label, term, count(*) AS occurrences,
       (sum(count(*)) OVER (PARTITION BY label))::BIGINT AS label_total
FROM grams WHERE n = 1 AND isfinite(sp500) GROUP BY label, term"""

DISTINCT_NGRAMS = f"""WITH {COMMENTS}, {ngram_ctes("comments")}
SELECT n, count(*) AS occurrences, count(DISTINCT term) AS distinct_ngrams FROM grams GROUP BY n"""

TERM_CHANGE_CORRELATIONS = f"""WITH {COMMENTS}, {ngram_ctes("relevant")},
counts AS (SELECT day, sp500, term, count(*) AS uses FROM grams WHERE n = 1 GROUP BY ALL),
lengths AS (SELECT day, sp500, sum(uses) AS length FROM counts GROUP BY ALL),
kept AS (SELECT term, count(*) AS n_documents FROM counts GROUP BY ALL HAVING count(*) >= 2),
rates AS (
    SELECT term, n_documents, sp500, coalesce(uses, 0) / length AS rate
    FROM (SELECT * FROM kept, lengths) LEFT JOIN counts USING (day, sp500, term))
SELECT term, n_documents, {correlation("rate", "sp500")} AS correlation FROM rates GROUP BY ALL"""
