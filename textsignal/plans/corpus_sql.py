"""DuckDB SQL for the daily documents and their features, using each document's full text."""

from textsignal.plans.inputs_sql import (
    COMMENTS,
    IS_TRAINING_DAY,
    POLARITY,
    STOP_WORDS_SUBQUERY,
)


def without_punctuation(text_expr: str) -> str:
    """Return SQL that strips ASCII punctuation except backticks; ``!`` and ``"`` become spaces."""
    return f"""regexp_replace(translate({text_expr}, '!"', '  '), '[^[:^punct:]`]', '', 'g')"""


DOCUMENTS = f"""{COMMENTS},
documents AS (
    SELECT day, sp500, label, count(*) AS comments, {IS_TRAINING_DAY} AS trains,
           {without_punctuation("string_agg(comment_text, '' ORDER BY row_idx, original)")} AS text
    FROM relevant GROUP BY day, sp500, label)"""

DOCUMENT_TERMS = f"""{DOCUMENTS},
document_terms AS (
    SELECT * FROM (
        SELECT day, sp500, label, trains, unnest(regexp_extract_all(text, '[0-9a-z]+')) AS term
        FROM documents)
    WHERE term NOT IN {STOP_WORDS_SUBQUERY})"""

_VOCABULARY = f"""{DOCUMENT_TERMS},
vocabulary AS (
    SELECT term, count(DISTINCT (day, sp500)) AS n_documents, count(*) AS occurrences,
           row_number() OVER (ORDER BY count(*) DESC, term) - 1 AS term_index
    FROM document_terms WHERE trains GROUP BY term HAVING n_documents >= 2)"""

DAILY_DOCUMENTS = (
    f"WITH {DOCUMENTS} SELECT day, sp500, label, comments, text FROM documents"
)

DOCUMENTS_OF_ONE_DAY = f"""WITH {DOCUMENTS}
SELECT day, sp500, comments, text FROM documents WHERE day = DATE '2022-05-04'"""

TERM_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

VECTOR_ENTRIES = f"""WITH {_VOCABULARY}
SELECT day, sp500, term, if(trains, 'train', 'test') AS split, count(*) AS occurrences, term_index
FROM document_terms JOIN vocabulary USING (term) GROUP BY ALL"""

ASSEMBLED_FEATURES = f"""WITH {_VOCABULARY}, {POLARITY},
moods AS (
    SELECT day, sp500, count(*) FILTER (positive) AS positive_words,
           count(*) FILTER (negative) AS negative_words
    FROM (SELECT day, sp500, unnest(regexp_extract_all(lower(original), '[0-9a-z]+')) AS word
          FROM relevant)
    JOIN polarity USING (word) GROUP BY day, sp500)
SELECT day, sp500, 'term' AS kind, term AS feature, if(trains, 'train', 'test') AS split, label,
       count(*)::DOUBLE AS value, term_index AS feature_index
FROM document_terms JOIN vocabulary USING (term) GROUP BY ALL
UNION ALL
SELECT day, sp500, 'extra', unnest(['comments', 'positive_words', 'negative_words']),
       if(trains, 'train', 'test'), label,
       unnest([comments, coalesce(positive_words, 0), coalesce(negative_words, 0)]),
       (SELECT count(*) FROM vocabulary) + unnest([0, 1, 2])
FROM documents LEFT JOIN moods USING (day, sp500)"""
