"""The word-score queries in DuckDB SQL."""

from textsignal.plans.inputs_sql import (
    COMMENT_TOKENS,
    COMMENTS,
    HEADLINE_TOKENS,
    STORED_HEADLINES,
)

_TOKENS = f"{STORED_HEADLINES}, {HEADLINE_TOKENS}"

# Expects a ``cases`` CTE: tokens with a ``model`` key and that model's ``min_total`` and ``bound``.
_MODELS = """
counts AS (
    SELECT model, min_total, bound, word,
           count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
    FROM cases WHERE trains AND word IS NOT NULL GROUP BY ALL HAVING pos + neg > min_total),
scores AS (
    SELECT *,
           greatest(100::DOUBLE * pos / nullif(sum(pos) OVER w, 0), 1e-7) AS pos_share,
           greatest(100::DOUBLE * neg / nullif(sum(neg) OVER w, 0), 1e-7) AS neg_share,
           least(greatest(ln(pos_share / neg_share), -bound), bound) AS score
    FROM counts WINDOW w AS (PARTITION BY model, min_total, bound)),
scored_days AS (
    SELECT model, min_total, bound, symbol, day, min(label) AS label,
           coalesce(sum(score), 0) AS total_score, (total_score > 0)::INT AS prediction,
           coalesce((min(label) = 1) = (total_score > 0), false) AS correct
    FROM cases LEFT JOIN scores USING (model, min_total, bound, word)
    WHERE NOT trains GROUP BY model, min_total, bound, symbol, day),
model_sizes AS (SELECT model, min_total, bound, count(*) AS words FROM scores GROUP BY ALL),
model_results AS (
    SELECT model, min_total, bound, count(*) AS days, count(*) FILTER (correct) AS hits
    FROM scored_days GROUP BY ALL)"""

_ACCURACY = """coalesce(words, 0) AS scored_words, coalesce(days, 0) AS test_days,
       coalesce(hits, 0) AS correct, hits / days AS accuracy"""
_DEFAULTS = "100 AS min_total, 0.5::DOUBLE AS bound"

GLOBAL_WORD_SCORE_MODEL = (
    f"cases AS (SELECT *, 0 AS model, {_DEFAULTS} FROM tokens), {_MODELS}"
)

SELECT_WORD_SCORE_ACCURACY = f"""
SELECT {_ACCURACY}
FROM (SELECT 0 AS model)
LEFT JOIN model_sizes USING (model) LEFT JOIN model_results USING (model)"""

DAY_WORD_COUNTS = f"""WITH {_TOKENS}
SELECT symbol, day, word, count(*) AS occurrences FROM tokens GROUP BY ALL"""

WORD_SCORES = f"""WITH {_TOKENS}, {GLOBAL_WORD_SCORE_MODEL}
SELECT word, pos, neg, pos_share, neg_share, score FROM scores"""

TOP_WORDS = f"""WITH {_TOKENS}, {GLOBAL_WORD_SCORE_MODEL}
SELECT ranking,
       row_number() OVER (
           PARTITION BY ranking
           ORDER BY CASE ranking WHEN 'frequent' THEN -(pos + neg) WHEN 'up' THEN -round(score, 9)
                                 ELSE round(score, 9) END, word)::INT AS place,
       word, pos + neg AS total, score
FROM (SELECT *, unnest(['frequent', 'up', 'down']) AS ranking FROM scores)
QUALIFY place <= 10"""

DAY_PREDICTIONS = f"""WITH {_TOKENS}, {GLOBAL_WORD_SCORE_MODEL}
SELECT symbol, day, label, total_score, prediction, correct FROM scored_days"""

DAY_EXPLANATIONS = f"""WITH {_TOKENS}, {GLOBAL_WORD_SCORE_MODEL}
SELECT symbol, day,
       row_number() OVER (
           PARTITION BY symbol, day ORDER BY round(abs(count(*) * score), 9) DESC, word
       )::INT AS place,
       word, count(*) AS occurrences, count(*) * score AS contribution
FROM tokens JOIN scores USING (word) WHERE NOT trains
GROUP BY symbol, day, word, score QUALIFY place <= 5"""

AREAS_UNDER_ROC = f"""WITH {_TOKENS}, {GLOBAL_WORD_SCORE_MODEL}
SELECT count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn,
       (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS hard_auc,
       (SELECT avg((sign(round(up.total_score, 9) - round(down.total_score, 9)) + 1) / 2)
        FROM scored_days up JOIN scored_days down ON up.label = 1 AND down.label = 0) AS score_auc
FROM scored_days"""

ACCURACY_BY_SYMBOL = f"""WITH {_TOKENS},
cases AS (SELECT *, symbol AS model, {_DEFAULTS} FROM tokens), {_MODELS}
SELECT model AS symbol, {_ACCURACY}, coalesce(accuracy > 0.5, false) AS passed
FROM (SELECT DISTINCT symbol AS model FROM daily_headlines)
LEFT JOIN model_sizes USING (model) LEFT JOIN model_results USING (model)"""

ACCURACY_BY_SETTING = f"""WITH {_TOKENS},
settings AS (
    SELECT 0 AS model, min_total, unnest([0.25, 0.5, 1.0])::DOUBLE AS bound
    FROM unnest([25, 50, 100, 200]) AS t(min_total)),
cases AS (SELECT * FROM tokens, settings), {_MODELS}
SELECT min_total, bound AS score_bound, {_ACCURACY}
FROM settings
LEFT JOIN model_sizes USING (min_total, bound) LEFT JOIN model_results USING (min_total, bound)"""

ACCURACY_BY_MONTH = f"""WITH {_TOKENS},
months AS (SELECT DISTINCT date_trunc('month', day)::DATE AS model FROM tokens),
cases AS (
    SELECT symbol, day, day < model AS trains, label, word, model, {_DEFAULTS}
    FROM tokens JOIN months ON date_trunc('month', day) <= model), {_MODELS}
SELECT model AS month_start, {_ACCURACY}
FROM model_results LEFT JOIN model_sizes USING (model)"""

COMMENT_DAY_PREDICTIONS = f"""WITH {COMMENTS}, {COMMENT_TOKENS}, {GLOBAL_WORD_SCORE_MODEL}
SELECT day, label, total_score, prediction FROM scored_days"""
