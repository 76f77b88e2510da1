"""DuckDB SQL for closed-form naive Bayes."""

from textsignal.plans.corpus_sql import DOCUMENT_TERMS, without_punctuation
from textsignal.plans.inputs_sql import (
    COMMENTS,
    CURRENT_COMMENTS,
    EPOCH_DAY,
    IS_TRAINING_DAY,
    STOP_WORDS_SUBQUERY,
)
from textsignal.plans.terms_sql import ngram_ctes


def settled(log_odds: str) -> str:
    """Return SQL that sets log odds to 0 when their absolute value is at most 1e-9."""
    return f"if(abs({log_odds}) <= 1e-9, 0, {log_odds})"


# Requires ``docs(model, doc, label, trains)`` and one ``uses(doc, term)`` row per term occurrence.
NAIVE_BAYES = f"""
features AS (
    SELECT model, term, count(*) FILTER (label = 1) AS pos, count(*) FILTER (label = 0) AS neg
    FROM docs JOIN uses USING (doc) WHERE trains GROUP BY ALL HAVING count(DISTINCT doc) >= 2),
likelihoods AS (
    SELECT *, ln((pos + 1) / (sum(pos + 1) OVER w)) AS log_pos,
           ln((neg + 1) / (sum(neg + 1) OVER w)) AS log_neg, log_pos - log_neg AS weight
    FROM features WINDOW w AS (PARTITION BY model)),
priors AS (
    SELECT model, ln((sum(label) + 1) / (count(*) + 2)) AS prior_pos,
           ln((sum(1 - label) + 1) / (count(*) + 2)) AS prior_neg, prior_pos - prior_neg AS prior
    FROM docs SEMI JOIN features USING (model)
    WHERE trains GROUP BY model HAVING min(label) < max(label)),
calls AS (
    SELECT doc, label, {settled("coalesce(sum(weight), 0) + prior")} AS log_odds,
           (log_odds > 0)::INT AS prediction
    FROM docs JOIN priors USING (model)
    LEFT JOIN uses USING (doc) LEFT JOIN likelihoods USING (model, term)
    WHERE NOT trains GROUP BY doc, label, prior)"""

_DOCUMENT_KEY = "{'day': day, 'sp500': sp500} AS doc"

DAILY_MODEL = f"""{DOCUMENT_TERMS},
docs AS (SELECT 0 AS model, {_DOCUMENT_KEY}, label, trains, day FROM documents),
uses AS (SELECT {_DOCUMENT_KEY}, term FROM document_terms), {NAIVE_BAYES}"""

MODEL_PARAMETERS = f"""WITH {DAILY_MODEL}
SELECT unnest([0, 1]) AS label, term, unnest([neg, pos]) AS occurrences,
       unnest([log_neg, log_pos]) AS log_probability, unnest([prior_neg, prior_pos]) AS log_prior
FROM likelihoods JOIN priors USING (model)"""

DAY_PREDICTIONS = f"""WITH {DAILY_MODEL}
SELECT doc.day, doc.sp500, label, log_odds, 1 / (1 + exp(-log_odds)) AS probability, prediction
FROM calls"""

# Fold 3 is the test set, scored by the model fitted on all three training folds.
HELD_OUT_PREDICTIONS = f"""{DAILY_MODEL},
folded AS (
    SELECT *, if(trains, ({EPOCH_DAY} % 3 + 3) % 3, 3) AS fold
    FROM docs SEMI JOIN priors USING (model)),
trials AS (
    SELECT held_out, unnest([0.2, 0.4, 0.6, 0.8, 1.0, 1.5, 2.0])::DOUBLE AS smoothing
    FROM range(4) AS t(held_out)),
fold_counts AS (
    SELECT held_out, term, count(*) FILTER (label = 1 AND fold <> held_out) AS ups,
           count(*) FILTER (label = 0 AND fold <> held_out) AS downs
    FROM folded JOIN uses USING (doc) SEMI JOIN features USING (term), range(4) AS t(held_out)
    WHERE trains GROUP BY ALL),
fold_weights AS (
    SELECT held_out AS fold, smoothing, term,
           ln((ups + smoothing) / (sum(ups) OVER w + smoothing * count(*) OVER w))
           - ln((downs + smoothing) / (sum(downs) OVER w + smoothing * count(*) OVER w)) AS weight
    FROM fold_counts JOIN trials USING (held_out) WINDOW w AS (PARTITION BY held_out, smoothing)),
fold_priors AS (
    SELECT held_out AS fold, smoothing,
           ln((count(*) FILTER (label = 1 AND folded.fold <> held_out) + smoothing)
              / (count(*) FILTER (label = 0 AND folded.fold <> held_out) + smoothing)) AS prior
    FROM folded, trials WHERE trains GROUP BY held_out, smoothing),
held_out_calls AS (
    SELECT smoothing, fold, label, (coalesce(sum(weight), 0) + prior > 1e-9)::INT AS prediction
    FROM folded JOIN fold_priors USING (fold)
    LEFT JOIN uses USING (doc) LEFT JOIN fold_weights USING (fold, smoothing, term)
    GROUP BY smoothing, fold, doc, label, prior),
fold_aucs AS (
    SELECT smoothing, fold,
           (avg(prediction) FILTER (label = 1) + avg(1 - prediction) FILTER (label = 0)) / 2 AS auc
    FROM held_out_calls GROUP BY ALL),
smoothings AS (
    SELECT smoothing, avg(auc) FILTER (fold < 3) AS cv_auc,
           row_number() OVER (ORDER BY round(cv_auc, 9) DESC NULLS LAST, smoothing) = 1 AS best,
           max(auc) FILTER (fold = 3) AS refit_auc
    FROM fold_aucs GROUP BY smoothing)"""

SMOOTHING_SEARCH = f"""WITH {HELD_OUT_PREDICTIONS}
SELECT smoothing, cv_auc, best, CASE WHEN best THEN refit_auc END AS test_auc FROM smoothings"""

NGRAM_DAY_PREDICTIONS = f"""WITH {COMMENTS}, {ngram_ctes("relevant")},
docs AS (SELECT DISTINCT 0 AS model, {_DOCUMENT_KEY}, label, {IS_TRAINING_DAY} AS trains FROM relevant),
uses AS (SELECT {_DOCUMENT_KEY}, term FROM grams WHERE n <= 2), {NAIVE_BAYES}
SELECT doc.day, doc.sp500, label, log_odds, prediction FROM calls"""

COMMENT_PREDICTIONS = f"""WITH {COMMENTS},
docs AS (
    SELECT 0 AS model, row_idx AS doc, label, {IS_TRAINING_DAY} AS trains, comment_text
    FROM comments WHERE day IS NOT NULL AND isfinite(sp500)),
uses AS (
    SELECT * FROM (
        SELECT doc, unnest(regexp_extract_all(comment_text, '[0-9a-z_]+')) AS term FROM docs)
    WHERE term NOT IN {STOP_WORDS_SUBQUERY}), {NAIVE_BAYES}
SELECT doc AS row_idx, label, log_odds, prediction FROM calls"""

# Unnest each body's terms, appending a null so that a body with no terms still produces a row.
BODY_TERMS = f"unnest(regexp_extract_all({without_punctuation('lower(body)')}, '[0-9a-z]+') || [NULL])"

FORUM_COMMENT_SCORES = f"""WITH {DAILY_MODEL}, {CURRENT_COMMENTS}
SELECT comment_id, post_id, count(weight) AS known_terms,
       {settled("coalesce(sum(weight), 0) + prior")} AS log_odds, (log_odds > 0)::INT AS prediction
FROM (SELECT comment_id, post_id, {BODY_TERMS} AS term FROM current_comments WHERE body IS NOT NULL)
LEFT JOIN likelihoods USING (term), priors
GROUP BY comment_id, post_id, prior"""
