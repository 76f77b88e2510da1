"""DuckDB SQL for the nearest-day queries, using brute-force pairwise comparison."""

from textsignal.plans.inputs_sql import (
    COMMENT_TOKENS,
    COMMENTS,
    HEADLINE_TOKENS,
    STORED_HEADLINES,
)
from textsignal.plans.word_scores_sql import GLOBAL_WORD_SCORE_MODEL

_TOKENS = f"{STORED_HEADLINES}, {HEADLINE_TOKENS}"


def day_pairs_ctes(min_counts: str = "50", labelled_rows: str = "tokens") -> str:
    """Build ``vocabulary``, ``sets`` and ranked ``pairs`` CTEs from ``tokens`` per minimum count."""
    return f"""
thresholds AS (SELECT unnest([{min_counts}]) AS min_count),
vocabulary AS (
    SELECT * FROM (
        SELECT word, count(word) AS occurrences FROM tokens WHERE trains AND label = 1 GROUP BY ALL)
    JOIN thresholds ON occurrences >= min_count),
day_labels AS (SELECT symbol, day, min(label) AS day_label FROM {labelled_rows} GROUP BY ALL),
sets AS (
    SELECT min_count, symbol, day, trains, day_label, list(DISTINCT word ORDER BY word) AS words
    FROM tokens JOIN vocabulary USING (word) JOIN day_labels USING (symbol, day)
    WHERE label IS NOT NULL GROUP BY ALL),
similarities AS (
    SELECT min_count, symbol, test.day AS test_day, train.day AS train_day,
           len(list_intersect(test.words, train.words)) AS shared_words,
           len(test.words) + len(train.words) - shared_words AS union_words,
           shared_words / union_words AS jaccard,
           train.day_label AS prediction, test.day_label AS label
    FROM sets test JOIN sets train USING (min_count, symbol)
    WHERE train.trains AND NOT test.trains),
pairs AS (
    SELECT *, jaccard = max(jaccard) OVER w AS is_nearest,
           row_number() OVER (w ORDER BY jaccard DESC, train_day) AS place
    FROM similarities WINDOW w AS (PARTITION BY min_count, symbol, test_day))"""


PAIR_ACCURACY = """
    (SELECT count(*) FROM vocabulary v WHERE v.min_count = t.min_count) AS vocabulary_words,
    count(*) FILTER (place = 1) AS test_days, count(place) AS pairs,
    count(*) FILTER (prediction = label) AS correct, correct / nullif(count(place), 0) AS accuracy
FROM thresholds t LEFT JOIN pairs p ON t.min_count = p.min_count AND is_nearest
GROUP BY t.min_count"""

SET_VOCABULARY = f"""WITH {_TOKENS}, {day_pairs_ctes()}
SELECT word, occurrences, row_number() OVER (ORDER BY word) AS word_index FROM vocabulary"""

DAY_SETS = f"""WITH {_TOKENS}, {day_pairs_ctes()}
SELECT symbol, day, if(trains, 'train', 'test') AS split, len(words) AS set_size,
       array_to_string(words, ' ') AS words
FROM sets"""

SIMILARITY_MATRIX = f"""WITH {_TOKENS}, {day_pairs_ctes()}
SELECT symbol, test_day, train_day, shared_words, union_words, jaccard FROM similarities"""

NEAREST_DAYS = f"""WITH {_TOKENS}, {day_pairs_ctes()}
SELECT symbol, test_day, train_day, jaccard, prediction, label FROM pairs WHERE is_nearest"""

NEIGHBOUR_VOTES = f"""WITH {_TOKENS}, {day_pairs_ctes()}
SELECT symbol, test_day AS day, count(*)::INT AS neighbours,
       (count(*) FILTER (pairs.prediction = 1))::INT AS up_votes, avg(jaccard) AS mean_jaccard,
       (2 * up_votes > neighbours)::INT AS prediction, label
FROM pairs WHERE place <= 5 GROUP BY symbol, test_day, label"""

ACCURACY_BY_THRESHOLD = f"""WITH {_TOKENS}, {day_pairs_ctes("25, 50, 100, 200")}
SELECT t.min_count, {PAIR_ACCURACY}"""

NEAREST_COMMENT_DAYS = f"""WITH {COMMENTS}, {COMMENT_TOKENS},
{day_pairs_ctes(labelled_rows="(SELECT '' AS symbol, day, label FROM relevant)")}
SELECT test_day, train_day, jaccard, prediction, label FROM pairs WHERE is_nearest"""

PREDICTOR_AGREEMENT = f"""WITH {_TOKENS}, {day_pairs_ctes()}, {GLOBAL_WORD_SCORE_MODEL},
verdicts AS (
    SELECT s.symbol, s.prediction = s.label AS by_score, p.prediction = s.label AS by_day
    FROM scored_days s JOIN pairs p ON s.symbol = p.symbol AND day = test_day AND place = 1
    WHERE s.label IN (0, 1))
SELECT symbol, count(*) AS n_days, count(*) FILTER (by_score AND by_day) AS both_right,
       count(*) FILTER (by_score AND NOT by_day) AS only_word_score,
       count(*) FILTER (NOT by_score AND by_day) AS only_nearest_day,
       count(*) FILTER (NOT by_score AND NOT by_day) AS neither_right
FROM verdicts GROUP BY symbol"""
