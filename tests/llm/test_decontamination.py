"""Test that copied and re-parameterised benchmark items are flagged, and near misses are not.

All questions are synthetic test data.
"""

import random

import pytest

from tests.llm.support import (
    documents,
    generate_text,
    generate_words,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from textsignal.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to meet {}, and then {} runs {} {} back. How far did {} go in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Ana", 5, "km", "Ben", "Ana", 2.5, "km", "Ana"
)


def get_contamination_flags(spark, texts, items):
    docs = documents(spark, list(enumerate(texts)))
    leaks = find_leaks(docs, table(spark, "benchmark", list(enumerate(items))))
    return [row[1] for row in collect_sorted_tuples(contamination_report(docs, leaks))]


def test_slots_must_be_filled_consistently(spark):
    cases = {
        ORIGINAL_QUESTION: True,
        ORIGINAL_QUESTION.upper(): True,
        ORIGINAL_QUESTION.lower().replace(" ", " |\n"): True,
        QUESTION_TEMPLATE.format(
            "Zoë", "twelve", "miles", "Kim", "Zoë", "1,200", "miles", "Zoë"
        ): True,
        QUESTION_TEMPLATE.format("Ben", 7, "km", "Ana", "Ben", 7, "km", "Ben"): True,
        QUESTION_TEMPLATE.format(
            "Zoë", 3, "miles", "Kim", "Lou", 4, "miles", "Max"
        ): False,
        QUESTION_TEMPLATE.format(
            "Zoë", 3, "miles", "Zoë", "Zoë", 4, "miles", "Zoë"
        ): False,
        QUESTION_TEMPLATE.format(
            "Zoë", 3, "miles", "Kim", "Zoë", 4, "hours", "Zoë"
        ): False,
        QUESTION_TEMPLATE.format(
            "Zoë", "Kim", "miles", 3, "Zoë", "Lou", "miles", "Zoë"
        ): False,
    }
    texts = [f"{generate_text(30, 1)} {case} {generate_text(30, 2)}" for case in cases]
    assert get_contamination_flags(spark, texts, [ORIGINAL_QUESTION]) == list(
        cases.values()
    )


def test_variants_in_one_document_are_matched_independently(spark):
    name_pairs = [("Al", "Bo"), ("Cy", "Di")]
    variants = [
        QUESTION_TEMPLATE.format(a, 1, "m", b, a, 2, "m", a) for a, b in name_pairs
    ]
    assert get_contamination_flags(
        spark, [" ".join(variants)], [ORIGINAL_QUESTION]
    ) == [True]


def test_short_and_slot_only_items(spark):
    items = [
        "name the longest river known",
        "too short to tell",
        "1 1 2 3 5 8 13 21 34 55",
    ]
    texts = [*items, "name the longest river", "known", "7 7 9 8 6 5 4 3 2 1"]
    assert get_contamination_flags(spark, texts, items) == [
        True,
        False,
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("setting", [None, "no_broadcasts"])
def test_verbatim_overlaps_match_brute_force(spark, request, setting):
    if setting:
        request.getfixturevalue(setting)
    rng = random.Random(5)
    items = [generate_words(40, seed) for seed in range(10)]
    rows, expected = [], []
    for doc_id in range(200):
        item_id = rng.randrange(10)
        start = rng.randrange(20)
        n_words = rng.randint(0, 20)
        excerpt = " ".join(items[item_id][start : start + n_words])
        rows.append(
            (doc_id, f"{generate_text(50, 100 + doc_id)} quote {excerpt} unquote")
        )
        if n_words >= 13:
            expected.append((doc_id, item_id, 40, n_words, n_words))
    benchmark = table(
        spark, "benchmark", [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    assert (
        collect_sorted_tuples(find_leaks(documents(spark, rows), benchmark)) == expected
    )


def test_edge_case_rows(spark):
    other_text = generate_text(15, 9)
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(100_000, 3)} {ORIGINAL_QUESTION}"),
        (None, ORIGINAL_QUESTION),
    ]
    docs = documents(spark, [*rows, (4, other_text), (4, other_text)])
    docs = with_conflicting_columns(docs, "key", "values", "item_id", "contaminated")
    items = [
        (8, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (7, ORIGINAL_QUESTION),
        (9, None),
        (10, ""),
        (None, other_text),
    ]
    leaks = find_leaks(docs, table(spark, "benchmark", items))
    assert [
        row[:5] for row in collect_sorted_tuples(contamination_report(docs, leaks))
    ] == [
        (None, True, 1, 7, 21),
        (1, False, 0, None, 0),
        (2, False, 0, None, 0),
        (3, True, 1, 7, 21),
        (4, True, 1, None, 15),
        (4, True, 1, None, 15),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(docs, leaks)
    ) == collect_sorted_tuples(docs.filter("doc_id in (1, 2)"))


def test_empty_tables(spark):
    assert get_contamination_flags(spark, [ORIGINAL_QUESTION], []) == [False]
    assert get_contamination_flags(spark, [], [ORIGINAL_QUESTION]) == []
