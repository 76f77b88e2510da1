"""Test language filtering, and check predictions against a reference out-of-place distance."""

import random
import string
from collections import Counter

import pytest

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples
from textsignal.llm.language_id import (
    identify_languages,
    filter_identified_languages,
    learn_profiles,
)

SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ne su".split(),
    "bb": "th er ing wh é".split(),
    "cc": "да но ри".split(),
}
LABELLED_DOCS = [
    (n, generate_text(60, n, SYLLABLES_BY_LANGUAGE[lang]), lang)
    for n, lang in enumerate(list(SYLLABLES_BY_LANGUAGE) * 4)
]


def build_reference_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split():
            padded = f" {word} "
            for n in (1, 2, 3):
                counts.update(
                    padded[start : start + n] for start in range(len(padded) - n + 1)
                )
    del counts[" "]
    top_ngrams = sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]
    return {ngram: rank for rank, ngram in enumerate(top_ngrams)}


def test_predictions_and_scores_match_brute_force(spark):
    all_syllables = sum(SYLLABLES_BY_LANGUAGE.values(), [])
    texts = [
        generate_text(n, n, all_syllables).title() + ", 42!"
        for n in [*range(1, 30), 120_000]
    ]
    profiles = learn_profiles(documents(spark, LABELLED_DOCS), 40)
    predictions = identify_languages(
        documents(spark, list(enumerate(texts))), profiles, 25, 40
    ).collect()
    ref_profiles = {
        name: build_reference_profile(
            [t for _, t, label in LABELLED_DOCS if label == name], 40
        )
        for name in SYLLABLES_BY_LANGUAGE
    }
    for row in predictions:
        doc_profile = build_reference_profile([row.text], 25)
        distance, lang = min(
            (
                sum(
                    abs(profile[g] - rank) if g in profile else 40
                    for g, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, profile in ref_profiles.items()
        )
        assert (row.lang_pred, row.score) == (
            lang,
            pytest.approx(1 - distance / (40 * len(doc_profile))),
        )


def test_edge_case_rows(spark):
    train_rows = [
        (1, "same words", "zz"),
        (2, "same words", "yy"),
        (3, None, "xx"),
        (4, "kalo", None),
    ]
    profiles = learn_profiles(
        with_conflicting_columns(documents(spark, train_rows), "ngram", "count")
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 🙂"),
        (None, "same words"),
        (5, "日本"),
        (5, "日本"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "lang_pred", "score")
    actual = [
        (row.lang_pred, row.score)
        for row in identify_languages(docs, profiles).collect()
    ]
    assert actual == [("und", 0.0)] * 3 + [("yy", 1.0), ("yy", 0.0), ("yy", 0.0)]


def test_keeps_only_known_languages(spark):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase + " ", k=900))
    valid_rows = [*LABELLED_DOCS, (20, "Kalo.", None)]
    docs = documents(
        spark, [*valid_rows, (21, noise), (22, "日本語の文"), (23, "$$$"), (24, None)]
    )
    docs = with_conflicting_columns(docs, "score", "others")
    filtered_df = filter_identified_languages(docs, learn_profiles(docs))
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs.filter("doc_id <= 20")
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "kalo", "aa")])
    assert (
        identify_languages(single_doc_df, learn_profiles(empty_df)).first().lang_pred
        == "und"
    )
    assert identify_languages(empty_df, learn_profiles(single_doc_df)).collect() == []
