"""Incremental token counts match a full recompute, even with duplicate or failed batches."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import (
    col,
    length,
    lit,
    raise_error,
    regexp_count,
    zeroifnull,
)
from tokenizers import Tokenizer

from tests.llm.support import documents, generate_text, with_conflicting_columns
from textsignal.llm.tables import resolve_tokenizer_path
from textsignal.llm.token_counts import (
    DELETE,
    INSERT,
    REVISE,
    TokenCountStore,
    make_bpe_token_counter,
)

CHANGE_SCHEMA = "change string, doc_id bigint, source string, lang string, text string"
TOKENIZERS = {
    "characters": lambda text: zeroifnull(length(text)),
    "words": lambda text: zeroifnull(regexp_count(text, lit(r"\S+"))),
}


def totals(store):
    return {tuple(row[:3]): list(row[3:]) for row in store.totals().collect()}


def compute_expected_counts(corpus):
    counts = defaultdict(lambda: [0, 0, 0])
    for source, lang, text in corpus:
        text = text or ""
        for tokenizer_name, n_tokens in (
            ("characters", len(text)),
            ("words", len(text.split())),
        ):
            for metric_idx, value in enumerate((1, n_tokens, len(text.encode()))):
                counts[source, lang, tokenizer_name][metric_idx] += value
    return dict(counts)


def test_totals_match_full_recompute_after_random_changes(spark, tmp_path):
    rng, corpus = random.Random(1), {}
    for batch_id in range(4):
        rows = []
        for doc_id in rng.sample(range(30), 20):
            change_type = rng.choice([INSERT, REVISE, DELETE])
            text = rng.choice(
                [None, "", generate_text(rng.randint(1, 9), rng.random())]
            )
            corpus[doc_id] = (
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                text,
            )
            rows.append((change_type, doc_id, *corpus[doc_id]))
            if change_type == DELETE:
                del corpus[doc_id]
        store = TokenCountStore(spark, str(tmp_path), TOKENIZERS)
        assert store.commit(
            spark.createDataFrame(rows + rows[:3], CHANGE_SCHEMA), batch_id
        )
        assert not store.commit(spark.createDataFrame(rows, CHANGE_SCHEMA), 0)
        assert totals(store) == compute_expected_counts(corpus.values())


def test_failed_batch_leaves_totals_unchanged_and_can_be_retried(spark, tmp_path):
    store = TokenCountStore(spark, str(tmp_path), TOKENIZERS)
    changes_df = spark.createDataFrame(
        [(INSERT, 1, "a", "en", "one two")], CHANGE_SCHEMA
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(
            changes_df.withColumn("text", raise_error("lost").cast("string")), "first"
        )
    assert totals(store) == {}
    assert store.commit(changes_df, "first")
    assert totals(store) == compute_expected_counts([("a", "en", "one two")])


def test_commit_handles_empty_batches_conflicts_and_nulls(spark, tmp_path):
    store = TokenCountStore(spark, str(tmp_path), TOKENIZERS)
    rows = [
        (None, 1, "a", "en", "short"),
        (INSERT, 1, "a", "en", "the longer one"),
        (INSERT, 2, "a", "en", "deleted at once"),
        (DELETE, 2, None, None, None),
        (INSERT, None, "a", "en", "no id"),
        (DELETE, None, "a", "en", "no id"),
    ]
    store.commit(spark.createDataFrame([], CHANGE_SCHEMA), 0)
    store.commit(
        with_conflicting_columns(
            spark.createDataFrame(rows, CHANGE_SCHEMA), "n_tokens"
        ),
        1,
    )
    assert totals(store) == compute_expected_counts(
        [("a", "en", "the longer one"), ("a", "en", "no id")]
    )


def test_bpe_counts_match_huggingface_tokenizers(spark):
    texts = [
        "",
        "It's  a\n\n test <|endoftext|>",
        "日本語 🙂",
        generate_text(50_000, 1),
        None,
    ]
    hf_tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    hf_tokenizer.encode_special_tokens = True
    count_tokens = make_bpe_token_counter(
        spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    rows = (
        documents(spark, list(enumerate(texts)))
        .select(count_tokens(col("text")))
        .collect()
    )
    expected = [
        len(hf_tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert [row[0] for row in rows] == expected


def test_bpe_counter_handles_long_single_character_runs(spark):
    count_tokens = make_bpe_token_counter(
        spark, resolve_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    df = documents(spark, [(1, " " * 1_500_000), (2, "a" * 1_500_000)])
    assert [row[0] for row in df.select(count_tokens(col("text"))).collect()] == [
        1_500_000,
        375_000,
    ]
