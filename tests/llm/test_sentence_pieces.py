"""Test that encoding deduplicated chunks matches full-text encoding with sentencepiece."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.support import documents, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples
from textsignal.llm.sentence_pieces import SentencePieceTokenizer
from textsignal.llm.tables import SENTENCEPIECE_MODEL_FILE, resolve_tokenizer_path


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SentencePieceTokenizer(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.mark.parametrize("frequent_bytes", [0, 2000, 1 << 24])
def test_ids_and_decoded_texts_match_sentencepiece(
    spark, tokenizer, library, frequent_bytes
):
    rng = random.Random(frequent_bytes)
    fragments = [*"   \n\r\t▁\0\xa0.1é🙂日\uffff\ufffd"]
    fragments += [" " * 17, "the", "ing", "<s>", "<0x0A>", "e\u0301"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 20))) for _ in range(3000)]
    texts += [None, generate_text(200_000, 1), *["x" * 5000] * 3, " " * 5000]
    docs = with_conflicting_columns(
        documents(spark, list(enumerate(texts))), "ids", "key", "chunk"
    )
    encoded = tokenizer.encode(docs, frequent_bytes, with_decoded=True)
    expected = [library.encode(text or "") for text in texts]
    assert collect_sorted_tuples(encoded) == [
        (n, ids, library.decode(ids)) for n, ids in enumerate(expected)
    ]


def test_rows_with_null_or_duplicate_doc_ids_are_encoded_separately(
    spark, tokenizer, library
):
    rows = [
        (None, "no id"),
        (None, "nor this"),
        *[(1, "twice")] * 2,
        (1, "other"),
        (2, None),
    ]
    actual = [
        (row.doc_id, row.ids)
        for row in tokenizer.encode(documents(spark, rows)).collect()
    ]
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, tokenizer, library):
    id_lists = [[], [1, 415, 2], [0], [230, 131], None]
    ids_df = spark.createDataFrame([(ids,) for ids in id_lists], "ids array<int>")
    decoded = [row[0] for row in ids_df.select(tokenizer.decode("ids")).collect()]
    assert decoded == [library.decode(ids or []) for ids in id_lists]


def test_rejects_model_with_pieces_crossing_word_boundary(spark, tmp_path):
    # Deliberately corrupt the model by moving a word boundary marker inside one piece.
    model = resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE).read_bytes()
    (tmp_path / "model").write_bytes(
        model.replace("▁which".encode(), "wh▁ich".encode(), 1)
    )
    with pytest.raises(ValueError, match="cross"):
        SentencePieceTokenizer(spark, tmp_path / "model")


def test_empty_table(spark, tokenizer):
    assert tokenizer.encode(documents(spark, [])).collect() == []
