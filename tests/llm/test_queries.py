"""Test the full-table queries and the corpus pipeline on sample and edge-case data."""

import hashlib
import zlib
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.llm.support import documents, generate_text, table, with_conflicting_columns
from tests.llm.test_personal_data import find_spans_by_regex
from tests.llm.test_repeated_spans import brute_force_remove_repeats
from tests.support import assert_same_records, records, collect_sorted_tuples
from textsignal.core.storage import materialize
from textsignal.llm import queries, queries_sql
from textsignal.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    SCHEMAS,
    resolve_tokenizer_path,
)
from textsignal.sources.tables import table_path

SQL_BY_QUERY = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.word_pair_duplicates: queries_sql.WORD_PAIR_DUPLICATES,
    queries.boilerplate_removal: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
}


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id").to_pylist()
    )


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
            )
        result = connection.execute(SQL_BY_QUERY[query])
        column_names = [column[0] for column in result.description]
        expected = [dict(zip(column_names, row)) for row in result.fetchall()]
    assert_same_records(records(query(spark, sample_dir)), expected)


def test_repeated_span_digests(spark, sample_dir, docs):
    expected = brute_force_remove_repeats(
        [(doc["doc_id"], doc["text"]) for doc in docs], 50
    )
    assert collect_sorted_tuples(queries.repeated_span_removal(spark, sample_dir)) == [
        (doc_id, n_bytes, n_bytes - len(kept_bytes), len(spans), sha256(kept_bytes))
        for doc_id, (n_bytes, spans, kept_bytes) in expected.items()
    ]


def test_personal_data_digests(spark, sample_dir, docs):
    for doc, row in zip(
        docs,
        collect_sorted_tuples(queries.personal_data_report(spark, sample_dir)),
        strict=True,
    ):
        spans = find_spans_by_regex(doc["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [serialized.count(kind) for kind in ("email", "ip", "card", "phone")]
        assert row[:6] == (doc["doc_id"], *counts, sha256(serialized)) and row[
            6
        ].startswith(serialized)


def test_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir, docs
):
    items = pq.read_table(table_path(sample_dir, "benchmark"))["text"].to_pylist()
    expected_flags = [
        any(item.upper() in doc["text"].upper() for item in items) for doc in docs
    ]
    assert [
        row[1]
        for row in collect_sorted_tuples(
            queries.benchmark_contamination(spark, sample_dir)
        )
    ] == expected_flags
    assert any(expected_flags)


def test_language_prediction_accuracy_on_holdout_set(spark, sample_dir, docs):
    rows = collect_sorted_tuples(queries.language_predictions(spark, sample_dir))
    assert [row[1] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2 for doc in docs
    ]
    assert mean(row[2] == doc["lang"] for doc, row in zip(docs, rows) if row[1]) > 0.98


def test_sentence_piece_digests(spark, sample_dir, docs):
    processor = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )
    assert collect_sorted_tuples(
        queries.sentence_piece_round_trip(spark, sample_dir)
    ) == [
        (
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc, ids in zip(docs, processor.encode([doc["text"] for doc in docs]))
    ]


def test_each_pipeline_stage_produces_expected_rows(spark, tmp_path):
    question = generate_text(20, 100)
    footer = generate_text(6, 101)
    clean_texts = {n: generate_text(50_000 if n == 0 else 200, n) for n in range(12)}
    rows = [
        (n, f"{text}\n{footer}", "aa", f"site {n}", 1)
        for n, text in clean_texts.items()
    ]
    rows += [
        (20, "12 + 3", "aa"),
        (21, None, "aa"),
        (22, ""),
        (23, footer, "aa", "site 0"),
        (24, f"{clean_texts[3]} kalo", "aa"),
        (25, f"{generate_text(90, 25)} {question}"),
        (None, "kalo mine"),
        *[(26, "sutari vope")] * 2,
    ]
    table(spark, "benchmark", [(1, question)]).write.parquet(
        table_path(tmp_path, "benchmark")
    )
    docs = with_conflicting_columns(
        documents(spark, rows), "doc", "score", "n_removed", "kept", "ids"
    )
    columns, dropped_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        dropped_df = stage_input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids.append([doc_id for (doc_id,) in collect_sorted_tuples(dropped_df)])
    assert dropped_ids == [[20, 21, 22], [23], [24], [25], []]
    assert stage_input_df.filter("doc_id = 1").first().n_chars == len(clean_texts[1])
    expected = [(None, "kalo mine"), *clean_texts.items(), *[(26, "sutari vope")] * 2]
    assert collect_sorted_tuples(docs.select("doc_id", "text")) == expected


def test_pipeline_runs_on_empty_tables(spark, tmp_path):
    for name in ("documents", "benchmark"):
        table(spark, name, []).write.parquet(table_path(tmp_path, name))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
