"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    octet_length,
    sha2,
    size,
    transform,
)

from textsignal.llm.boilerplate import remove_boilerplate
from textsignal.llm.decontamination import contamination_report, find_leaks
from textsignal.llm.language_id import identify_languages, learn_profiles
from textsignal.llm.maxscore import quantize_vectors, top_k
from textsignal.llm.near_duplicates import near_duplicate_groups
from textsignal.llm.personal_data import BASE_KINDS, find_personal_data
from textsignal.llm.repeated_spans import remove_repeats
from textsignal.llm.sentence_pieces import SentencePieceTokenizer
from textsignal.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    load_corpus_table,
    resolve_tokenizer_path,
)

__all__ = [
    "repeated_span_removal",
    "nearest_embeddings",
    "personal_data_report",
    "benchmark_contamination",
    "word_pair_duplicates",
    "language_predictions",
    "boilerplate_removal",
    "sentence_piece_round_trip",
]

QUANTIZATION_SCALE = 64
NUM_NEIGHBOURS = 20
QUERY_ID_STEP = 20
FOLDS, HELD_OUT_FOLD = 4, 2


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report counts and hash the remainder."""
    return remove_repeats(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product, excluding itself."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = quantize_vectors(embeddings, "vec_id", "embedding", QUANTIZATION_SCALE)
    queries = vectors.filter(col("id") % QUERY_ID_STEP == 0)
    neighbours = top_k(queries, vectors, NUM_NEIGHBOURS, exclude_own_id=True)
    return neighbours.withColumnRenamed("id", "vec_id")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, with counts and a hash of the spans in ``BASE_KINDS``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    return find_personal_data(load_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different slot values."""
    docs = load_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, load_corpus_table(spark, data_dir, "benchmark"))
    return contamination_report(docs, leaks)


def word_pair_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"), shingle_words=2
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with 25% of documents held out."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    docs = load_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out
    )
    profiles = learn_profiles(docs.filter(~col("held_out")))
    return identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from each document."""
    cleaned = remove_boilerplate(load_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its IDs and decoded text."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    docs = load_corpus_table(spark, data_dir, "documents")
    return tokenizer.encode(docs, with_decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
