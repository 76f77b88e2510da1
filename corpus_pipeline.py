"""Corpus pipeline that cleans raw documents in four stages and encodes them as SentencePiece ids.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from textsignal.core.storage import materialize
from textsignal.llm.boilerplate import remove_boilerplate
from textsignal.llm.decontamination import drop_contaminated, find_leaks
from textsignal.llm.language_id import filter_identified_languages, learn_profiles
from textsignal.llm.near_duplicates import drop_near_duplicates
from textsignal.llm.sentence_pieces import SentencePieceTokenizer
from textsignal.llm.tables import (
    SENTENCEPIECE_MODEL_FILE,
    load_corpus_table,
    resolve_tokenizer_path,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Profiles are trained on all documents with a ``lang``. Unlabelled documents are filtered
    by the same criteria.
    """
    return filter_identified_languages(docs, learn_profiles(docs))


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in ten or more sources, and drop documents left blank as a result.

    ``n_chars`` is recomputed when the text changes. Documents that were already null or blank
    are kept.
    """
    nested_df = docs.select("doc_id", "text", "source", struct("*").alias("doc"))
    cleaned_df = remove_boilerplate(nested_df)
    is_changed = col("n_removed") > 0
    n_chars = when(is_changed, length("text")).otherwise(col("doc.n_chars"))
    updated_doc = (
        col("doc").withField("text", col("text")).withField("n_chars", n_chars)
    )
    filtered_df = cleaned_df.filter(~is_changed | col("text").rlike(r"\S"))
    return filtered_df.select(updated_doc.alias("doc")).select("doc.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ``doc_id`` in each group.

    Uses five-word shingles and a similarity threshold of 0.8. Documents with no words or a
    null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table. Null texts are kept."""
    return drop_contaminated(
        docs, find_leaks(docs, load_corpus_table(spark, sf_dir, "benchmark"))
    )


def encode_sentence_pieces(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return ``doc_id, ids, n_tokens`` and the decoded ``text``. Null text yields no token ids."""
    tokenizer = SentencePieceTokenizer(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )
    encoded = tokenizer.encode(docs, with_decoded=True).withColumnRenamed(
        "decoded", "text"
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("bigint").alias("n_tokens"), "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared storage."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
