"""Build daily documents by concatenating relevant comments in order, per day and index change.

By default there is no separator, so the last word of one comment merges with the first word of the
next. Pass a single space as ``separator`` to preserve word boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    lit,
    regexp_extract_all,
    regexp_replace,
    shiftright,
    sort_array,
    spark_partition_id,
    split,
    struct,
)

from textsignal.core.joins import union_all
from textsignal.core.ordering import with_monotonic_id
from textsignal.core.word_lists import WordCollection
from textsignal.functions.splits import split_by_cycle
from textsignal.functions.text import (
    WORD_BREAK,
    WORD_CHARACTER,
    strip_punctuation,
    words,
)
from textsignal.operators.bag_of_words import BagOfWords

DOCUMENT_KEYS = ("day", "sp500")
CHUNK_KEYS = (*DOCUMENT_KEYS, "chunk")

# A stored chunk holds a document's comments from a range of 2**CHUNK_BITS row indices.
CHUNK_BITS = 14

# Adjacent comments are concatenated in buckets of 2**20 row indices, then 2**40, then per document.
RUN_BITS = (20, 40)

_DOCUMENT_COLUMNS = (*DOCUMENT_KEYS, "label")


def with_unique_order(posts: DataFrame) -> DataFrame:
    """Reassign ``row_idx`` so it is unique across input files, breaking ties by comment text."""
    # The last sort key is only a salt, so exact duplicates can span several range partitions.
    salted = posts.withColumn("_copy", spark_partition_id())
    return with_monotonic_id(
        salted, ["row_idx", "comment_text", "_copy"], "row_idx"
    ).drop("_copy")


def with_chunk(comments: DataFrame) -> DataFrame:
    """Add a ``chunk`` column identifying each comment's chunk within its document."""
    return comments.withColumn("chunk", shiftright("row_idx", CHUNK_BITS))


def document_chunks(comments: DataFrame, separator: str = "") -> DataFrame:
    """Aggregate comments into ``day, sp500, label, chunk, comments, text`` rows.

    Expects lower-cased comments with unique ``row_idx``. A document is the ordered concatenation
    of its chunks. Documents are stored in this form because a chunk holds at most
    ``2**CHUNK_BITS`` comments, regardless of daily volume.
    """
    chunk = shiftright("position", CHUNK_BITS).alias("chunk")
    chunks = _clean_comments(comments).groupBy(*_DOCUMENT_COLUMNS, chunk)
    return chunks.agg(
        count("*").alias("comments"), _concat_in_order(separator).alias("text")
    )


def concat_chunks(chunks: DataFrame, separator: str = "") -> DataFrame:
    """Concatenate ``document_chunks`` output into ``day, sp500, label, comments, text`` rows.

    Each document becomes a single value, which Spark limits to 2 GB. This output is meant for
    inspection; the models use ``build_document_bag``, which has no such limit.
    """
    documents = chunks.withColumnRenamed("chunk", "position").groupBy(
        *_DOCUMENT_COLUMNS
    )
    return documents.agg(
        F.sum("comments").alias("comments"), _concat_in_order(separator).alias("text")
    )


def build_daily_documents(comments: DataFrame, separator: str = "") -> DataFrame:
    """Concatenate comments into daily documents. See ``concat_chunks`` for the output schema."""
    return concat_chunks(document_chunks(comments, separator), separator)


def build_document_bag(
    comments: DataFrame, stop_words: WordCollection, separator: str = ""
) -> BagOfWords:
    """Count the words in ``build_daily_documents`` output without materialising the documents.

    Words inside a comment are counted map-side. Only its two boundary fragments, which may merge
    with adjacent comments, are shuffled. Each bucket of fragments is concatenated into a short text
    and processed the same way, so group size is bounded by bucket size regardless of daily volume.
    """
    segments = _clean_comments(comments).withColumn(
        "text", concat("text", lit(separator))
    )
    term_dfs = []
    for bits, previous_bits in zip(RUN_BITS, (0, *RUN_BITS)):
        term_dfs.append(
            segments.select(*_DOCUMENT_COLUMNS, _extract_inner_words().alias("terms"))
        )
        bucket = shiftright("position", bits - previous_bits).alias("run")
        concatenated = (
            _extract_boundary_fragments(segments)
            .groupBy(*_DOCUMENT_COLUMNS, bucket)
            .agg(_concat_in_order().alias("text"))
        )
        segments = concatenated.withColumnRenamed("run", "position")
    term_dfs.append(
        segments.select(*_DOCUMENT_COLUMNS, _extract_inner_words().alias("terms"))
    )

    boundary_words = array_remove(split(_concat_in_order(), " "), "")
    boundary_terms_df = (
        _extract_boundary_fragments(segments)
        .groupBy(*_DOCUMENT_COLUMNS)
        .agg(boundary_words.alias("terms"))
    )
    all_terms_df = union_all([*term_dfs, boundary_terms_df]).withColumn(
        "split", split_by_cycle("day")
    )
    return BagOfWords.count(
        stop_words.remove(all_terms_df, "terms", "terms"), DOCUMENT_KEYS, "terms"
    )


def tokenize_comments(comments: DataFrame) -> DataFrame:
    """Return ``day, split, label, word`` per token, for the word-score and nearest-day predictors.

    Unlike in daily documents, punctuation separates words and words never merge across comments.
    A comment with no words produces one row with a null word, so its day and label still count.
    """
    word = explode_outer(words("comment_text")).alias("word")
    return comments.select("day", split_by_cycle("day").alias("split"), "label", word)


def _clean_comments(comments: DataFrame) -> DataFrame:
    return comments.select(
        *_DOCUMENT_COLUMNS,
        col("row_idx").alias("position"),
        strip_punctuation("comment_text").alias("text"),
    )


def _concat_in_order(separator: str = "") -> Column:
    segments = sort_array(collect_list(struct("position", "text")))
    return concat_ws(separator, segments["text"])


def _extract_inner_words() -> Column:
    """Extract the words of ``text`` that have a word break on both sides."""
    return regexp_extract_all("text", lit(rf"{WORD_BREAK}({WORD_CHARACTER}++)(?!\z)"))


def _extract_boundary_fragments(segments: DataFrame) -> DataFrame:
    """Replace everything from the first to the last word break in ``text`` with a single space."""
    inner_pattern = f"(?s){WORD_BREAK}(.*{WORD_BREAK})?"
    return segments.withColumn("text", regexp_replace("text", inner_pattern, " "))
