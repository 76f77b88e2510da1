"""Token totals by source, language and tokenizer version, maintained from signed deltas.

Each batch of changes is converted to deltas that retract the stored counts of each changed
document and insert its new counts. Deltas are additive, so a batch tokenises only its own texts,
and the totals are the sum of the per-batch rollups.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from textsignal.core.storage import materialize
from textsignal.core.store import BatchId, Table
from textsignal.llm import arrays

INSERT = "insert"
REVISE = "revise"
DELETE = "delete"

# Pre-tokenization regex used by common byte-level BPE vocabularies. Long whitespace runs are matched
# in fixed-size blocks, which gives the same splits without overflowing the regex engine's stack.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)

_GROUP_COLUMNS = ["source", "lang", "tokenizer"]
_METRIC_COLUMNS = ["n_docs", "n_tokens", "n_bytes"]
_SCHEMA = (
    "is_total boolean, doc_id bigint, source string, lang string, tokenizer string, "
    "n_docs bigint, n_tokens bigint, n_bytes bigint"
)


def make_bpe_token_counter(
    spark: SparkSession, ranks_file: str | Path, pattern: str = SPLIT_PATTERN
) -> Callable[[Column], Column]:
    """Build a UDF that counts the tokens in a text column using a ``.tiktoken`` rank file.

    Special tokens are encoded as ordinary text, and null text has zero tokens.
    """
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = spark.sparkContext.broadcast(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )

    def make_kernel() -> Callable[[pa.Array], pa.Array]:
        encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={}
        )
        return lambda texts: pa.array(
            [len(encoding.encode_ordinary(text)) for text in arrays.strings(texts)],
            pa.int64(),
        )

    return arrays.make_text_udf(make_kernel, "bigint")


class TokenCountStore:
    """Stores token totals and the per-document counts needed to compute deltas.

    ``tokenizers`` maps each version name to a function that counts the tokens in a text column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tokenizers: Mapping[str, Callable[[Column], Column]],
    ):
        self._tokenizers = dict(tokenizers)
        self._table = Table(spark, path, _SCHEMA, merge=_aggregate_deltas)

    def commit(self, changes: DataFrame, batch_id: BatchId) -> bool:
        """Apply ``change, doc_id, source, lang, text`` rows and return whether the batch was new.

        Deltas and totals are written atomically, and an already committed batch id is skipped, so
        retries and redeliveries are idempotent.

        ``delete`` removes a document if it exists. Any other ``change``, including null, upserts
        the document's counts. If a batch has several rows for one document, a delete takes
        precedence, followed by the longest text. A null text counts as a document with zero tokens,
        and a null source or language forms its own group. A row with a null ``doc_id`` is counted
        but cannot be updated or deleted. Other columns are ignored, and an empty batch leaves the
        counts unchanged.
        """
        if self._table.has(batch_id):
            return False
        doc_counts = materialize(self._counted(changes))
        deltas = _aggregate_deltas(
            _to_insert_deltas(doc_counts).unionByName(self._retractions(doc_counts))
        )
        rollup_cols = {"is_total": lit(True), "doc_id": lit(None).cast("bigint")}
        self._table.append(
            deltas.union(_aggregate_deltas(deltas.withColumns(rollup_cols))), batch_id
        )
        return True

    def totals(self) -> DataFrame:
        """Return ``source, lang, tokenizer, n_docs, n_tokens, n_bytes`` for each non-empty group."""
        return (
            self._table.read()
            .filter("is_total")
            .select(*_GROUP_COLUMNS, *_METRIC_COLUMNS)
        )

    def _counted(self, changes: DataFrame) -> DataFrame:
        """Replace each text with its byte and token counts to avoid shuffling the text."""
        is_delete = col("change").eqNullSafe(DELETE)
        text = when(~is_delete, col("text"))
        counts = [
            struct(
                lit(name).alias("tokenizer"),
                count_tokens(text).cast("bigint").alias("n_tokens"),
            )
            for name, count_tokens in self._tokenizers.items()
        ]
        return changes.select(
            col("doc_id").cast("bigint"),
            is_delete.alias("is_delete"),
            zeroifnull(octet_length(text)).cast("bigint").alias("n_bytes"),
            "source",
            "lang",
            array(counts).alias("counts"),
        )

    def _retractions(self, doc_counts: DataFrame) -> DataFrame:
        """Negate the stored deltas of the changed documents, scanning only their ``doc_id`` range."""
        min_id, max_id = doc_counts.agg(F.min("doc_id"), F.max("doc_id")).first()
        stored = self._table.stored_rows().filter(
            col("doc_id").between(lit(min_id), lit(max_id))
        )
        prior_deltas = stored.join(
            doc_counts.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        return prior_deltas.withColumns({name: -col(name) for name in _METRIC_COLUMNS})


def _to_insert_deltas(doc_counts: DataFrame) -> DataFrame:
    has_id = col("doc_id").isNotNull()
    max_row = F.max(struct(doc_counts.drop("doc_id").columns)).alias("winner")
    deduped = (
        doc_counts.filter(has_id)
        .groupBy("doc_id")
        .agg(max_row)
        .select("doc_id", "winner.*")
    )
    upserts = deduped.union(doc_counts.filter(~has_id)).filter(~col("is_delete"))
    deltas = upserts.select("doc_id", "source", "lang", "n_bytes", inline("counts"))
    return deltas.withColumns({"is_total": lit(False), "n_docs": lit(1).cast("bigint")})


def _aggregate_deltas(entries: DataFrame) -> DataFrame:
    """Sum the deltas by key and drop rows whose metrics all net to zero."""
    sum_exprs = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    net_deltas = entries.groupBy("is_total", "doc_id", *_GROUP_COLUMNS).agg(*sum_exprs)
    return net_deltas.filter(greatest(*map(F.abs, _METRIC_COLUMNS)) > 0)
