"""Strict parsing of delimited text with RFC 4180 quoting.

Spark's CSV source repairs broken quoting silently, stops at the character U+FFFF, cannot reject a
single file for its header, and reads a multi-line file in one task. This module reads lines as
splittable text, assembles them into records, and uses one regex to split and validate the fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    get,
    length,
    lit,
    regexp_extract_all,
    struct,
    substring,
    when,
)
from pyspark.sql.types import StructType

from textsignal.core.outputs import overwrite_folder
from textsignal.core.store import BatchId, Table
from textsignal.sources.blocks import EMPTY_FILE, HEADER, assemble_records
from textsignal.sources.landing import resolve_hashed_tags

# Rejection reason for a record with the wrong number of fields or invalid quoting.
MALFORMED = "malformed"

_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_QUARANTINE_SCHEMA = "reason string, record string, n_lines bigint"


@dataclass(frozen=True)
class DelimitedFormat:
    """A delimited file format with a required ``header`` and output column names in ``fields``.

    With ``multi_line``, quoted fields may contain line breaks, and a quote that does not start a
    field is treated as literal text. Otherwise such a quote makes the record malformed.
    """

    separator: str
    header: tuple[str, ...]
    fields: tuple[str, ...]
    multi_line: bool = False

    def ends_in_quotes(self, line: Column) -> Column:
        """Check whether a record's first line ends inside a quoted field."""
        if not self.multi_line:
            return lit(False)
        field_pattern = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^\{self.separator}]*+\{self.separator}'
        return line.contains('"') & line.rlike(
            rf'\A(?:{field_pattern})*+"{_QUOTED_TEXT_PATTERN}\z'
        )

    def raw_fields(self, record: Column) -> Column:
        """Split a record into fields, keeping quotes and stopping at the first malformed field."""
        unquoted_pattern = (
            rf'(?!")[^\{self.separator}]*+'
            if self.multi_line
            else rf'[^"\{self.separator}]*+'
        )
        field_pattern = (
            rf'\G("{_QUOTED_TEXT_PATTERN}"|{unquoted_pattern})\{self.separator}'
        )
        return regexp_extract_all(
            concat(record, lit(self.separator)), lit(field_pattern)
        )

    def is_well_formed(self, record: Column, raw_fields: Column) -> Column:
        """Check that ``raw_fields`` has the expected length and covers the entire record."""
        is_fully_parsed = array_join(raw_fields, self.separator) == record
        return (array_size(raw_fields) == len(self.fields)) & is_fully_parsed


def read_records(
    lines: DataFrame,
    folder: str,
    file_format: DelimitedFormat,
    tags: Sequence[str] = (),
) -> DataFrame:
    """Parse lines into ``path, file_name, tags..., is_header, reason, record, n_lines, fields``.

    Each file produces one row whose ``reason`` is in ``FILE_STATUSES``, plus one row per record if
    its header is valid. ``fields`` is a struct of strings, populated only when ``reason`` is null.
    Empty fields are null.
    """
    line, tags = col("line"), ["file_name", *tags]
    stays_open = file_format.ends_in_quotes(concat(lit('"'), line))
    flagged_lines = lines.withColumns(
        {"opens": file_format.ends_in_quotes(line), "stays_open": stays_open}
    )
    records = assemble_records(
        flagged_lines, file_format.separator.join(file_format.header), tags
    )

    record = col("record")
    fault = col("fault")
    raw_fields = col("raw")
    # Wrap the split in a generator so it runs once, however many filters and fields reference it.
    split_expr = explode(array(when(fault.isNull(), file_format.raw_fields(record))))
    reason = coalesce(
        fault, when(~file_format.is_well_formed(record, raw_fields), MALFORMED)
    )
    fields = struct(
        [
            _unquote(get(raw_fields, idx)).alias(name)
            for idx, name in enumerate(file_format.fields)
        ]
    )
    return (
        resolve_hashed_tags(records, folder, tags)
        .filter((record != "") | (fault == EMPTY_FILE))
        .withColumn("raw", split_expr)
        .withColumns({"is_header": fault.eqNullSafe(HEADER), "reason": reason})
        .withColumn("fields", when(col("reason").isNull(), fields))
        .drop("raw", "fault")
    )


class LoadTarget:
    """A sink for parsed records: a typed table for accepted rows and a quarantine for rejects.

    These are the ``outcome=accepted`` and ``outcome=quarantined`` partitions of one Parquet table,
    so the files are parsed once and both outputs are always published together.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._columns = StructType.fromDDL(schema).fieldNames()
        outcome = when(col("reason").isNull(), "accepted").otherwise("quarantined")
        self._partition = ("outcome", outcome)
        self.table = Table(
            spark, path, f"{schema}, {_QUARANTINE_SCHEMA}", partition=self._partition
        )

    def replace(self, records: DataFrame) -> None:
        """Overwrite the table with a full load of a folder's records."""
        writer = (
            self._to_store(records)
            .withColumn(*self._partition)
            .write.partitionBy("outcome")
        )
        overwrite_folder(self.table.spark, self.table.path, writer.parquet)

    def append(self, records: DataFrame, batch_id: BatchId) -> None:
        """Append a batch of records idempotently: replaying a batch adds no rows."""
        self.table.append(self._to_store(records), batch_id)

    def accepted(self) -> DataFrame:
        """Return the accepted rows with the declared schema."""
        return self.table.read().filter(col("reason").isNull()).select(self._columns)

    def quarantined(self) -> DataFrame:
        """Return ``file_name, reason, record, n_lines`` for each rejected record or file."""
        rejected = self.table.read().filter(col("reason").isNotNull())
        return rejected.select("file_name", "reason", "record", "n_lines")

    def _to_store(self, records: DataFrame) -> DataFrame:
        reason = col("reason")
        rejected_text = when(reason.isNotNull(), col("record")).alias("record")
        return records.filter(~col("is_header")).select(
            *self._columns, reason, rejected_text, "n_lines"
        )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
