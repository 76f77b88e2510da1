"""Headline CSV files: one record per line with a date, a label and 25 headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, substring_index, when

from textsignal.functions.dates import leading_date
from textsignal.sources.delimited import DelimitedFormat, LoadTarget, read_records
from textsignal.sources.landing import read_lines, with_empty_files
from textsignal.sources.tables import HEADLINE_COLUMNS, HEADLINE_FIELDS

HEADLINE_FORMAT = DelimitedFormat(
    separator=",",
    header=("Date", "Label", *(name.capitalize() for name in HEADLINE_COLUMNS)),
    fields=("date", "label", *HEADLINE_COLUMNS),
)
LOADED_HEADLINES_SCHEMA = (
    f"file_name string, symbol string, day date, label int, {HEADLINE_FIELDS}"
)

BAD_DATE = "bad_date"
BAD_LABEL = "bad_label"


def parse_headlines(lines: DataFrame, folder: str) -> DataFrame:
    """Parse lines into the ``LOADED_HEADLINES_SCHEMA`` columns plus ``read_records`` metadata.

    The symbol comes from the file's ``symbol=`` tag, falling back to its name up to the first dot.
    """
    day = leading_date("fields.date")
    label = col("fields.label")
    validation_error = when(day.isNull(), BAD_DATE).when(
        ~label.isin("0", "1"), BAD_LABEL
    )
    return read_records(lines, folder, HEADLINE_FORMAT, ["symbol"]).select(
        "file_name",
        coalesce("symbol", substring_index("file_name", ".", 1)).alias("symbol"),
        day.alias("day"),
        label.try_cast("int").alias("label"),
        *(f"fields.{name}" for name in HEADLINE_COLUMNS),
        "path",
        "is_header",
        coalesce("reason", validation_error).alias("reason"),
        "record",
        "n_lines",
    )


def headline_target(spark: SparkSession, output_dir: str) -> LoadTarget:
    """Return the load target for the ``headlines`` table and its quarantine in ``output_dir``."""
    return LoadTarget(spark, f"{output_dir}/headlines", LOADED_HEADLINES_SCHEMA)


def load_headline_files(
    spark: SparkSession, input_dir: str, output_dir: str, list_empty_files: bool = False
) -> DataFrame:
    """Load a folder into ``headline_target`` and return the accepted rows. Reruns are idempotent.

    Zero-byte files are recorded in the quarantine only if ``list_empty_files`` is set.
    """
    lines = read_lines(spark, input_dir)
    target = headline_target(spark, output_dir)
    lines = with_empty_files(lines) if list_empty_files else lines
    target.replace(parse_headlines(lines, input_dir))
    return target.accepted()
