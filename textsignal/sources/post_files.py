"""Post files: forum titles and comments, delimited by yen signs, with multi-line quoted fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, when

from textsignal.core.outputs import overwrite_folder
from textsignal.functions.dates import parse_utc_timestamp
from textsignal.functions.values import parse_decimal, parse_integer
from textsignal.sources.delimited import DelimitedFormat, LoadTarget, read_records
from textsignal.sources.landing import read_lines, with_empty_files
from textsignal.sources.tables import SCHEMAS

POST_FORMAT = DelimitedFormat(
    separator="¥",
    header=("", "ID", "title", "comment", "timestamp", "time_key", "SP500", "TESLA"),
    fields=(
        "row_idx",
        "post_id",
        "title",
        "comment_text",
        "posted_at",
        "time_key",
        "sp500",
        "tesla",
    ),
    multi_line=True,
)
LOADED_POSTS_SCHEMA = f"file_name string, {SCHEMAS['posts']}"

_FIELD_PARSERS = {
    "row_idx": parse_integer,
    "posted_at": parse_utc_timestamp,
    "sp500": parse_decimal,
    "tesla": parse_decimal,
}


def parse_posts(lines: DataFrame, folder: str) -> DataFrame:
    """Parse lines into the ``LOADED_POSTS_SCHEMA`` columns plus ``read_records`` metadata.

    Typed fields must be parseable or empty, and ``row_idx`` is required. Otherwise ``reason`` is
    ``bad_<field>`` for the first invalid field.
    """
    records = (
        read_records(lines, folder, POST_FORMAT).select("*", "fields.*").drop("fields")
    )
    typed_cols = {name: parse(col(name)) for name, parse in _FIELD_PARSERS.items()}
    missing_index_error = when(col("row_idx").isNull(), "bad_row_idx")
    parse_errors = [
        when(col(name).isNotNull() & value.isNull(), f"bad_{name}")
        for name, value in typed_cols.items()
    ]
    return records.withColumns(
        {**typed_cols, "reason": coalesce("reason", missing_index_error, *parse_errors)}
    )


def post_target(spark: SparkSession, output_dir: str) -> LoadTarget:
    """Return the load target for the ``posts`` table and its quarantine in ``output_dir``."""
    return LoadTarget(spark, f"{output_dir}/posts", LOADED_POSTS_SCHEMA)


def load_post_files(
    spark: SparkSession, input_dir: str, output_dir: str, list_empty_files: bool = False
) -> DataFrame:
    """Load a folder into ``post_target`` and return the accepted rows. Reruns are idempotent.

    Zero-byte files are recorded in the quarantine only if ``list_empty_files`` is set.
    """
    lines = read_lines(spark, input_dir)
    target = post_target(spark, output_dir)
    target.replace(
        parse_posts(with_empty_files(lines) if list_empty_files else lines, input_dir)
    )
    return target.accepted()


def write_post_files(posts: DataFrame, path: str) -> None:
    """Export posts with a new unique ``row_idx``, overwriting the folder at ``path``."""
    indexed_posts = posts.withColumn("row_idx", monotonically_increasing_id())
    export_rows = indexed_posts.select(*POST_FORMAT.fields).toDF(*POST_FORMAT.header)
    writer = export_rows.write.options(
        sep=POST_FORMAT.separator,
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd HH:mm:ss",
        timeZone="UTC",
    )
    overwrite_folder(posts.sparkSession, path, writer.csv)
