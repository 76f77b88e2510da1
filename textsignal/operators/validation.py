"""Data quality reports on records that would otherwise be silently dropped or mislabelled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode,
    when,
)

from textsignal.core.joins import lookup_join
from textsignal.functions.dates import (
    leading_date,
    parse_date,
    parse_utc_timestamp,
    utc_day,
)
from textsignal.functions.values import all_not_null, is_finite, sum_if
from textsignal.operators.headlines import DAY_KEYS, extract_headline_words
from textsignal.operators.prices import compute_daily_changes
from textsignal.sources.blocks import FILE_STATUSES
from textsignal.sources.delimited import MALFORMED
from textsignal.sources.headline_files import BAD_DATE, BAD_LABEL

VALUE_KINDS = ("empty", "integer", "decimal", "timestamp", "date", "other")


def headline_file_report(parsed: DataFrame) -> DataFrame:
    """Report header validity and record counts by outcome per file from ``parse_headlines``."""
    reason = col("reason")
    is_record = reason.isNull() | ~reason.isin(*FILE_STATUSES)
    record_count = count_if(is_record)
    accepted_count = count_if(reason.isNull())
    report = parsed.groupBy("path", "file_name").agg(
        bool_or("is_header").alias("header_ok"),
        record_count.alias("records"),
        *(
            count_if(reason == error).alias(error)
            for error in (MALFORMED, BAD_DATE, BAD_LABEL)
        ),
        accepted_count.alias("accepted"),
        ((accepted_count > 0) & (accepted_count == record_count)).alias("passed"),
    )
    return report.drop("path")


def build_outcome_report(parsed: DataFrame) -> DataFrame:
    """Return ``file_name, outcome, n_rows``, where the outcome is "accepted" or a rejection reason.

    A file-level rejection counts as one row, as does everything after an unclosed quote.
    """
    outcome = coalesce("reason", lit("accepted")).alias("outcome")
    outcomes = parsed.filter(~col("is_header")).select("path", "file_name", outcome)
    return (
        outcomes.groupBy(outcomes.columns).agg(count("*").alias("n_rows")).drop("path")
    )


def build_column_type_report(records: DataFrame) -> DataFrame:
    """Count values by kind and infer a data type for each file and column from ``read_records``."""
    value = col("value")
    kind = (
        when(value.isNull(), "empty")
        .when(value.rlike(r"\A-?[0-9]{1,18}\z"), "integer")
        .when(value.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "decimal")
        .when(parse_utc_timestamp(value).isNotNull(), "timestamp")
        .when(parse_date(value).isNotNull(), "date")
        .otherwise("other")
    )
    counts = (
        records.filter(col("reason").isNull())
        .select("path", "file_name", posexplode(array("fields.*")).alias("at", "value"))
        .select(
            "path", "file_name", (col("at") + 1).alias("column_no"), kind.alias("kind")
        )
        .groupBy("path", "file_name", "column_no")
        .agg(
            *(count_if(col("kind") == name).alias(f"n_{name}") for name in VALUE_KINDS)
        )
    )

    def count_values(*kinds: str) -> Column:
        return sum(col(f"n_{name}") for name in kinds)

    non_empty_count = count_values(*VALUE_KINDS) - count_values("empty")
    inferred_type = (
        when(non_empty_count == 0, "string")
        .when(non_empty_count == count_values("integer"), "bigint")
        .when(non_empty_count == count_values("integer", "decimal"), "double")
        .when(non_empty_count == count_values("timestamp"), "timestamp")
        .when(non_empty_count == count_values("date"), "date")
        .otherwise("string")
    )
    return counts.withColumn("inferred_type", inferred_type).drop("path")


def post_day_report(posts: DataFrame) -> DataFrame:
    """Count each day's rows that are unusable for training, and flag conflicting index changes."""
    titled_post_ids = (
        posts.filter(all_not_null("post_id", "title")).select("post_id").distinct()
    )
    change = col("change")
    rows = posts.select(
        "post_id",
        utc_day("posted_at").alias("day"),
        when(is_finite(col("sp500")), col("sp500")).alias("change"),
        col("comment_text").isNull().alias("no_comment"),
    )
    flagged = lookup_join(
        rows, titled_post_ids.withColumn("titled", lit(True)), ["post_id"], "left"
    )
    return flagged.groupBy("day").agg(
        count("*").alias("n_rows"),
        count_if("no_comment").alias("no_comment"),
        count_if(change.isNull()).alias("no_change"),
        count_if(col("titled").isNull()).alias("untitled"),
        count_distinct(change).alias("change_values"),
        ((count_if(change > 0) > 0) & (count_if(change <= 0) > 0)).alias(
            "label_conflict"
        ),
    )


def audit_labels(daily_headlines: DataFrame, stock_prices: DataFrame) -> DataFrame:
    """Count headline labels per symbol that match the prices, mismatch or cannot be verified."""
    label_counts = daily_headlines.groupBy(
        "symbol",
        leading_date("news_date").alias("day"),
        col("label").alias("delivered"),
    ).count()
    status = (
        when(col("day").isNull(), "bad_date")
        .when(col("delivered").isNull() | ~col("delivered").isin(0, 1), "bad_label")
        .when(col("label").isNull(), "no_price")
        .when(col("label") == col("delivered"), "agreeing")
        .otherwise("disagreeing")
    )
    statuses = ("bad_date", "bad_label", "no_price", "agreeing", "disagreeing")
    return (
        label_counts.join(compute_daily_changes(stock_prices), list(DAY_KEYS), "left")
        .groupBy("symbol")
        .agg(
            F.sum("count").alias("n_rows"),
            *(sum_if(status == name, "count").alias(name) for name in statuses),
        )
    )


def summarize_splits(texts: DataFrame) -> DataFrame:
    """Report date range, size and class balance per symbol and split of ``build_headline_texts``."""
    days = texts.groupBy(*DAY_KEYS, "split").agg(
        F.min("label").alias("label"),
        F.sum(array_size(extract_headline_words())).alias("words"),
    )
    return days.groupBy("symbol", "split").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        count("*").alias("n_days"),
        count_if(col("label") == 1).alias("up_days"),
        count_if(col("label") == 0).alias("down_days"),
        F.sum("words").alias("words"),
    )
