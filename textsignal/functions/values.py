"""General-purpose expressions: null and range checks, labels, strict parsing and aggregates."""

from __future__ import annotations

import json
import operator
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    from_json,
    lit,
    stddev_pop,
    try_divide,
    when,
)

# Scores are rounded before ranking so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
MIN_CORRELATION_PAIRS = 3

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def array_literal(values: list, schema: str) -> Column:
    """Build one literal from a list of any size or depth. ``lit`` costs a JVM call per element."""
    return from_json(lit(json.dumps(values)), schema)


def all_not_null(*col_names: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this pushes down to Parquet."""
    return reduce(operator.and_, (col(name).isNotNull() for name in col_names))


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, using a range for Parquet pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def direction(value: Column) -> Column:
    """Return 1 (up) for positive values and 0 (down) otherwise, preserving nulls."""
    return (value > 0).cast("int")


def clip(value: Column, bound: float) -> Column:
    """Clip a value to ``[-bound, bound]``, preserving nulls."""
    return when(value > bound, bound).when(value < -bound, -bound).otherwise(value)


def round_for_ranking(score: Column) -> Column:
    """Round a score to the precision used for ranking."""
    return F.round(score, RANKING_DECIMALS)


def parse_integer(text: Column) -> Column:
    """Strictly parse a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Strictly parse a finite decimal number as a double, returning null if invalid."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_finite(value), value)


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if none match."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(when(condition, value)), lit(0))


def has_multiple_values(value: Column | str) -> Column:
    """Return whether a group contains at least two distinct values."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over non-null pairs; null for under three pairs or a constant column."""
    both_not_null = x.isNotNull() & y.isNotNull()
    x = when(both_not_null, x)
    y = when(both_not_null, y)
    is_defined = (
        (count(x) >= MIN_CORRELATION_PAIRS)
        & has_multiple_values(x)
        & has_multiple_values(y)
    )
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(is_defined, clip(correlation, 1.0))
