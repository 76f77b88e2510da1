"""Helpers for building input tables and comparing results."""

import math
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from textsignal.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(data_dir, rows_by_table, base=None):
    """Write every input table as Parquet: rows from ``base``, if given, then ``rows_by_table``.

    Each row is a tuple of the table's leading columns; the remaining columns are null.
    """
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(","))
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        row_dicts = [
            dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])
        ]
        base_tables = (
            [pq.read_table(table_path(base, name)).cast(schema)] if base else []
        )
        table = pa.concat_tables(
            [*base_tables, pa.Table.from_pylist(row_dicts, schema)]
        )
        pq.write_table(table, table_path(data_dir, name))
    return str(data_dir)


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def records(df):
    """Collect a DataFrame as a list of dicts, with timestamps as naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    rows = df.toArrow().to_pylist()
    return [
        {name: strip_timezone(value) for name, value in row.items()} for row in rows
    ]


def collect_sorted_tuples(df):
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in records(df)), key=_sort_key)


def assert_same_records(actual, expected):
    """Assert that columns and rows match, ignoring row order, with a 1e-9 tolerance for floats."""
    assert len(actual) == len(expected)
    sorted_rows = (
        sorted(rows, key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    for got, wanted in zip(*sorted_rows):
        assert list(got) == list(wanted)
        assert all(map(_is_close, got.values(), wanted.values())), f"{got} != {wanted}"


def _sort_key(values):
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in values
    ]


def _is_close(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
