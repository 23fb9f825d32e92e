"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

import importlib
import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from duskline.queries.catalog import Query
from duskline.sources.tables import TABLE_SCHEMAS


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if there is none."""
    try:
        module = importlib.import_module(f"{query.__module__}_sql")
    except ModuleNotFoundError:
        return None
    return getattr(module, query.__name__.upper(), None)


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as conn:
        for name, table in extra_tables.items():
            conn.register(name, table)
        for name in TABLE_SCHEMAS:
            path = f"{data_dir}/{name}.parquet"
            file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.sql(f"CREATE VIEW {name} AS FROM '{file_pattern}'")
        return pa.table(conn.sql(statement))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(map(_same_value, got, wanted)), f"{got} != {wanted}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _same_value(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
