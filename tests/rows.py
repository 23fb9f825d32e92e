"""Helpers for building small test tables and collecting results."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duskline.sources.tables import TABLE_SCHEMAS

ZONE = "Fleet/North/Pilot"


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2024-01-01 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2024-01-01 {text}")


def make_arrow_table(schema: StructType | str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from rows, given a schema or an input table name.

    Missing values become null, and values in decimal columns are converted to ``Decimal``.
    """
    schema = TABLE_SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    decimal_columns = {
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    }
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    typed_records = [
        {
            name: (
                Decimal(str(value))
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in record.items()
        }
        for record in records
    ]
    return pa.Table.from_pylist(typed_records, arrow_schema)


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from rows using ``make_arrow_table``."""
    table = make_arrow_table(schema, rows)
    return spark.createDataFrame(
        table, TABLE_SCHEMAS.get(schema, schema) if isinstance(schema, str) else schema
    )


def make_device(device_id: int, lamp_name: str | None, **other: object) -> dict:
    return {
        "device_id": device_id,
        "zone_path": ZONE,
        "category": "streetlight",
        "lamp_name": lamp_name,
        **other,
    }


def log(
    device_id: int,
    event_ts: str | None,
    update_ts: str | None,
    metric: str,
    value: str | None,
) -> tuple:
    return (
        device_id,
        event_ts and at(event_ts),
        update_ts and at(update_ts),
        metric,
        value,
        "OK",
    )


def make_reading(lamp_name: str, event_ts: str, **other: object) -> dict:
    return {
        "zone_path": ZONE,
        "lamp_name": lamp_name,
        "event_time": at(event_ts),
        **other,
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only ``columns``."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def get_data_file_mtimes(table_dir: Path) -> dict[str, int]:
    """Map each data file's relative path to its modification time in nanoseconds."""
    return {
        str(path.relative_to(table_dir)): path.stat().st_mtime_ns
        for path in table_dir.rglob("part-*")
    }
