"""Validate storage precision and length limits before writing, so that one bad row cannot fail a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from duskline.operators.columns import with_columns_once
from duskline.schemas import MEASURE_COLUMNS, MEASURES, MAX_STORED_LENGTHS, Measure

_VALIDATED_COLUMNS = (*MAX_STORED_LENGTHS, *MEASURE_COLUMNS)


def cast_storage_types(readings: DataFrame) -> DataFrame:
    """Cast readings to their storage types, with ``misfit`` naming the first invalid column, if any.

    Measures may be numbers or numeric strings, and are rounded half away from zero. Invalid values become null
    and are never truncated or clamped. Invalid rows keep their original values in the ``as_given`` struct.
    """
    cast_exprs = {
        name: f"CASE WHEN length({name}) <= {limit} THEN {name} END"
        for name, limit in MAX_STORED_LENGTHS.items()
    }
    cast_exprs |= {
        measure.column: _build_storage_cast_sql(readings, measure)
        for measure in MEASURES
    }
    failure_cases = " ".join(
        f"WHEN {name} IS NULL AND as_given.{name} IS NOT NULL THEN '{name}'"
        for name in _VALIDATED_COLUMNS
    )
    columns = {
        "as_given": F.struct(*_VALIDATED_COLUMNS),
        **{name: F.expr(sql) for name, sql in cast_exprs.items()},
    }
    return (
        with_columns_once(readings, columns)
        .selectExpr(
            *readings.columns, f"CASE {failure_cases} END AS misfit", "as_given"
        )
        .withColumn(
            "as_given", F.expr("CASE WHEN misfit IS NOT NULL THEN as_given END")
        )
    )


def split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``cast_storage_types`` into valid rows and invalid rows with their original values."""
    original_cols = [
        f"as_given.{name}" if name in _VALIDATED_COLUMNS else name
        for name in df.columns
        if name != "as_given"
    ]
    valid_df = df.filter("misfit IS NULL").drop("misfit", "as_given")
    return valid_df, df.filter("misfit IS NOT NULL").selectExpr(*original_cols)


def _build_storage_cast_sql(readings: DataFrame, measure: Measure) -> str:
    value_sql = measure.column
    if isinstance(readings.schema[value_sql].dataType, StringType):
        # Spark derives a decimal string's precision from its exponent, so it would treat "0e50" as an overflow.
        value_sql = f"IF(abs(try_cast({value_sql} AS DOUBLE)) < 1e-9, '0', {value_sql})"
    if not isinstance(measure.stored_type, DecimalType):
        # Cast via decimal to round to the nearest value; a direct cast to an integer would truncate.
        value_sql = f"try_cast({value_sql} AS DECIMAL(18, 0))"
    return f"try_cast({value_sql} AS {measure.stored_type.simpleString()})"
