"""Optimizer-friendly helpers for building columns and rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row. Useful for parsers.

    Predicate pushdown inlines a projected expression at every reference in the filter. Spark does not do this
    through a generator, so the columns are emitted by a single-row generator and come last in the schema.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumns(dict(columns)).selectExpr(
        *passthrough_cols, f"inline(array(struct({', '.join(columns)})))"
    )


def stack(output_cols: Sequence[str], rows: Sequence[Sequence[str | int]]) -> Column:
    """Build a generator that expands each input row into ``rows`` of SQL expressions, which may be aggregates."""
    args_sql = ", ".join(str(expr) for row in rows for expr in row)
    return F.expr(f"stack({len(rows)}, {args_sql})").alias(*output_cols)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with these columns that the optimizer knows is empty, so joins with it are optimized away."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)
