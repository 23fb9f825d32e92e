"""Spark writer and matching reader for the standard CSV format."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from duskline.schemas import CSV_NAMES, READING_KEY, LAMP, READING_COLUMNS

# By default, Spark would trim names, escape quotes with a backslash and write timestamps with a "T" separator.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Spark pads part file numbers to five digits, so names beyond this limit would not sort in partition order.
_MAX_FILES = 100_000

# The parser would otherwise allocate a buffer of a million characters for every file, however small.
_READ_BUFFER_CHARS = 65_536


def sort_readings(readings: DataFrame, *partition_columns: str) -> DataFrame:
    """Sort readings so that each output partition's files, read in file name order, are sorted by key."""
    conf = readings.sparkSession.conf
    shuffle_partitions = conf.get("spark.sql.shuffle.partitions")
    if (
        int(
            conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                shuffle_partitions,
            )
        )
        > _MAX_FILES
    ):
        return readings.repartitionByRange(
            _MAX_FILES, *partition_columns, *READING_KEY
        ).sortWithinPartitions(*partition_columns, *READING_KEY)
    return readings.orderBy(*partition_columns, *READING_KEY)


def build_csv_writer(readings: DataFrame) -> DataFrameWriter:
    """Build a standard CSV writer. Expects columns in schema order; any extra ones should be partition columns."""
    return (
        readings.withColumnsRenamed(CSV_NAMES)
        .write.format("csv")
        .options(**_CSV_OPTIONS)
    )


def format_csv_line() -> Column:
    """Serialize a reading as a newline-terminated CSV line in the same format as ``build_csv_writer``."""
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()}
    return F.concat(F.to_csv(F.struct(*READING_COLUMNS), options), F.lit("\n"))


def read_written_csv(
    spark: SparkSession, root: str, schema: StructType, paths: list[str]
) -> DataFrame:
    """Read ``build_csv_writer`` output from ``paths`` at or under ``root``. Corrupt data fails the read."""
    # Read cells as strings, because a cast parses timestamps and decimals twice as fast as the CSV reader does.
    fields_by_csv_name = {
        CSV_NAMES.get(field.name, field.name): field for field in schema
    }
    string_schema = StructType(
        [StructField(name, StringType()) for name in fields_by_csv_name]
    )
    reader = spark.read.schema(string_schema).options(
        **_CSV_OPTIONS, basePath=root, multiLine=True, mode="FAILFAST"
    )
    raw_values = reader.option("inputBufferSize", _READ_BUFFER_CHARS).csv(paths)
    readings = raw_values.select(
        *(_cast_strict(name, field) for name, field in fields_by_csv_name.items())
    )
    # Key columns are never null, so an empty key cell represents an empty string.
    return readings.fillna("", subset=list(LAMP))


def _cast_strict(column: str, field: StructField) -> Column:
    """Cast to the field's type and fail on corrupt values, which a plain cast turns into null with ANSI mode off."""
    if isinstance(field.dataType, StringType):
        return F.col(column).alias(field.name)
    error_expr = f"IF(`{column}` IS NULL, NULL, raise_error(concat('Damaged {column} cell: ', `{column}`)))"
    return F.expr(
        f"coalesce(try_cast(`{column}` AS {field.dataType.simpleString()}), {error_expr}) AS {field.name}"
    )
