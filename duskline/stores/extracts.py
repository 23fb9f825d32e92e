"""Full extracts of the readings for reporting tools and end users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duskline.folders import Folder
from duskline.operators.ordering import add_row_numbers_by_block
from duskline.schemas import READING_COLUMNS, STORED_READINGS_SCHEMA
from duskline.stores.csv_format import build_csv_writer, read_written_csv, sort_readings


def write_snapshot(readings: DataFrame, path: str) -> None:
    """Overwrite the Parquet snapshot at ``path`` with all readings."""
    Folder(readings.sparkSession, path).check_replaceable()
    readings.select(*READING_COLUMNS).write.mode("overwrite").parquet(path)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Load the readings from a Parquet snapshot."""
    return spark.read.schema(STORED_READINGS_SCHEMA).parquet(path)


def export_sorted(readings: DataFrame, path: str) -> None:
    """Overwrite the export at ``path`` with standard CSV files that are sorted by key when read in file name order."""
    Folder(readings.sparkSession, path).check_replaceable()
    build_csv_writer(sort_readings(readings.select(*READING_COLUMNS))).mode(
        "overwrite"
    ).save(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export and add ``row_no`` based on the row order in the files, without re-sorting."""
    readings = read_written_csv(spark, path, STORED_READINGS_SCHEMA, [path])
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    return add_row_numbers_by_block(readings, file_name, "row_no").select(
        "row_no", *READING_COLUMNS
    )
