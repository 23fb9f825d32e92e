"""Quarantine storage where jobs write rejected rows for later inspection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from duskline.folders import Folder

_log = logging.getLogger(__name__)


class Quarantine:
    """Stores one Parquet table per error category under ``path``, partitioned by ``run``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def report(self, category: str, run_id: str, df: DataFrame) -> int:
        """Quarantine the rows, overwriting any earlier attempt of this run, then log and return the row count."""
        path = self._path(category, run_id)
        Folder(self.spark, path).check_replaceable()
        df.write.mode("overwrite").parquet(path)
        row_count = self.spark.read.schema(df.schema).parquet(path).count()
        if row_count:
            _log.warning("%s: %d rows kept in %s", category, row_count, path)
        return row_count

    def read(self, category: str, run_id: str | None = None) -> DataFrame:
        """Read a category's quarantined rows for one run, or for all runs with the ``run`` partition column."""
        return self.spark.read.parquet(self._path(category, run_id))

    def _path(self, category: str, run_id: str | None) -> str:
        return (
            f"{self.path}/{category}"
            if run_id is None
            else f"{self.path}/{category}/run={run_id}"
        )
