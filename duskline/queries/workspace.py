"""Scratch workspace and fixed run dates shared by the queries that write data."""

import os
from datetime import datetime
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duskline.ranges import resolve_load_request
from duskline.scratch import create_scratch_folder
from duskline.stores.parquet import ParquetStore
from duskline.stores.quarantine import Quarantine
from duskline.stores.sql import SqlStore

AS_OF_TIME = datetime(2016, 1, 15, 12, 34, 56)
NEW_YEAR = datetime(2016, 1, 1)
SCHEDULED_LOAD = resolve_load_request(AS_OF_TIME)
JANUARY_BACKFILL = resolve_load_request(
    AS_OF_TIME, "2016/01/10 00:00:00", "2016/01/20 00:00:00"
)

JDBC_URL_CONF_KEY = "spark.duskline.jdbc.url"


class Workspace:
    """A scratch directory on shared storage for one query run, kept until the application exits."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = create_scratch_folder(spark)
        self.quarantine = Quarantine(spark, self.path("quarantine"))

    def path(self, name: str) -> str:
        """Return the path to ``name`` inside the workspace."""
        return self.folder.child(name)

    def parquet_store(self, readings: DataFrame, stamped: bool = False) -> ParquetStore:
        """Create a Parquet store initialized with the given readings."""
        store = ParquetStore(self.spark, self.path("store"))
        store.create(readings, stamped)
        return store

    def sql_store(self) -> SqlStore:
        """Return a store in the database at ``spark.duskline.jdbc.url``, without creating its table.

        If the URL is unset, a local session falls back to the embedded Derby bundled with Spark. An embedded
        database is only accessible from its own process, so a cluster must configure an external one.
        """
        url = self.spark.conf.get(JDBC_URL_CONF_KEY, None) or self._embedded_database()
        return SqlStore(self.spark, url, f"readings_{uuid4().hex[:12]}")

    def _embedded_database(self) -> str:
        if not self.spark.sparkContext._jsc.isLocal():
            raise RuntimeError(
                f"Set {JDBC_URL_CONF_KEY} to a database that every executor can reach"
            )
        # Stop Derby from writing a log file to the working directory; errors still propagate to the caller.
        self.spark._jvm.java.lang.System.getProperties().putIfAbsent(
            "derby.stream.error.file", os.devnull
        )
        location = urlparse(self.path("database"))
        database = (
            location.path
            if location.scheme in ("", "file")
            else f"memory:{self.folder.name}"
        )
        return f"jdbc:derby:{database};create=true"
