import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from duskline.session import build_session
from duskline.stores.quarantine import Quarantine


def _get_data_root() -> str:
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(
        "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
        pytrace=False,
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Spark session in a time zone with daylight saving time, to expose time zone dependencies."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("duskline tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset for a fleet of about 160 devices."""
    return os.path.join(_get_data_root(), "sf0.01")


@pytest.fixture(params=["sf0.01", "sf0.1"])
def any_sample_dir(request) -> str:
    """Path to each sample dataset that is large enough for model training."""
    return os.path.join(_get_data_root(), request.param)


@pytest.fixture
def quarantine(spark: SparkSession, tmp_path) -> Quarantine:
    return Quarantine(spark, str(tmp_path / "quarantine"))


@pytest.fixture(scope="session")
def spread_out(spark: SparkSession) -> SparkSession:
    """Spark session with automatic broadcast joins and partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
