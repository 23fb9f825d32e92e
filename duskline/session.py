"""SparkSession setup for the CLI. The library works with any classic session, but not with Spark Connect."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Disable DataFrame debugging: capturing every column's Python call site costs more than planning the query.
_DEFAULT_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "duskline", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and checkpoint directory come from ``spark-submit`` or ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
