"""Readers and explicit schemas for the Parquet input tables."""

from pyspark.sql import DataFrame, SparkSession

from duskline.schemas import STORED_READINGS_SCHEMA

TABLE_SCHEMAS = {
    "log_values": (
        "device_id bigint, event_time timestamp_ntz, update_time timestamp_ntz, "
        "metric string, raw_value string, status string"
    ),
    "readings": STORED_READINGS_SCHEMA,
    "devices": (
        "device_id bigint, zone_id bigint, zone_path string, category string, "
        "id_on_controller string, lamp_name string"
    ),
    "zones": "zone_id bigint, parent_id bigint, zone_name string",
    "profiles": "account_id bigint, body string",
    "device_listings": "listing_id bigint, zone_id bigint, fetched_at timestamp_ntz, body string",
    "log_responses": (
        "response_id bigint, requested_at timestamp_ntz, range_from timestamp_ntz, range_to timestamp_ntz, "
        "device_ids array<bigint>, http_status int, body string"
    ),
    "segment_files": "file_id bigint, folder string, file_name string, body string",
    "load_requests": (
        "request_id bigint, account_id bigint, submitted_at timestamp_ntz, from_text string, to_text string"
    ),
    "metric_catalog": "metric string, kind string",
    "switching_times": "entry_id bigint, zone_path string, off_at timestamp_ntz, on_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, landing_dir: str, name: str) -> DataFrame:
    """Stream a table from the Parquet files that arrive in ``landing_dir``."""
    return spark.readStream.schema(TABLE_SCHEMAS[name]).parquet(
        landing_dir, recursiveFileLookup=True
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
