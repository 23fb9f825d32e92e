"""The data model: the seven standard measures, key columns and reading schemas."""

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Measure:
    """A quantity that lamps report: its column name, its metric name in logs and CSV headers, and its storage type."""

    column: str
    metric: str
    stored_type: DataType


# The measures that loads persist, in column order.
MEASURES = (
    Measure("temperature", "Temperature", DecimalType(4, 1)),
    Measure("running_hours", "RunningHoursLamp", IntegerType()),
    Measure("energy", "Energy", DecimalType(8, 1)),
    Measure("current_amps", "Current", DecimalType(6, 2)),
    Measure("main_voltage", "MainVoltage", DecimalType(7, 1)),
    Measure("metered_power", "MeteredPower", DecimalType(5, 1)),
    Measure("power_factor", "PowerFactor", DecimalType(7, 6)),
)
MEASURE_COLUMNS = tuple(measure.column for measure in MEASURES)
METRIC_COLUMNS = {measure.metric: measure.column for measure in MEASURES}
METRICS = tuple(METRIC_COLUMNS)

# Point-in-time measures; the other two are cumulative counters.
GAUGE_COLUMNS = (
    "temperature",
    "current_amps",
    "main_voltage",
    "metered_power",
    "power_factor",
)

LAMP = ("zone_path", "lamp_name")
READING_KEY = (*LAMP, "event_time")
TIME_COLUMNS = ("event_time", "update_time")
READING_COLUMNS = (*LAMP, *TIME_COLUMNS, *MEASURE_COLUMNS)

# Deduplication key: log rows that match on these columns are duplicates of the same sample.
SAMPLE_KEY = ("device_id", "metric", *TIME_COLUMNS)

# Minimum thresholds for a lamp to count as lit rather than on standby.
MIN_LIT_WATTS = 10
MIN_LIT_AMPS = 0.1
MIN_LIT_POWER_FACTOR = 0.5

# Maximum string lengths, in code points, that a store accepts in a new row.
MAX_STORED_LENGTHS = {"zone_path": 100, "lamp_name": 45}

# Maps column names to CSV header names.
CSV_NAMES = {
    "zone_path": "geoZoneNamesPath",
    "lamp_name": "name",
    "event_time": "eventTime",
    "update_time": "updateTime",
    **{measure.column: measure.metric for measure in MEASURES},
}
STANDARD_HEADER = ",".join(CSV_NAMES.values())

_LAMP_AND_TIME_FIELDS = [
    *(StructField(name, StringType()) for name in LAMP),
    *(StructField(name, TimestampNTZType()) for name in TIME_COLUMNS),
]

# Schema of readings parsed from logs and CSV files, before any rounding.
WORKING_READINGS_SCHEMA = StructType(
    [*_LAMP_AND_TIME_FIELDS, *(StructField(m.column, DoubleType()) for m in MEASURES)]
)

# Schema of readings in the Parquet and SQL stores.
STORED_READINGS_SCHEMA = StructType(
    [*_LAMP_AND_TIME_FIELDS, *(StructField(m.column, m.stored_type) for m in MEASURES)]
)

# The stored schema plus the run time of the load that inserted each row.
TIMESTAMPED_READINGS_SCHEMA = StructType(
    [*STORED_READINGS_SCHEMA, StructField("added_at", TimestampNTZType())]
)


def resolve_measures(
    numeric_metrics: Iterable[str] = METRICS, texts: Iterable[str] = ()
) -> tuple[Measure, ...]:
    """Resolve numeric and text metrics to measures. Custom metrics get snake_case columns, e.g. ``cycle_count``."""
    standard_measures = {measure.metric: measure for measure in MEASURES}

    def build_custom_measure(metric: str, stored_type: DataType) -> Measure:
        column = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", metric).lower()
        if (
            not re.fullmatch(r"[A-Za-z][A-Za-z0-9]*", metric)
            or column in TIMESTAMPED_READINGS_SCHEMA.names
        ):
            raise ValueError(f"The metric {metric!r} cannot have a column of its own")
        return Measure(column, metric, stored_type)

    measures = [
        standard_measures.get(metric) or build_custom_measure(metric, DoubleType())
        for metric in numeric_metrics
    ]
    measures += [build_custom_measure(metric, StringType()) for metric in texts]
    if len({measure.column for measure in measures}) != len(measures) or not measures:
        raise ValueError("Choose at least one metric, and each only once")
    return tuple(measures)
