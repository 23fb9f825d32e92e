"""History and health queries for lamps and devices."""

from pyspark.sql import DataFrame, SparkSession

from duskline.plans import health, history
from duskline.sources.tables import read_table, read_tables


def daily_energy_and_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lamp's daily energy use and running hours from its cumulative counters."""
    return history.compute_daily_energy_and_hours(
        read_table(spark, data_dir, "readings")
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each lamp's stored readings that are longer than the load look-back window."""
    return history.find_reporting_gaps(read_table(spark, data_dir, "readings"))


def filled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each lamp's missing gauge values from its readings in the preceding hour."""
    return history.forward_fill_readings(read_table(spark, data_dir, "readings"))


def device_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect name, zone and category changes across the device listings."""
    return history.detect_device_changes(read_table(spark, data_dir, "device_listings"))


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of each lamp's sensors are healthy, and when others stopped reporting or got stuck on one value."""
    return health.check_sensor_health(read_table(spark, data_dir, "readings"))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect episodes in which a lamp's supply voltage deviated more than 10% from the nominal 230 V."""
    return health.detect_voltage_excursions(read_table(spark, data_dir, "readings"))


def switching_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a lamp was on in daylight or off at night, using the rest of the fleet as the baseline."""
    return health.detect_switching_faults(read_table(spark, data_dir, "readings"))


def timetable_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per lamp and day whose on/off state violates the zone's switching timetable."""
    return health.check_timetable_compliance(
        *read_tables(spark, data_dir, "readings", "switching_times")
    )
