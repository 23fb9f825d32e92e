"""Row filters for devices, logs and readings. All string comparisons are exact."""

from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duskline.ranges import TimeRange
from duskline.schemas import LAMP, MEASURE_COLUMNS, METRICS

STREETLIGHT = "streetlight"
DEVICE_COLUMNS = ("device_id", "zone_path", "category", "id_on_controller", "lamp_name")


@dataclass(frozen=True)
class MeasureRange:
    """Lower and upper bounds for a measure, held as decimals so that boundary values compare exactly."""

    measure: str
    low: Decimal
    high: Decimal

    def __post_init__(self) -> None:
        if self.measure not in MEASURE_COLUMNS:
            raise ValueError(
                f"{self.measure!r} is none of the measures {', '.join(MEASURE_COLUMNS)}"
            )
        if self.high < self.low:
            raise ValueError(
                f"The bounds on {self.measure} end at {self.high}, below their start at {self.low}"
            )

    def closed(self) -> Column:
        """Return the predicate ``low <= measure <= high``. Null measures do not match."""
        return F.col(self.measure).between(self.low, self.high)


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the source."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def project_devices(devices: DataFrame) -> DataFrame:
    """Select the five columns that describe a device."""
    return devices.select(*DEVICE_COLUMNS)


def filter_category(devices: DataFrame, category: str = STREETLIGHT) -> DataFrame:
    """Filter devices by category. The default excludes controllers, cameras and meters."""
    return devices.filter(F.col("category") == category)


def named_streetlights(devices: DataFrame) -> DataFrame:
    """Return streetlights with a zone and a name, both of which are required to build readings."""
    return filter_category(devices).filter(all_not_null(*LAMP))


def filter_zone_subtree(df: DataFrame, root_path: str) -> DataFrame:
    """Keep rows at or below a zone path. ``A/North`` matches ``A/North/Pier`` but not ``A/Northwest``."""
    path = F.col("zone_path")
    return df.filter((path == root_path) | path.startswith(f"{root_path}/"))


def filter_zones(df: DataFrame, zones: Collection[str] | None) -> DataFrame:
    """Keep rows whose zone path exactly matches one of ``zones``, or all rows if ``zones`` is None."""
    if isinstance(zones, str):
        raise TypeError("Give the zone selection as a list of paths")
    return df if zones is None else df.filter(F.col("zone_path").isin(list(zones)))


def filter_time_range(
    df: DataFrame, time_range: TimeRange, closed: bool = False
) -> DataFrame:
    """Keep rows whose ``event_time`` is in the range, which is half-open unless ``closed`` is set.

    Spark does not push filters on timestamps without a time zone down to Parquet. Large tables should therefore
    be partitioned by ``event_date``, the date of ``event_time``, to enable partition pruning.
    """
    if "event_date" in df.columns:
        df = df.filter(
            f"event_date BETWEEN DATE '{time_range.start.date()}' AND DATE '{time_range.end.date()}'"
        )
    return df.filter(time_range.closed() if closed else time_range.half_open())


def filter_metrics(logs: DataFrame, metrics: Collection[str] = METRICS) -> DataFrame:
    """Keep log rows for the given metrics, by default those of the seven measures."""
    return logs.filter(F.col("metric").isin(list(metrics)))


def filter_metric_kind(logs: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """Keep log rows whose metric has the given kind in the catalogue, such as 'alarm' or 'gauge'.

    The catalogue is a fixed list of a few dozen metrics, so it is collected into a scan filter to avoid a join.
    """
    return filter_metrics(
        logs, [row.metric for row in catalog.filter(F.col("kind") == kind).collect()]
    )


def restrict_to_devices(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Keep rows whose ``device_id`` appears in ``devices``."""
    return df.join(devices.select("device_id"), "device_id", "left_semi")
