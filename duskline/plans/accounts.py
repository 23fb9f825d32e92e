"""Resolve each account's root zone, the streetlights under it, and their readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from duskline.folders import Folder
from duskline.functions.json_arrays import first_entry, parse_json_objects
from duskline.operators.columns import with_columns_once
from duskline.operators.filters import filter_category, filter_time_range
from duskline.operators.hierarchy import descendants
from duskline.operators.joins import fan_out, join_lookup
from duskline.operators.readings import build_readings, combine_readings
from duskline.ranges import TimeRange
from duskline.schemas import READING_KEY, WORKING_READINGS_SCHEMA
from duskline.scratch import materialize, materialized
from duskline.stores.quarantine import Quarantine

ROOT_KEY = "geoZoneRootId"

_ACCOUNT_READINGS_SCHEMA = StructType(
    [StructField("account_id", LongType()), *WORKING_READINGS_SCHEMA]
)
_NUM_ACCOUNT_BUCKETS = 32


def resolve_root_zones(profiles: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each account's root zone and an ``outcome``: 'ok' or the reason the account cannot be loaded."""
    entries = F.col("entries")
    root_value = F.col("root_value")
    parsed = with_columns_once(
        profiles,
        {"entries": parse_json_objects(F.col("body"), "key string, value string")},
    )
    root_entry = first_entry(entries, ROOT_KEY)
    parse_error = (
        F.when(entries.isNull(), "unreadable")
        .when(root_entry.isNull(), "missing")
        .when(root_value.isNull() | ~root_value.rlike(r"\A[0-9]+\z"), "bad_value")
    )
    candidates = parsed.withColumn("root_value", root_entry["value"]).select(
        "account_id", root_value, parse_error.alias("problem")
    )
    root_zone_id = F.when(F.col("problem").isNull(), root_value.try_cast("bigint"))
    lookup_outcome = F.when(F.col("zone_id").isNull(), "unknown_zone").otherwise("ok")
    return candidates.join(zones, root_zone_id == F.col("zone_id"), "left").select(
        "account_id",
        root_value,
        F.coalesce("problem", lookup_outcome).alias("outcome"),
        F.col("zone_id").alias("root_zone_id"),
        "zone_name",
    )


def get_account_lamps(
    profiles: DataFrame, zones: DataFrame, devices: DataFrame
) -> DataFrame:
    """Return the streetlights at or below each account's root zone, with their depth relative to that root."""
    accounts = materialize(_filter_valid_roots(resolve_root_zones(profiles, zones)))
    lamps = (
        filter_category(devices)
        .select("device_id", "zone_id")
        .join(descendants(zones, accounts), "zone_id")
    )
    account_lamps = fan_out(materialize(lamps), accounts, "root_zone_id", ["device_id"])
    return account_lamps.select("account_id", "device_id", "zone_id", "levels_below")


def get_visible_zones(
    profiles: DataFrame, zones: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct ``zone_id`` values at or below any account's root, and the accounts with no valid root."""
    roots = materialize(resolve_root_zones(profiles, zones))
    return descendants(zones, _filter_valid_roots(roots)).select(
        "zone_id"
    ).distinct(), roots.filter(F.col("outcome") != "ok")


def build_root_zone_readings(
    logs: DataFrame, devices: DataFrame, descendant_zones: DataFrame
) -> DataFrame:
    """Build the readings for each ``root_zone_id``, given the ``descendants`` of the roots.

    Logs are aggregated per zone before the join fans them out to their roots. They cannot be aggregated
    fleet-wide, since a root's subtree may contain only one of two devices that share a zone path and name.
    """
    zone_readings = build_readings(logs, devices, by=["zone_id"])
    return combine_readings(
        join_lookup(zone_readings, descendant_zones, ["zone_id"]), ["root_zone_id"]
    )


def load_accounts(
    profiles: DataFrame,
    zones: DataFrame,
    devices: DataFrame,
    logs: DataFrame,
    path: str,
    quarantine: Quarantine,
    time_range: TimeRange,
) -> None:
    """Overwrite the table at ``path`` with every account's readings in the half-open time range.

    The output of ``build_root_zone_readings`` is fanned out to the accounts that share each root.
    """
    Folder(profiles.sparkSession, path).check_replaceable()
    with materialized(resolve_root_zones(profiles, zones)) as roots:
        quarantine.report(
            "accounts_without_root",
            time_range.label,
            roots.filter(F.col("outcome") != "ok"),
        )
        accounts = _filter_valid_roots(roots)
        readings = build_root_zone_readings(
            filter_time_range(logs, time_range), devices, descendants(zones, accounts)
        )
        with materialized(readings) as readings:
            _write_account_readings(
                fan_out(readings, accounts, "root_zone_id", READING_KEY), path
            )


def read_account_readings(
    spark: SparkSession, path: str, account_id: int | None = None
) -> DataFrame:
    """Read the table written by ``load_accounts``, optionally filtered to one account.

    Partitioning by account would create millions of small files. Instead the table is partitioned by hash bucket
    and sorted by account, so an account's rows are found by partition pruning and Parquet statistics.
    """
    schema = StructType([*_ACCOUNT_READINGS_SCHEMA, StructField("bucket", LongType())])
    readings = spark.read.schema(schema).parquet(path)
    if account_id is not None:
        target_id = F.lit(account_id).cast("bigint")
        readings = readings.filter(
            (F.col("bucket") == _compute_bucket_id(target_id))
            & (F.col("account_id") == target_id)
        )
    return readings.drop("bucket")


def validate_zone_tree(zones: DataFrame, devices: DataFrame) -> DataFrame:
    """Classify each zone by where its ancestor chain ends.

    The chain reaches a top-level zone ('rooted'), a missing parent ('orphaned') or a cycle ('looping').
    Streetlights in zones that are not rooted are unreachable by a top-down traversal, so they are never loaded.
    """
    parent_id = F.col("parent_id")
    known_parents = zones.select(F.col("zone_id").alias("parent_id"))
    orphans = zones.filter(parent_id.isNotNull()).join(
        known_parents, "parent_id", "left_anti"
    )
    roots = zones.filter(parent_id.isNull()).unionByName(orphans)
    root_states = roots.select(
        F.col("zone_id").alias("root_zone_id"),
        F.when(parent_id.isNull(), "rooted").otherwise("orphaned").alias("state"),
    )
    reachable_zones = descendants(zones, root_states).join(root_states, "root_zone_id")
    lamp_counts = filter_category(devices).groupBy("zone_id").count()
    return (
        zones.select("zone_id")
        .join(reachable_zones, "zone_id", "left")
        .join(lamp_counts, "zone_id", "left")
        .select(
            "zone_id",
            F.coalesce("state", F.lit("looping")).alias("state"),
            F.col("root_zone_id").alias("top_zone_id"),
            F.col("levels_below").alias("depth"),
            F.zeroifnull("count").alias("streetlights"),
        )
    )


def _write_account_readings(readings: DataFrame, path: str) -> None:
    bucketed_df = readings.select(
        *_ACCOUNT_READINGS_SCHEMA.names,
        _compute_bucket_id(F.col("account_id")).alias("bucket")
    )
    sorted_df = bucketed_df.hint("rebalance", "bucket").sortWithinPartitions(
        "bucket", "account_id"
    )
    sorted_df.write.partitionBy("bucket").option(
        "partitionOverwriteMode", "static"
    ).mode("overwrite").parquet(path)


def _filter_valid_roots(roots: DataFrame) -> DataFrame:
    return roots.filter(F.col("outcome") == "ok").select("account_id", "root_zone_id")


def _compute_bucket_id(account_id: Column) -> Column:
    return F.pmod(F.xxhash64(account_id), F.lit(_NUM_ACCOUNT_BUCKETS))
