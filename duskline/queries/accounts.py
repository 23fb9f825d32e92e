"""Queries for accounts, the zone tree and its streetlights."""

from pyspark.sql import DataFrame, SparkSession

from duskline.operators import filters
from duskline.plans import accounts
from duskline.queries.workspace import SCHEDULED_LOAD, Workspace
from duskline.sources.tables import read_table, read_tables


def filter_zone_subtree(
    spark: SparkSession, data_dir: str, root: str = "Fleet/North"
) -> DataFrame:
    """Return the streetlights at or below the ``root`` zone path."""
    streetlights = filters.filter_category(read_table(spark, data_dir, "devices"))
    return filters.project_devices(filters.filter_zone_subtree(streetlights, root))


def profile_root_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root zone from its JSON profile, or the reason it cannot be resolved."""
    return accounts.resolve_root_zones(
        *read_tables(spark, data_dir, "profiles", "zones")
    )


def account_lamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streetlights visible to each account under its root zone."""
    return accounts.get_account_lamps(
        *read_tables(spark, data_dir, "profiles", "zones", "devices")
    )


def zone_tree_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each zone's ancestors to find branches that are unreachable from a root."""
    return accounts.validate_zone_tree(
        *read_tables(spark, data_dir, "zones", "devices")
    )


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end extraction for every account, from its profile to its last 24 hours of readings."""
    inputs = read_tables(spark, data_dir, "profiles", "zones", "devices", "log_values")
    workspace = Workspace(spark)
    accounts.load_accounts(
        *inputs, workspace.path("accounts"), workspace.quarantine, SCHEDULED_LOAD.span
    )
    return accounts.read_account_readings(spark, workspace.path("accounts"))
