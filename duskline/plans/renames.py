"""Re-key a lamp's stored history so it stays in one time series after a rename or zone change."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from duskline.operators.filters import named_streetlights
from duskline.operators.joins import join_lookup, with_merge_join_hint
from duskline.schemas import READING_KEY, LAMP, MAX_STORED_LENGTHS
from duskline.scratch import materialized
from duskline.sources.replies import get_latest_devices
from duskline.stores.parquet import ParquetStore
from duskline.stores.quarantine import Quarantine

_FORMER_LAMP_COLUMNS = [f"former_{name}" for name in LAMP]
_CURRENT_LAMP_COLUMNS = [f"current_{name}" for name in LAMP]


def detect_lamp_moves(devices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return registered lamps whose latest listing has a different zone or name, and lamps that cannot be re-keyed.

    ``problem`` is 'shared' if several streetlights have the same lamp key, 'unstorable' if the current zone or name
    is missing or too long, and null otherwise.
    """
    devices_by_lamp = named_streetlights(devices).groupBy(*LAMP)
    registered_lamps = devices_by_lamp.agg(
        F.min("device_id").alias("device_id"), F.count("*").alias("n")
    )
    latest_devices = (
        get_latest_devices(listings)
        .select("device_id", *LAMP, F.lit(True))
        .toDF("device_id", *_CURRENT_LAMP_COLUMNS, "listed")
    )
    key_changed = F.expr(
        "listed AND NOT (zone_path <=> current_zone_path AND lamp_name <=> current_lamp_name)"
    )
    has_valid_lengths = F.expr(
        " AND ".join(
            f"length(current_{name}) <= {limit}"
            for name, limit in MAX_STORED_LENGTHS.items()
        )
    )
    problem = (
        F.when(F.col("n") > 1, "shared")
        .when(has_valid_lengths, None)
        .otherwise("unstorable")
        .alias("problem")
    )
    joined = registered_lamps.join(
        with_merge_join_hint(latest_devices), "device_id", "left"
    )
    return joined.filter((F.col("n") > 1) | key_changed).select(
        *LAMP, *_CURRENT_LAMP_COLUMNS, problem
    )


def follow_renames(
    store: ParquetStore,
    devices: DataFrame,
    listings: DataFrame,
    quarantine: Quarantine,
    run_id: str,
) -> None:
    """Re-key each moved lamp's readings to its current zone and name, keeping the old values in ``former_*``.

    All moves apply simultaneously, so lamps can swap keys. On a key collision, the unmoved row is kept, or else the
    row with the lowest former lamp key; the rest are quarantined under ``run_id``. Only daily partitions with moved
    rows are rewritten, and a rerun with the same device registry moves nothing.
    """
    store.widen(StructField(name, StringType()) for name in _FORMER_LAMP_COLUMNS)
    with store.rewriting(), materialized(detect_lamp_moves(devices, listings)) as lamps:
        skipped_lamps = lamps.filter("problem IS NOT NULL").join(
            store.read().select(*LAMP).distinct(), list(LAMP)
        )
        quarantine.report("unfollowed_lamps", run_id, skipped_lamps)
        moves = lamps.filter("problem IS NULL").drop("problem")
        if not (
            partitions := store.table.partitions_of(
                _apply_lamp_moves(store.read(), moves).filter("moved")
            )
        ):
            return
        row_number = F.row_number().over(
            Window.partitionBy(*READING_KEY).orderBy("moved", *_FORMER_LAMP_COLUMNS)
        )
        with materialized(
            _apply_lamp_moves(store.table.read(partitions), moves).withColumn(
                "place", row_number
            )
        ) as ranked_df:
            quarantine.report(
                "displaced_readings",
                run_id,
                ranked_df.filter("place > 1").drop("moved", "place"),
            )
            store.table.overwrite(ranked_df.filter("place = 1"))


def _apply_lamp_moves(readings: DataFrame, moves: DataFrame) -> DataFrame:
    """Update readings to their current lamp key. Rows already re-keyed by one of these moves are left unchanged."""
    applied_moves = moves.select(*LAMP, *_CURRENT_LAMP_COLUMNS, F.lit(True)).toDF(
        *_FORMER_LAMP_COLUMNS, *LAMP, "arrived"
    )
    joined = join_lookup(
        join_lookup(readings, moves, LAMP, "left").hint("rebalance"),
        applied_moves,
        [*_FORMER_LAMP_COLUMNS, *LAMP],
        "left",
    )
    should_move = (
        F.col(_CURRENT_LAMP_COLUMNS[0]).isNotNull() & F.col("arrived").isNull()
    )
    source_columns = dict(
        zip([*LAMP, *_FORMER_LAMP_COLUMNS], [*_CURRENT_LAMP_COLUMNS, *LAMP])
    )
    updates = {
        name: F.when(should_move, F.col(source)).otherwise(F.col(name))
        for name, source in source_columns.items()
    }
    return joined.withColumns({**updates, "moved": should_move}).select(
        *readings.columns, "moved"
    )
