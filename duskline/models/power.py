"""Estimate lamp power draw for the many readings that have no metered value.

A lamp draws nearly constant power in a given state, so the model is a lookup table of medians: first by lamp,
state and period of the day (to capture dimming), then by lamp and state. Lamps with no history fall back to
their measured current and fleet-wide averages. All medians and sums are exact, so training is deterministic.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.times import time_literal
from duskline.operators.averages import scaled_measure_sql, mean, total
from duskline.operators.filters import all_not_null
from duskline.operators.medians import exact_median
from duskline.schemas import (
    READING_KEY,
    LAMP,
    MIN_LIT_AMPS,
    MIN_LIT_POWER_FACTOR,
    MIN_LIT_WATTS,
)
from duskline.scratch import materialize

_HOURS_PER_PERIOD = 4
_ALL_DAY = -1


@dataclass(frozen=True)
class PowerModel:
    """Parameters fitted by ``train_power_model``. Only the ``medians`` table grows with the fleet size."""

    night_hours: list[int]
    lit_watts: float | None
    standby_watts: float | None
    watts_per_amp: float | None
    medians: DataFrame

    def estimate(self, readings: DataFrame) -> DataFrame:
        """Add ``estimated_power`` to the readings without using their ``metered_power``."""
        is_lit = F.col("lit")
        watts = F.coalesce(
            F.try_element_at("watts_by_period", "period"),
            F.try_element_at("watts_by_period", F.lit(_ALL_DAY)),
            F.when(
                is_lit, F.col("current_amps").cast("double") * F.lit(self.watts_per_amp)
            ),
            F.when(is_lit, F.lit(self.lit_watts)),
            F.lit(self.standby_watts),
            F.lit(self.lit_watts),
        )
        return (
            _with_lit_and_period(readings, self.night_hours)
            .join(self.medians, [*LAMP, "lit"], "left")
            .select(
                *readings.columns,
                F.when(watts < 0, 0.0).otherwise(watts).alias("estimated_power"),
            )
        )


def train_power_model(readings: DataFrame) -> PowerModel:
    """Train a power model on the stored readings with a non-null ``metered_power``."""
    metered = readings.filter(all_not_null("metered_power"))
    power = F.col("metered_power")
    amps = F.col("current_amps")
    is_lit = power >= MIN_LIT_WATTS
    lit_fraction_by_hour = (
        metered.groupBy(F.hour("event_time")).agg(F.avg(is_lit.cast("int"))).collect()
    )
    night_hours = [
        hour for hour, lit_fraction in lit_fraction_by_hour if lit_fraction > 0.5
    ]

    measures = metered.select(
        F.when(is_lit, power).alias("lit"),
        F.when(~is_lit, power).alias("standby"),
        F.when(is_lit & amps.isNotNull(), power).alias("watts"),
        F.when(is_lit, amps).alias("amps"),
    )
    watts_per_amp = F.try_divide(total(measures, "watts"), total(measures, "amps"))
    fleet_stats = measures.agg(
        mean(measures, "lit"), mean(measures, "standby"), watts_per_amp
    ).first()

    scaled_power_sql, scale = scaled_measure_sql(metered, "metered_power")
    group_keys = [*LAMP, "lit", "period"]
    counts = materialize(
        _with_lit_and_period(metered, night_hours)
        .withColumn("period", F.explode(F.array("period", F.lit(_ALL_DAY))))
        .groupBy(*group_keys, F.expr(f"bigint({scaled_power_sql}) AS steps"))
        .count()
    )
    watts_by_period = F.expr(
        f"map_from_entries(collect_list(struct(period, median / {scale}))) AS watts_by_period"
    )
    medians = (
        exact_median(counts, group_keys, "steps", "count")
        .groupBy(*LAMP, "lit")
        .agg(watts_by_period)
    )
    return PowerModel(night_hours, *fleet_stats, materialize(medians))


def estimate_metered_power(readings: DataFrame, train_before: datetime) -> DataFrame:
    """Estimate power for all readings, training on those before ``train_before`` and marking the rest ``held_out``."""
    held_out = F.col("event_time") >= time_literal(train_before)
    estimated = train_power_model(readings.filter(~held_out)).estimate(readings)
    return estimated.select(
        *READING_KEY, "metered_power", held_out.alias("held_out"), "estimated_power"
    )


def held_out_error(estimates: DataFrame) -> DataFrame:
    """Return one row with the count and mean absolute error of the held-out readings that have a metered value."""
    error = F.abs(F.col("estimated_power") - F.col("metered_power"))
    return estimates.filter("held_out").agg(
        F.count(error).alias("readings"), F.avg(error).alias("mean_error_watts")
    )


def _with_lit_and_period(readings: DataFrame, night_hours: list[int]) -> DataFrame:
    """Add ``lit``, inferred from current, power factor or hour in that order, and the ``period`` of the day."""
    hour = F.hour("event_time")
    is_lit = F.coalesce(
        F.col("current_amps") >= MIN_LIT_AMPS,
        F.col("power_factor") >= MIN_LIT_POWER_FACTOR,
        hour.isin(night_hours),
    )
    return readings.withColumns(
        {"lit": is_lit, "period": F.floor(hour / _HOURS_PER_PERIOD)}
    )
