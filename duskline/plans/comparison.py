"""Compare each lamp across two reporting periods to detect drift."""

from pyspark.sql import DataFrame

from duskline.operators.averages import scaled_measure_sql
from duskline.operators.columns import stack
from duskline.operators.filters import MeasureRange, filter_zones
from duskline.plans.sheets import Zones
from duskline.ranges import TimeRange
from duskline.schemas import GAUGE_COLUMNS, LAMP

_PERIODS = ("earlier", "later")


def compare_periods(
    readings: DataFrame,
    earlier: TimeRange,
    later: TimeRange,
    *within: MeasureRange,
    zones: Zones = None,
) -> DataFrame:
    """Compute the count and mean in each closed period, and the ``mean_change`` between them, per lamp and gauge.

    Only readings that satisfy every range in ``within`` are included. The periods may overlap, and one that ends at
    ``datetime.max`` is open-ended. Sums are exact, so equal means differ by exactly 0.
    """
    filtered = filter_zones(readings, zones).withColumns(
        {"earlier": earlier.closed(), "later": later.closed()}
    )
    for bounds in within:
        filtered = filtered.filter(bounds.closed())

    def build_stat_exprs(gauge: str) -> list[str]:
        scaled_value, scale = scaled_measure_sql(readings, gauge)
        counts = [f"count({gauge}) FILTER (WHERE {period})" for period in _PERIODS]
        sums = [f"sum({scaled_value}) FILTER (WHERE {period})" for period in _PERIODS]
        means = [
            f"try_divide({total}, double({count}) * {scale})"
            for total, count in zip(sums, counts)
        ]
        return [f"'{gauge}'", *counts, *means]

    output_cols = [
        "measure",
        *(
            f"{period}_{statistic}"
            for statistic in ("count", "mean")
            for period in _PERIODS
        ),
    ]
    lamp_stats = (
        filtered.filter("earlier OR later")
        .groupBy(*LAMP)
        .agg(stack(output_cols, list(map(build_stat_exprs, GAUGE_COLUMNS))))
    )
    return lamp_stats.selectExpr("*", "later_mean - earlier_mean AS mean_change")
