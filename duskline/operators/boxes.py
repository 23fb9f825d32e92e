"""Box plots with Tukey's hinges (*Exploratory Data Analysis*, 1977).

Rows are first reduced to distinct values. What a group then holds is limited by the measure's stored type
(a ``decimal(5,1)`` has fewer than 200,000 values), however many readings it has. The arithmetic is done in
whole steps of the last decimal, whose halves and quarters a double holds exactly, so a value on a fence is
never misjudged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duskline.operators.averages import scaled_measure_sql
from duskline.operators.columns import with_columns_once
from duskline.operators.filters import all_not_null
from duskline.operators.medians import covers_position

BOX_COLUMNS = ("lower_whisker", "lower_hinge", "median", "upper_hinge", "upper_whisker")

_WHISKER_IQR_FACTOR = 1.5


def distinct_points(
    rows: DataFrame, by: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """The marks of a box or scatter chart: every distinct combination that has all its coordinates."""
    return rows.filter(all_not_null(*measures)).select(*by, *measures).distinct()


def box_summary(
    rows: DataFrame, by: Sequence[str], measure: str, distinct: bool = True
) -> DataFrame:
    """Per group: ``n_points``, the ``BOX_COLUMNS``, and the ``mean`` and sample ``stddev`` of the rows.

    The box is over distinct values, as a chart draws each once; ``distinct=False`` weighs them by their
    rows. A group whose values are all null stays, with no points and null statistics.
    """
    steps, per_unit = scaled_measure_sql(rows, measure)
    points = (
        rows.groupBy(*by, measure)
        .agg(F.count(measure).alias("_repeats"))
        .withColumn("_point", F.expr(steps))
    )
    group = Window.partitionBy(*by)
    centre = F.try_divide(
        F.expr("sum(_point * _repeats)").over(group), F.sum("_repeats").over(group)
    )
    boxed = _with_box_stats(
        points, by, "least(_repeats, 1)" if distinct else "_repeats"
    ).withColumn("_centre", centre)
    statistics = [
        "max(n_points) AS n_points",
        f"min(_point) FILTER (WHERE NOT is_outlier) / {per_unit} AS lower_whisker",
        f"max(lower_hinge) / {per_unit} AS lower_hinge",
        f"max(median) / {per_unit} AS median",
        f"max(upper_hinge) / {per_unit} AS upper_hinge",
        f"max(_point) FILTER (WHERE NOT is_outlier) / {per_unit} AS upper_whisker",
        f"try_divide(sum(_point * _repeats), double(sum(_repeats)) * {per_unit}) AS mean",
        f"sqrt(try_divide(sum(_repeats * pow(_point - _centre, 2)), sum(_repeats) - 1)) / {per_unit} AS stddev",
    ]
    return boxed.groupBy(*by).agg(*map(F.expr, statistics))


def box_points(rows: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Each group's distinct values, with ``is_outlier`` for those beyond the whiskers."""
    steps, _ = scaled_measure_sql(rows, measure)
    points = distinct_points(rows, by, [measure]).withColumn("_point", F.expr(steps))
    return _with_box_stats(points, by, weight="1").select(*by, measure, "is_outlier")


def remove_outliers_iteratively(
    rows: DataFrame, by: Sequence[str], measure: str
) -> DataFrame:
    """Remove each group's outliers, redraw the box, and repeat until nothing lies beyond the whiskers.

    Gives ``rounds`` (the passes that removed something), ``kept_points``, ``removed_points`` and the
    surviving ``band_low`` and ``band_high``. All passes are one walk inwards from both ends of the group's sorted
    distinct values, so they cost neither a job each nor more than linear time together.
    """
    steps, per_unit = scaled_measure_sql(rows, measure)
    in_order = F.expr(f"sort_array(collect_list({steps})) AS points")
    groups = distinct_points(rows, by, [measure]).groupBy(*by).agg(in_order)
    measure_type = rows.schema[measure].dataType.simpleString()
    return with_columns_once(groups, {"box": _outlier_free_box("points")}).selectExpr(
        *by,
        "box.passes AS rounds",
        "bigint(box.size) AS kept_points",
        "bigint(size(points) - box.size) AS removed_points",
        f"CAST(points[box.low] / {per_unit} AS {measure_type}) AS band_low",
        f"CAST(points[box.high] / {per_unit} AS {measure_type}) AS band_high",
    )


def _outlier_free_box(points: str) -> Column:
    """The box without outliers that is left of a sorted array: it spans the indexes ``low`` to ``high``.

    A turn drops one outlier or, if those of this pass are gone, draws the next box. As every box but the last
    costs a point, two turns per point are enough, and spare turns do nothing.
    """

    def drawn(low: str, high: str, passes: str) -> str:
        size = f"({high} - {low} + 1)"
        near, far = (
            f"int({to_whole}({_hinge_depth(size)}) - 1)"
            for to_whole in ("floor", "ceil")
        )
        return f"""named_struct(
            'low', {low}, 'high', {high}, 'size', {size}, 'passes', {passes},
            'lower_hinge', ({points}[{low} + {near}] + {points}[{low} + {far}]) / 2,
            'upper_hinge', ({points}[{high} - {near}] + {points}[{high} - {far}]) / 2)"""

    def narrowed(low: str, high: str) -> str:
        return f"struct({low} AS low, {high} AS high, box.size, box.passes, box.lower_hinge, box.upper_hinge)"

    low_fits, high_fits = (
        _within_fences(f"{points}[box.{end}]", "box.lower_hinge", "box.upper_hinge")
        for end in ("low", "high")
    )
    return F.expr(f"""aggregate(
            sequence(1, 2 * size({points})),
            {drawn("0", f"size({points}) - 1", "0")},
            (box, turn) -> CASE
                WHEN NOT {low_fits} THEN {narrowed("box.low + 1", "box.high")}
                WHEN NOT {high_fits} THEN {narrowed("box.low", "box.high - 1")}
                WHEN box.high - box.low + 1 < box.size THEN {drawn("box.low", "box.high", "box.passes + 1")}
                ELSE box
            END)""")


def _with_box_stats(points: DataFrame, by: Sequence[str], weight: str) -> DataFrame:
    """Give every distinct ``_point`` its group's size, hinges and median, and ``is_outlier``."""
    ascending = Window.partitionBy(*by).orderBy("_point")
    whole = ascending.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weights = F.expr(f"sum({weight})")
    point = F.col("_point")
    depth = _hinge_depth("n_points")
    places = {
        "lower_hinge": depth,
        "median": "(n_points + 1) / 2",
        "upper_hinge": f"n_points + 1 - {depth}",
    }
    at_places = {
        name: F.avg(F.when(covers_position("_through", weight, place), point)).over(
            whole
        )
        for name, place in places.items()
    }
    return (
        points.withColumns(
            {"_through": weights.over(ascending), "n_points": weights.over(whole)}
        )
        .withColumns(at_places)
        .withColumn(
            "is_outlier",
            ~F.expr(_within_fences("_point", "lower_hinge", "upper_hinge")),
        )
    )


def _hinge_depth(size: str) -> str:
    return f"(floor(({size} + 1) / 2) + 1) / 2"


def _within_fences(point: str, lower_hinge: str, upper_hinge: str) -> str:
    reach = f"{_WHISKER_IQR_FACTOR} * ({upper_hinge} - {lower_hinge})"
    return (
        f"({point} >= {lower_hinge} - {reach} AND {point} <= {upper_hinge} + {reach})"
    )
