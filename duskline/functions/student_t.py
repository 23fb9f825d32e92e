"""Critical values of Student's t as a column expression, so that confidence bands need no Python worker.

The formulas are 26.7.3 to 26.7.5 of Abramowitz and Stegun, *Handbook of Mathematical Functions*.
"""

import math
from functools import cache
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this many degrees of freedom, the series approximation is accurate to about ten decimal places.
_MAX_EXACT_DEGREES = 100


def t_critical(degrees: Column, level: float = 0.95) -> Column:
    """Return the critical value ``t`` where ``P(|T| <= t) = level``, or null below one degree of freedom."""
    if not 0 < level < 1:
        raise ValueError(f"A confidence level lies between 0 and 1, not at {level}")
    exact_literals = ", ".join(
        f"{_solve_critical_value(n, level)!r}D"
        for n in range(1, _MAX_EXACT_DEGREES + 1)
    )
    series = F.lit(0.0)
    for coefficient in reversed(_series_coefficients(level)):
        series = series / degrees + coefficient
    exact_value = F.get(F.expr(f"array({exact_literals})"), (degrees - 1).cast("int"))
    return F.when(degrees > _MAX_EXACT_DEGREES, series).otherwise(exact_value)


def _series_coefficients(level: float) -> list[float]:
    """Return the coefficients of the critical value's series expansion in ``1 / degrees``, lowest power first."""
    z = NormalDist().inv_cdf((1 + level) / 2)
    return [
        z,
        (z**3 + z) / 4,
        (5 * z**5 + 16 * z**3 + 3 * z) / 96,
        (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
        (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
    ]


@cache
def _solve_critical_value(degrees: int, level: float) -> float:
    low, high = 0.0, math.pi / 2
    while low < (angle := (low + high) / 2) < high:
        if _central_probability(angle, degrees) < level:
            low = angle
        else:
            high = angle
    return math.sqrt(degrees) * math.tan(angle)


def _central_probability(angle: float, degrees: int) -> float:
    """Compute ``P(|T| <= sqrt(degrees) * tan(angle))``, a finite sum for integer degrees of freedom."""
    is_odd = degrees % 2
    cosine = math.cos(angle)
    term, total = cosine**is_odd, 0.0
    for power in range(is_odd, degrees - 1, 2):
        total += term
        term *= cosine * cosine * (power + 1) / (power + 2)
    total *= math.sin(angle)
    return (angle + total) * 2 / math.pi if is_odd else total
