"""Number parsing and formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in ASCII digits; the sign, decimal point, exponent and surrounding spaces are optional.
_NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_numeric(column: str) -> Column:
    """Check whether a string is a finite decimal number. A plain cast also accepts ``NaN``, ``12d`` and ``0x1p3``."""
    return F.expr(
        f"{column} RLIKE r'{_NUMBER_PATTERN}' AND abs(try_cast({column} AS DOUBLE)) < double('inf')"
    )


def parse_number(column: str) -> Column:
    """Parse a numeric string as a double. Return null for any other input."""
    return F.when(is_numeric(column), F.col(column).try_cast("double"))


def format_measure(column: str, scale: int = 3) -> Column:
    """Format a measure as a chart label such as ``1,234.500``, rounding with HALF_UP rather than HALF_EVEN."""
    return F.format_number(F.col(column).cast(f"decimal(38,{scale})"), scale)
