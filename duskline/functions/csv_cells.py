"""Strict splitting of CSV lines. Spark's CSV parser repairs malformed quoting, which hides truncated lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the next cell: either quoted with inner quotes doubled, or without commas and quotes.
_CELL_PATTERN = r',(?:"((?:[^"]++|"")*+)"|([^",]*+))'


def split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. Return null if the quoting is malformed."""
    prefixed_line = F.concat(F.lit(","), line)
    # A line never contains a newline, so it is a safe replacement for the comma delimiter.
    delimited = F.substr(
        F.regexp_replace(prefixed_line, _CELL_PATTERN, "\n$1$2"), F.lit(2)
    )
    unquoted = F.split(F.replace(delimited, F.lit('""'), F.lit('"')), "\n")
    properly_quoted = prefixed_line.rlike(rf"\A(?:{_CELL_PATTERN})++\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        properly_quoted, unquoted
    )
