"""Column expressions shared by the text operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to a 64-bit integer."""
    return F.col("doc_id").cast("long").alias("doc_id")


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column, pattern: str) -> Column:
    """Extract all leftmost, non-overlapping matches of a regular expression."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it per element in an array function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums by recursive doubling in O(n log n). Repeated appends would take O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc, lambda total, i: total + F.coalesce(F.get(acc, i - stride), F.lit(0))
        )

    return let(
        numbers,
        lambda items: F.aggregate(
            F.sequence(F.lit(0), _doubling_steps(items)), items, scan_step
        ),
    )


def _doubling_steps(items: Column) -> Column:
    return F.floor(F.log2(F.size(items) + 1))


def merged_spans(spans: Column) -> Column:
    """Sort half-open spans and merge those that overlap or are adjacent. The first struct field must be ``start``.

    Additional fields are taken from the first span of each merged group.
    """

    def merge(ordered: Column, ends: Column) -> Column:
        first_spans = F.filter(
            ordered, lambda span, i: (i == 0) | (span["start"] > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends,
            lambda end, i: F.coalesce(
                end < F.get(ordered, i + 1)["start"], F.lit(True)
            ),
        )
        return F.zip_with(
            first_spans, merged_ends, lambda span, end: span.withField("end", end)
        )

    return let(
        F.sort_array(spans),
        lambda ordered: let(
            F.sort_array(ordered["end"]), lambda ends: merge(ordered, ends)
        ),
    )
