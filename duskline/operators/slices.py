"""Split time ranges into one-day slices for log service requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.functions.times import DAY_SECONDS, add_seconds, seconds_between


def explode_day_slices(ranges: DataFrame) -> DataFrame:
    """Explode each row into one-day slices of ``range_start`` to ``range_end``, latest first.

    The service expects closed ranges, so slice 1 ends one second before ``range_end``. Each subsequent slice ends
    where the previous one starts, and the earliest is clamped to ``range_start``. Adds the columns
    ``slice_no``, ``slice_start`` and ``slice_end``.
    """
    range_start = F.col("range_start")
    inclusive_end = add_seconds(F.col("range_end"), -1)
    num_slices = F.ceil(seconds_between(range_start, inclusive_end) / DAY_SECONDS).cast(
        "int"
    )
    exploded_df = ranges.withColumn(
        "slice_no", F.explode(F.when(num_slices > 0, F.sequence(F.lit(1), num_slices)))
    )
    slice_end = inclusive_end - (F.col("slice_no") - 1).cast("interval day")
    slice_start = F.greatest(add_seconds(slice_end, -DAY_SECONDS), range_start)
    return exploded_df.withColumns({"slice_start": slice_start, "slice_end": slice_end})
