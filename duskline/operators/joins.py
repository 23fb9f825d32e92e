"""Joins that scale when both sides grow with the fleet or the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_UNBOUNDED_PARTITIONS = 1_000_000
_COPIES_PER_SALT = 1_000
_MAX_SALTS_PER_PARTITION = 8


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one or a few rows per key, allowing skewed keys to be split across tasks.

    Adaptive query execution (AQE) broadcasts a small lookup and otherwise splits skewed partitions. Splitting
    requires both sides to come directly from a shuffle, which a lookup just grouped by the join key does not.
    A no-op ``coalesce`` makes Spark discard that known partitioning.
    """
    return df.join(lookup_df.coalesce(_UNBOUNDED_PARTITIONS), list(join_keys), how)


def with_merge_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for rows exploded from responses or files.

    Spark's size estimate ignores that one response explodes into thousands of rows, and shrinks further as fields
    are projected. Without the hint it would treat any number of rows as a small table and broadcast them.
    """
    return df.hint("merge")


def join_devices(df: DataFrame, devices: DataFrame, how: str = "full") -> DataFrame:
    """Join in the device columns and a ``registered`` flag, which is false if no device matches."""
    registry_df = devices.withColumn("registered", F.lit(True))
    return join_lookup(df, registry_df, ["device_id"], how).fillna(
        False, ["registered"]
    )


def anti_join(
    df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in ``existing_df``, using a sort-merge join that can spill to disk.

    Keys compress so well that Spark, estimating from file size, would broadcast millions of them. An outer join
    is used because Spark would push an anti join below the aggregations that reduce the row count.
    """
    existing_keys = existing_df.select(*join_keys, F.lit(True).alias("_known")).hint(
        "merge"
    )
    return (
        df.join(existing_keys, list(join_keys), "left")
        .filter("_known IS NULL")
        .select(*df.columns)
    )


def fan_out(
    df: DataFrame, receivers: DataFrame, join_key: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Replicate each row to every receiver with the same ``join_key``. Both inputs are read more than once.

    AQE sizes tasks by their input, so a key with many rows and many receivers would run in a single task. To avoid
    this, rows are salted by ``salt_cols``, with a salt count proportional to the key's output size: a rare key is
    not split, while the hottest key is spread across all partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = df.selectExpr(join_key, "true AS is_row").union(
        receivers.selectExpr(join_key, "false")
    )
    target_salts = f"ceil(count_if(is_row) / {_COPIES_PER_SALT} * count_if(NOT is_row))"
    max_salts = f"least(count_if(is_row), {num_partitions * _MAX_SALTS_PER_PARTITION})"
    salt_counts = tagged_keys.groupBy(join_key).agg(
        F.expr(f"greatest(1, least({target_salts}, {max_salts})) AS _salts")
    )

    salted_df = join_lookup(df, salt_counts, [join_key]).withColumn(
        "_salt", F.pmod(F.hash(*salt_cols), "_salts")
    )
    replicated_df = join_lookup(receivers, salt_counts, [join_key]).withColumn(
        "_salt", F.expr("explode(sequence(0, _salts - 1))")
    )
    left, right = (
        side.drop("_salts").repartition(num_partitions, join_key, "_salt")
        for side in (salted_df, replicated_df)
    )
    return left.join(right.hint("merge"), [join_key, "_salt"]).drop("_salt")
