"""Traversal of the zone hierarchy, which may be arbitrarily deep and may contain cycles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.scratch import materialize


def descendants(zones: DataFrame, roots: DataFrame) -> DataFrame:
    """Return every ``zone_id`` at or below each ``root_zone_id``, with the shortest distance as ``levels_below``.

    Uses pointer jumping: each zone tracks the roots found so far and its ancestor exactly ``stride`` levels up.
    Inheriting that ancestor's links doubles the stride, so a tree of depth *d* takes log2(*d*) joins.
    The traversal ends when no root is at the maximum distance searched, which is guaranteed even with cycles.
    """
    levels = F.col("levels")
    is_root = F.col("is_root")
    root_links = roots.select(
        F.col("root_zone_id").alias("zone_id"),
        F.col("root_zone_id").alias("above"),
        F.lit(True).alias("is_root"),
        F.lit(0).alias("levels"),
    )
    parent_links = zones.filter(F.col("parent_id").isNotNull()).select(
        "zone_id", "parent_id", F.lit(False), F.lit(1)
    )
    links = materialize(root_links.distinct().union(parent_links))
    stride = 1

    while not links.filter(is_root & (levels == stride - 1)).isEmpty():
        inherited_links = (
            links.filter(~is_root)
            .select("zone_id", F.col("above").alias("via"))
            .join(links.withColumnRenamed("zone_id", "via"), "via")
            .select("zone_id", "above", "is_root", (levels + stride).alias("levels"))
        )
        candidate_links = links.filter(is_root).union(inherited_links)
        links = materialize(
            candidate_links.groupBy("zone_id", "above", "is_root").agg(
                F.min(levels).alias("levels")
            )
        )
        stride *= 2

    descendants_df = links.filter(is_root)
    return descendants_df.select(
        F.col("above").alias("root_zone_id"), "zone_id", levels.alias("levels_below")
    )
