"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, followed by a join whose skewed partitions
Spark splits for high-degree nodes. No component has to fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskline.operators.joins import join_lookup
from duskline.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest id in its connected component.

    ``pairs`` holds undirected edges as two id columns. The smallest id in each component has no output row.
    """
    edges = materialize(_orient_edges(pairs))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("doc_id", "component_id")


def _orient_edges(pairs: DataFrame) -> DataFrame:
    oriented = pairs.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS lower"
    )
    return oriented.filter("node > lower").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_lookup(
        edges,
        _min_neighbours(edges).withColumnRenamed("node", "lower"),
        ["lower"],
        "left",
    )
    return joined.select("node", F.coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    neighbours = join_lookup(edges, _min_neighbours(edges), ["node"])
    return _orient_edges(
        neighbours.selectExpr("if(lower = lowest, node, lower)", "lowest")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("points_down", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("degree")
    )
    return degrees.filter("points_down = 1 AND degree > 1").count() == 0
