"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velodock.session import shared_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (``a``, ``b``, both bigint) to a root of its component.

    Each pass points every node at the neighbour, or itself, that comes first in a hashed
    order, and replaces the edges by those between the nodes pointed at.  The graph shrinks
    by a constant factor on average whatever its shape, so long chains need few passes.
    Neighbourhoods are only ever reduced by a minimum with map-side combine, so a node
    with millions of links costs no task more than its share.  Passes are checkpointed and
    survive lost executors.

    Returns ``node``, ``root``.  Loops, repeated edges and edges with a null end are
    ignored; an empty graph gives no rows.
    """
    shared_root(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    labels = None
    turn = 0
    while not edges.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), c.alias("n"))
        both = edges.union(edges.select("b", "a"))
        first = (both.groupBy(F.col("a").alias("node"))
                 .agg(F.min(order(F.col("b"))).alias("m"))
                 .select("node", F.least("m", order(F.col("node")))["n"].alias("next"))
                 .checkpoint())
        labels = (first.withColumnRenamed("next", "root") if labels is None else
                  labels.join(first.withColumnRenamed("node", "root"), "root", "left")
                  .select("node", F.coalesce("next", "root").alias("root")))
        edges = (edges
                 .join(first.select(F.col("node").alias("a"), F.col("next").alias("a2")), "a")
                 .join(first.select(F.col("node").alias("b"), F.col("next").alias("b2")), "b")
                 .where("a2 <> b2")
                 .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                 .distinct().checkpoint())
        turn += 1
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
