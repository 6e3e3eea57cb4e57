"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.workspace import materialize, new_work_folder


def _point_to_smallest(pairs: DataFrame, keep_self: bool) -> DataFrame:
    """For rows (node, other): link each ``other`` to the smallest of its node's neighbourhood."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    if keep_self:  # the node itself may be the smallest
        smallest = smallest.withColumn("least", F.least("node", "least"))
        pairs = pairs.where(F.col("other") > F.col("node"))
    return pairs.join(smallest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (src, dst); component is the smallest node reached.

    Two steps alternate until nothing changes: every node links its larger
    neighbours to the smallest node it knows, then its smaller ones. The graph
    turns into one star per component in a number of rounds that grows with the
    logarithm of its size. Neighbourhoods are only reduced to their smallest
    member, never gathered. Each round is written to shared storage, so lost
    executors cost one round at most.
    """
    spark = edges.sparkSession
    folder = new_work_folder(spark, "components")
    sizes = None
    links = materialize(
        edges.where("src <> dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct(),
        f"{folder}/round-0",
    )
    for step in range(1, 100):
        both = links.select(F.inline(F.expr("array(struct(a AS node, b AS other), struct(b AS node, a AS other))")))
        large = _point_to_smallest(both, keep_self=True).select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.distinct()
        small = _point_to_smallest(large, keep_self=False)
        links = materialize(
            small.select(F.inline(F.expr("array(struct(node AS a, least AS b), struct(other AS a, least AS b))")))
            .where("a <> b")
            .distinct(),
            f"{folder}/round-{step}",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == sizes:
            break
        sizes = now
    else:
        raise RuntimeError("the components did not settle")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
