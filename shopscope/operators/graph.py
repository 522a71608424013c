"""Connected groups in graphs that are stored as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.config import scratch_path


def _written(df: DataFrame) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    It is computed once, while an eager checkpoint computes its input twice.
    """
    path = scratch_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def component_labels(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every id in the link columns ``a`` and ``b`` with the smallest id of its component.

    Each round, every id joins the neighbour (or itself) that comes first in an order drawn anew,
    and links are carried over to the ids that were joined.  This leaves at most three quarters of
    the ids on average, so the number of rounds grows with the logarithm of the graph's size, not
    with the length of its chains.  Neighbours are found as grouped minimums, which Spark
    pre-aggregates: an id linked with a third of all others is no hot reducer.  Each round is
    written to the shared checkpoint folder.  Null ids link with nothing.
    """
    given = _written(links.select(F.col(a).alias("u"), F.col(b).alias("v"))
                     .filter("u IS NOT NULL AND v IS NOT NULL").distinct())
    ids = given.select("u").union(given.select("v")).distinct()
    edges = given.filter("u <> v")
    steps = []
    while not edges.isEmpty():
        def drawn(column: str, turn: int = len(steps)):
            return F.struct(F.xxhash64(F.col(column), F.lit(turn)).alias("draw"), F.col(column).alias("id"))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        joined = _written(both.groupBy("u").agg(F.min(drawn("v")).alias("first"))
                          .select("u", F.least("first", drawn("u")).getField("id").alias("to")))
        steps.append(joined)
        edges = _written(edges.join(joined, "u").select(F.col("to").alias("u"), "v")
                         .join(joined.select(F.col("u").alias("v"), F.col("to").alias("w")), "v")
                         .select(F.least("u", "w").alias("u"), F.greatest("u", "w").alias("v"))
                         .filter("u <> v").distinct())
    if not steps:
        return ids.select(F.col("u").alias("id"), F.col("u").alias("label"))
    root = steps.pop()
    while steps:
        root = (steps.pop().join(root.select(F.col("u").alias("to"), F.col("to").alias("next")), "to", "left")
                .select("u", F.coalesce("next", "to").alias("to")))
    root = _written(root)
    lowest = root.groupBy("to").agg(F.min("u").alias("label"))
    labels = root.join(lowest, "to").select("u", "label")
    return ids.join(labels, "u", "left").select(F.col("u").alias("id"), F.coalesce("label", "u").alias("label"))


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label every node with the smallest node id reachable through shared ``via`` values.

    ``edges`` holds (node, via) pairs.  The nodes of a ``via`` value are linked with its smallest
    node only, so a value shared by many nodes gives as many links, not all pairs.
    """
    pairs = edges.select(F.col(node).alias("n"), F.col(via).alias("v")).distinct()
    lowest = pairs.groupBy("v").agg(F.min("n").alias("low"))
    return component_labels(pairs.join(lowest, "v"), "n", "low").withColumnRenamed("id", node)
