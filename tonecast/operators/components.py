"""Connected components of a large graph by alternating star steps.

Every step rewires the links towards each node's smallest neighbour, until
each node hangs on the smallest node of its component. All state lives in
Spark tables; nothing is gathered by the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonecast.session import stored

# A node's links are dealt over this many tasks, so a hub does not fill one.
_SPREAD = 16


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of longs).

    ``component`` is the smallest node reachable. Links may repeat, point
    either way or lead from a node to itself; nulls are ignored. No links
    give no rows.
    """
    a, b = (links[c].cast("long") for c in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull())
    edges = stored(edges.distinct(), "component_links")
    while True:
        edges = stored(_small_star(_large_star(edges)).distinct(), "component_links")
        # Done when every node that hangs on another hangs on one only and has
        # none hanging on it. A node on two roots still joins their groups.
        heads = edges.select(F.col("v").alias("u")).distinct()
        if edges.join(heads, "u", "left_semi").isEmpty() and edges.groupBy("u").count().where("count > 1").isEmpty():
            break
    members = edges.groupBy("u").agg(F.min("v").alias("v"))
    roots = members.select(F.col("v").alias("u"), "v").distinct()
    return members.unionByName(roots).distinct().toDF("node", "component")


def _told(links: DataFrame, low: DataFrame, spread_on: str) -> DataFrame:
    """``links`` with the ``low`` of their ``u``; a hub's links meet it in several tasks."""
    parts = low.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))
    return links.withColumn("part", F.pmod(F.hash(spread_on), F.lit(_SPREAD))).join(parts, ["u", "part"], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    near = both.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    # Only nodes with neighbours on both sides change anything.
    moved = near.where("low < u AND high > u").select("u", "low")
    down = edges.select(F.col("v").alias("u"), F.col("u").alias("w"))
    return _told(down, moved, "w").select(F.col("w").alias("u"), F.coalesce("low", "u").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    lowest = _told(edges, edges.groupBy("u").agg(F.min("v").alias("low")), "v")
    pairs = F.array(F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v")))
    return lowest.select(F.inline(pairs)).where("u != v")
