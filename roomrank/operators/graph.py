"""Connected components of an undirected graph with the large-star / small-star iteration.

Each round is a few aggregates and joins keyed by node; the number of rounds
grows with the logarithm of the component size rather than its diameter.
Edge sets are written to the session's checkpoint folder after every round,
so lineage stays one round long and a lost executor recomputes one round.
Nodes with names are numbered first, so the rounds move numbers and each name
only crosses the network before and after them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roomrank.session import run_dir, stored


def _canonical(edges: DataFrame, part: str) -> DataFrame:
    """Undirected edges as (part, a, b) with a > b, once each; self-loops dropped."""
    return edges.select(
        part,
        F.greatest("src", "dst").alias("a"),
        F.least("src", "dst").alias("b"),
    ).filter(F.col("a") != F.col("b")).distinct()


def _large_star(e: DataFrame, part: str) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's closed neighbourhood.

    The per-node minimum is a map-side-combined aggregate joined back on the
    node; a component's centre, adjacent to the whole component after a few
    rounds, is then a skewed join key that AQE splits, not one window task.
    """
    both = e.select(part, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(part, F.col("b").alias("u"), F.col("a").alias("v"))
    )
    mins = both.groupBy(part, "u").agg(F.min("v").alias("_min"))
    return both.filter(F.col("v") > F.col("u")).join(mins, [part, "u"]).select(
        part, F.col("v").alias("a"), F.least(F.col("u"), F.col("_min")).alias("b")
    ).distinct()


def _small_star(e: DataFrame, part: str) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them (same aggregate-and-join form)."""
    mins = e.groupBy(part, "a").agg(F.min("b").alias("m"))
    with_m = e.join(mins, [part, "a"])
    moved = with_m.select(part, F.col("b").alias("a"), F.col("m").alias("b"))
    own = with_m.select(part, "a", F.col("m").alias("b"))
    return moved.unionByName(own).filter(F.col("a") != F.col("b")).distinct()


def _is_star(e: DataFrame, part: str) -> bool:
    """Whether every node has one edge to a smaller node that has none itself: then no round changes anything."""
    ends = F.inline(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
    ))
    nodes = e.select(part, ends).groupBy(part, "node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.filter("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(spark: SparkSession, edges: DataFrame, part: str) -> DataFrame:
    """(part, node, component_node): the smallest node of each node's component, within ``part``.

    ``edges`` has ``part, src, dst``. Iterates large-star then small-star until
    the edges form a star around each component's smallest node.
    """
    base = run_dir(spark, "components")
    if edges.schema["src"].dataType == StringType():
        return _named_components(spark, edges, part, base)
    e = stored(_canonical(edges, part), f"{base}/0")
    i = 0
    while not _is_star(e, part):
        i += 1
        e = stored(_small_star(_large_star(e, part), part), f"{base}/{i}")
    nodes = _nodes(edges, part)
    parent = e.select(part, F.col("a").alias("node"), F.col("b").alias("_root"))
    return nodes.join(parent, [part, "node"], "left").select(
        part, "node", F.coalesce("_root", "node").alias("component_node")
    )


def _nodes(edges: DataFrame, part: str) -> DataFrame:
    return edges.select(part, F.explode(F.array("src", "dst")).alias("node")).distinct()


def _named_components(spark: SparkSession, edges: DataFrame, part: str, base: str) -> DataFrame:
    """:func:`connected_components` of text nodes, over numbers that are in the order of the texts."""
    edges = stored(edges.select(part, "src", "dst"), f"{base}/edges")
    in_order = _nodes(edges, part).repartitionByRange("node").sortWithinPartitions("node")
    # Written once, so that a task run again can't number its nodes anew.
    nodes = stored(in_order.withColumn("id", F.monotonically_increasing_id()), f"{base}/nodes")
    number_of = lambda end: nodes.select(part, F.col("node").alias(end), F.col("id").alias(f"_{end}"))
    numbered = edges.join(number_of("src"), [part, "src"]).join(number_of("dst"), [part, "dst"])
    groups = connected_components(spark, numbered.select(part, F.col("_src").alias("src"), F.col("_dst").alias("dst")), part)
    found = nodes.join(groups.withColumnRenamed("node", "id"), [part, "id"], "left")
    root = nodes.select(part, F.col("id").alias("component_node"), F.col("node").alias("_root"))
    return found.join(root, [part, "component_node"], "left").select(
        part, "node", F.coalesce("_root", "node").alias("component_node")
    )
