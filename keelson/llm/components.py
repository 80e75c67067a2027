"""Connected components of a graph that no single task could hold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import lookup, stored

#: So many members of a large family are in each of its blocks.
PIVOTS = 32


def _open_nodes(edges: DataFrame) -> int:
    """How many nodes lead to a smaller one and have another edge besides."""
    up, down = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")), edges.select("b", F.lit(0))
    degrees = up.union(down).groupBy("node").agg(F.sum("up").alias("up"), F.count("*").alias("n"))
    return degrees.where("up > 0 and n > 1").count()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until every edge leads to its component's smallest node: each node's
    larger neighbours, then its smaller ones, are linked to the smallest node it knows.  Minima
    are combined before the shuffle and joined back, so no task gathers a node's neighbours.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while _open_nodes(edges):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(larger.distinct(), "edges")
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        ends = F.explode(F.array_distinct(F.array("a", F.when(F.col("b") != F.col("m"), F.col("b")).otherwise(F.col("a")))))
        edges = stored(edges.join(least, "a").select(ends.alias("a"), F.col("m").alias("b")).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def linked_groups(
    members: DataFrame, link: Callable[[DataFrame], DataFrame], block: int, weight: Column | None = None
) -> DataFrame:
    """(node, component) of all links between members of one family.

    ``members`` is stored and has node, family and what else ``link`` needs; a node may be in
    several families.  ``link`` gets them with a label and a block and returns links (a, b) inside
    every (family, block) that connect all nodes with a link there; equal labels count as connected.

    A family of more than ``block`` members is dealt out in blocks that share some of them.  Those
    that then lie outside its largest component are compared with every block, so no link is lost.
    ``weight`` counts a member as more than one, where members differ much in size.
    """
    columns, weight = members.columns, F.lit(1) if weight is None else weight
    sizes = stored(members.groupBy("family").agg(F.ceil(F.sum(weight) / block).alias("blocks")), "family-blocks")
    placed = members.join(lookup(sizes), "family").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    pivot = F.pmod(F.xxhash64("node", F.lit(7)), F.col("blocks") * block) < PIVOTS
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = F.explode(F.when((F.col("blocks") > 1) & pivot, everywhere).otherwise(F.array("own"))).alias("block")
    links = stored(link(placed.select(*columns, F.col("node").alias("label"), dealt)), "links")
    groups = stored(components(links), "groups")
    if sizes.where("blocks > 1").isEmpty():
        return groups

    known = groups.select(F.col("node").alias("_node"), "component")
    found = placed.where("blocks > 1").join(known, F.col("node") == F.col("_node"), "left")
    found = stored(found.withColumn("label", F.coalesce("component", "node")).drop("_node", "component"), "large-families")
    counts = found.groupBy("family", "label").count()
    main = counts.groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
    outside = found.join(lookup(stored(main, "main-groups")), "family").withColumn("out", F.col("label") != F.col("main"))
    parts = outside.groupBy("family").agg(F.ceil(F.sum(F.col("out").cast("long") * weight) / block).alias("parts"))
    outside = outside.join(lookup(stored(parts, "outside-parts")), "family").where("parts > 0")
    part = F.pmod(F.xxhash64("node", F.lit(9)), "parts")
    all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    of_block = F.transform(all_parts, lambda p: F.col("own") * F.col("parts") + p)
    of_part = F.transform(everywhere, lambda b: b * F.col("parts") + part)
    both = F.when(F.col("out"), F.array_union(of_block, of_part)).otherwise(of_block)
    more = link(outside.select(*columns, "label", F.explode(both).alias("block")))
    return stored(components(links.union(more)), "groups")
