"""Merkle manifest of a table: one root digest, and for every row the path that proves it.

Rows are leaves.  Eight consecutive nodes share a parent, group by group, until one node is left;
the groups' last nodes, in group order, likewise lead to the root.  An aligned block of 512 nodes
keeps each of its levels as one string of concatenated hexadecimal digests.  A substring of eight
digests hashes to a parent, and the pieces before and after a node in it are its siblings.  The
blocks' own top nodes are dealt into blocks again, so no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelson.llm.common import lookup, stored
from keelson.operators.keys import consecutive_ids

#: Nodes that share a parent, levels of parents inside a block, hexadecimal digits of a digest.
FAN, LEVELS, WIDTH = 8, 3, 64
BLOCK = FAN**LEVELS
#: A path above a block takes a few kilobytes; more of them than this are joined by a shuffle.
MOST_PATHS = 20_000


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values in turn: '-' for null, else the UTF-8 length in bytes, ':' and the value."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings along its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings along a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""), 256)


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (FAN * WIDTH)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * FAN * WIDTH + 1, F.lit(FAN * WIDTH)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    run = F.substring(level, (at - at % FAN) * WIDTH + 1, F.lit(FAN * WIDTH))
    before = F.substring(run, F.lit(1), at % FAN * WIDTH)
    return F.struct(before.alias("before"), F.substring(run, (at % FAN + 1) * WIDTH + 1, F.lit(FAN * WIDTH)).alias("after"))


def _grow(nodes: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Blocks of trees, and for each (tree, block) the tree's root and the path that leads there.

    ``nodes`` has tree, total (nodes of that tree, ``most`` at the most), position (from 0), digest
    and row, which blocks carry along.
    """
    block = F.floor(F.col("position") / BLOCK).alias("block")
    members = F.array_sort(F.collect_list(F.struct("position", "digest", "row"))).alias("members")
    blocks = nodes.groupBy("tree", "total", block).agg(members)
    blocks = blocks.withColumn("level0", F.array_join(F.transform("members", lambda m: m["digest"]), ""))
    for k in range(LEVELS):
        level = F.col(f"level{k}")
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("total") > FAN**k, _parents(level)).otherwise(level))
    blocks = stored(blocks, "manifest-blocks")
    tops = blocks.select("tree", "block", F.ceil(F.col("total") / BLOCK).alias("total"), F.col(f"level{LEVELS}").alias("digest"))
    if most <= BLOCK:
        none = F.array().cast("array<struct<before: string, after: string>>")
        return blocks, tops.select("tree", "block", F.col("digest").alias("root"), none.alias("path"))
    upper = tops.select("tree", "total", F.col("block").alias("position"), "digest", F.lit(None).cast("string").alias("row"))
    above = _members(*_grow(upper, -(-most // BLOCK)))
    return blocks, stored(above.select("tree", F.col("position").alias("block"), "root", "path"), "manifest-paths")


def _members(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of the blocks with its whole path, and what else ``above`` says of its block."""

    def path(member: Column, i: Column) -> Column:
        runs = [F.when(F.col("total") > FAN**k, _siblings(F.col(f"level{k}"), F.floor(i / FAN**k).cast("int"))) for k in range(LEVELS)]
        own = F.filter(F.array(*runs), lambda run: run.isNotNull())
        return F.struct(member["position"].alias("position"), member["digest"].alias("digest"), member["row"].alias("row"), own.alias("own"))

    found = blocks.join(lookup(above, MOST_PATHS), ["tree", "block"])
    rest = [c for c in above.columns if c not in ("tree", "block", "path")]
    found = found.select("tree", *rest, F.col("path").alias("_above"), F.explode(F.transform("members", path)).alias("m"))
    return found.select("tree", *rest, "m.position", "m.digest", "m.row", F.concat("m.own", "_above").alias("path"))


def manifest(
    docs: DataFrame,
    columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"),
    group_column: str = "lang",
    id_column: str = "doc_id",
    claims: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per input row: id, leaf, claimed, subroot (its group's), root and path.

    A leaf digests ``columns``; within a group leaves ascend by id.  ``claims`` are values that
    someone says the columns have: ``claimed`` is the leaf of these, and the row is as the manifest
    knows it if ``fold(claimed, path)`` equals the root.

    The null group comes first and null ids come first in a group.  Rows with one id are ordered by
    their digest, so equal rows differ in their path only.  An empty table has no rows and no root.
    A text of any length is digested in one piece, and only digests are moved between tasks.  Other
    columns are left out.
    """
    claims = claims or {}
    leaves = docs.select(
        F.col(group_column).alias("group"),
        F.col(id_column).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        (row_digest([claims.get(c, F.col(c)) for c in columns]) if claims else F.lit(None).cast("string")).alias("claimed"),
    )
    leaves = consecutive_ids(stored(leaves, "manifest-leaves"), ["group", "id", "digest"], "n")
    groups = stored(leaves.groupBy("group").agg(F.min("n").alias("first"), F.count("*").alias("total")), "manifest-groups")
    groups = stored(consecutive_ids(groups, ["first"], "tree"), "manifest-trees")
    most, trees = groups.agg(F.coalesce(F.max("total"), F.lit(0)), F.count("*")).first()

    of_group = lookup(groups.withColumnRenamed("group", "_group"))
    row = F.struct("id", F.coalesce("claimed", "digest").alias("claimed")).alias("row")
    position = (F.col("n") - F.col("first")).alias("position")
    nodes = leaves.join(of_group, F.col("group").eqNullSafe(F.col("_group"))).select("tree", "total", position, "digest", row)
    blocks, above = _grow(nodes, most)

    roots = above.where("block = 0").select(
        F.lit(0).alias("tree"), F.lit(trees).alias("total"), (F.col("tree") - 1).alias("position"),
        F.col("root").alias("digest"), F.lit(None).cast("string").alias("row"),
    )
    top = _members(*_grow(roots, trees)).select(
        (F.col("position") + 1).alias("tree"), F.col("digest").alias("subroot"), F.col("root").alias("_root"), F.col("path").alias("_top")
    )
    above = above.join(top, "tree").select("tree", "block", "subroot", F.col("_root").alias("root"), F.concat("path", "_top").alias("path"))
    found = _members(blocks, stored(above, "manifest-roots"))
    return found.select("row.id", F.col("digest").alias("leaf"), "row.claimed", "subroot", "root", "path")
