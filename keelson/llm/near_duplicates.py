"""Jaccard join of documents' word shingles with signature trees.

Sets that could be similar are first brought together: minwise hashes in bands put a pair at the
threshold into one family but for one in a hundred million.  Inside a family a signature tree
holds, per node, the OR of its sets' bitmaps and their range of sizes.  The tree is traversed
against itself, and a pair of nodes is dropped when sizes or common bits rule out enough overlap,
or when all their sets are already connected; what is left is compared exactly.

A family too large for one task is dealt out in blocks that share some of its sets.  Sets that
then lie outside its largest component are compared with every block, so no link is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, lookup, stored
from keelson.llm.components import components
from keelson.llm.words import column_shingles, mix

BANDS, ROWS = 40, 6
BITS = 2048
FAN = 8
BLOCK = 4096
PIVOTS = 32
_FACTORS = np.random.default_rng(31).integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)


def set_key(shingles: np.ndarray) -> int:
    """Equal sets have equal keys; 0 is the empty set's."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0]) if len(shingles) else 0


def band_keys(shingles: np.ndarray) -> np.ndarray:
    least = np.full((BANDS * ROWS, 1), 2**32 - 1, np.uint32)
    for at in range(0, len(shingles), 2000):
        part = (shingles[at : at + 2000] >> np.uint64(16)).astype(np.uint32)
        least = np.minimum(least, (_FACTORS * part).min(axis=1, keepdims=True))
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T.astype(np.uint64):
        keys = mix(keys * np.uint64(1_000_003) + row)
    return keys.view(np.int64)


class SignatureTree:
    """OR-combined bitmaps and size ranges of sets, ``FAN`` nodes to a parent."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        bits = np.zeros((len(sets), BITS), bool)
        for row, own in zip(bits, sets):
            row[(own & np.uint64(BITS - 1)).astype(np.int64)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        size = np.array([len(s) for s in sets])
        spare = size - bits.sum(axis=1)
        self.levels = [(maps, size, size, spare)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, spare = self.levels[-1]
            at = np.arange(0, len(maps), FAN)
            folds = ((np.bitwise_or, maps), (np.minimum, low), (np.maximum, high), (np.maximum, spare))
            self.levels.append(tuple(f.reduceat(x, at, axis=0) for f, x in folds))

    def pairs(self, least: float, labels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of sets that may reach the least similarity and have different labels."""
        same = [labels]
        for _ in self.levels[1:]:
            at = np.arange(0, len(same[-1]), FAN)
            low, high = np.minimum.reduceat(same[-1], at), np.maximum.reduceat(same[-1], at)
            lowest = np.minimum.reduceat(np.where(same[-1] < 0, -1, 0), at)
            same.append(np.where((low == high) & (lowest == 0), low, -1))
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            level, a, b = stack.pop()
            if len(a) > 20_000:
                stack += [(level, a[i : i + 20_000], b[i : i + 20_000]) for i in range(0, len(a), 20_000)]
                continue
            maps, low, high, spare = self.levels[level]
            keep = (same[level][a] < 0) | (same[level][a] != same[level][b])
            keep &= (high[a] >= least * low[b]) & (high[b] >= least * low[a])
            a, b = a[keep], b[keep]
            common = np.bitwise_count(maps[a] & maps[b]).sum(axis=1, dtype=np.int64) + np.minimum(spare[a], spare[b])
            keep = common >= least / (1 + least) * (low[a] + low[b]) - 1e-6
            a, b = a[keep], b[keep]
            if level == 0:
                yield a[a < b], b[a < b]
            elif len(a):
                below = len(self.levels[level - 1][0])
                left = (a[:, None, None] * FAN + np.arange(FAN)[:, None] + np.zeros(FAN, np.int64)).ravel()
                right = (b[:, None, None] * FAN + np.zeros((FAN, 1), np.int64) + np.arange(FAN)).ravel()
                keep = (left < below) & (right < below) & (left <= right)
                stack.append((level - 1, left[keep], right[keep]))


def join_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[list[int]]:
    """Groups of sets that links with a similarity of ``percent`` or more connect.

    Sets with one label count as connected already, and so do sets that earlier links connect; a
    set that took part in no new link is left out.
    """
    parent = list(range(int(labels.max()) + 1)) if len(labels) else []
    linked = set()

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def connect(i: int, j: int) -> None:
        a, b = root(labels[i]), root(labels[j])
        if a != b:
            parent[max(a, b)] = min(a, b)
            linked.update((i, j))

    size = np.array([len(s) for s in sets])
    if len(sets) > 4 * FAN:
        flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(size)[:-1]])
        for pivot in np.linspace(0, len(sets) - 1, 8).astype(int):
            own = sets[pivot]
            found = own[np.searchsorted(own, flat).clip(0, len(own) - 1)] == flat
            common = np.add.reduceat(found.astype(np.int64), starts)
            for i in np.flatnonzero(100 * common >= percent * (size + len(own) - common)):
                connect(int(i), int(pivot))
    now = np.array([root(x) for x in labels])
    for left, right in SignatureTree(sets).pairs(percent / 100, now):
        for i, j in zip(left.tolist(), right.tolist()):
            if root(labels[i]) != root(labels[j]):
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (size[i] + size[j] - common):
                    connect(i, j)
    groups = defaultdict(list)
    for i in sorted(linked):
        groups[root(labels[i])].append(i)
    return list(groups.values())


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = list(column_shingles(part.column(1), words))
                yield pa.record_batch(
                    [part.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([set_key(s) for s in sets], pa.int64())]
                    + [pa.array([band_keys(s) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    names=["id", "n_shingles", "set_key", "bands"],
                )

    return docs.mapInArrow(read, "id long, n_shingles long, set_key long, bands array<long>")


def _links(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups inside every (family, block) of members (id, set_key, label, family, block), as links."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = list(column_shingles(part.column(0), words))
                mine = pa.array([set_key(s) == key for s, key in zip(sets, part.column(1).to_pylist())], pa.bool_())
                columns = [*part.columns[1:], pa.array(sets, pa.list_(pa.uint64())).cast(pa.list_(pa.int64()), safe=False)]
                yield pa.record_batch(columns, names=["set_key", "label", "family", "block", "shingles"]).filter(mine)

    def match(table: pa.Table) -> pa.Table:
        keys, first = np.unique(table["set_key"].to_numpy(), return_index=True)
        table = table.take(first)
        sets = [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        order = sorted(range(len(sets)), key=lambda i: (int(sets[i][0]), len(sets[i])))
        _, labels = np.unique(table["label"].to_numpy()[order], return_inverse=True)
        keys = keys[order]
        # Every group is sent as links to its smallest key, so only groups in several blocks are left to join.
        groups = [np.sort(keys[group]) for group in join_sets([sets[i] for i in order], labels, percent)]
        a = np.concatenate([g[1:] for g in groups] or [keys[:0]])
        b = np.concatenate([np.repeat(g[:1], len(g) - 1) for g in groups] or [keys[:0]])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    side = lookup(members.withColumnRenamed("id", "_id"))
    texts = docs.join(side, docs["id"] == side["_id"]).select("text", "set_key", "label", "family", "block")
    kind = "set_key long, label long, family long, block long, shingles array<long>"
    return texts.mapInArrow(read, kind).groupBy("family", "block").applyInArrow(match, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """One row per input row: id, n_shingles and component_id, the smallest id reachable by links.

    Two documents link when their sets of ``words``-word shingles, A-Z in lower case, have a
    Jaccard similarity of ``percent`` % or more.  A text with fewer words has its word sequence as
    the one shingle.  Null, empty and blank texts have none, link with nothing and keep their own
    id.  Null ids stay null unless linked.  Other columns are left out.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stored(_sketches(texts, words), "shingle-sketches")
    full = rows.where("n_shingles > 0")
    sets = stored(full.groupBy("set_key").agg(F.min("id").alias("id"), F.first("bands").alias("bands")), "shingle-sets")
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_key").alias("a"), F.max("set_key").alias("z")).where("a < z")
    near = banded.join(stored(shared.select("band", "a"), "shared-bands"), "band").select("a", F.col("set_key").alias("b"))
    families = stored(components(near).withColumnsRenamed({"node": "set_key", "component": "family"}), "families")
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / block).alias("blocks"))
    placed = sets.drop("bands").join(families, "set_key").join(lookup(stored(blocks, "family-blocks")), "family")
    placed = stored(placed.withColumn("own", F.pmod(F.xxhash64("set_key"), "blocks")), "family-members")

    pivot = F.pmod(F.xxhash64("set_key", F.lit(7)), F.col("blocks") * block) < PIVOTS
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    dealt = F.explode(F.when((F.col("blocks") > 1) & pivot, everywhere).otherwise(F.array("own"))).alias("block")
    first = placed.select("id", "set_key", F.col("set_key").alias("label"), "family", dealt)
    links = stored(_links(first, texts, words, percent), "set-links")
    groups = stored(components(links), "set-groups")

    large = placed.where("blocks > 1")
    if not large.isEmpty():
        found = large.join(groups, large["set_key"] == groups["node"], "left").select(
            large["*"], F.coalesce("component", "set_key").alias("label")
        )
        found = stored(found, "large-families")
        sizes = found.groupBy("family", "label").count()
        main = sizes.groupBy("family").agg(F.max_by("label", F.struct("count", "label")).alias("main"))
        outside = found.join(lookup(stored(main, "main-groups")), "family").withColumn("out", F.col("label") != F.col("main"))
        parts = outside.groupBy("family").agg(F.ceil(F.sum(F.col("out").cast("long")) / block).alias("parts"))
        outside = outside.join(lookup(stored(parts, "outside-parts")), "family").where("parts > 0")
        part = F.pmod(F.xxhash64("set_key", F.lit(9)), "parts")
        all_parts = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        of_block = F.transform(all_parts, lambda p: F.col("own") * F.col("parts") + p)
        of_part = F.transform(everywhere, lambda b: b * F.col("parts") + part)
        both = F.when(F.col("out"), F.array_union(of_block, of_part)).otherwise(of_block)
        second = outside.select("id", "set_key", "label", "family", F.explode(both).alias("block"))
        more = _links(second, texts, words, percent)
        groups = stored(components(links.union(more)), "set-groups")

    named = sets.select("set_key", "id").join(groups, sets["set_key"] == groups["node"])
    least = stored(named.groupBy("component").agg(F.min("id").alias("least")), "group-ids")
    of_set = stored(named.join(least, "component").select("set_key", "least"), "set-ids")
    alone = sets.select("set_key", "id").join(of_set, "set_key", "left").select(
        F.col("set_key").alias("_key"), F.coalesce("least", "id").alias("component_id")
    )
    return rows.join(stored(alone, "component-ids"), F.col("set_key") == F.col("_key"), "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def grouped_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    groups = near_duplicate_groups(documents(spark, folder), words=4, percent=85)
    return groups.withColumnRenamed("id", "doc_id")
