"""Near duplicates by compressed minwise registers.

The hashes of a text's word shingles fall into buckets.  A bucket's register keeps the least of its
hashes in 16 bits: its number of leading zeros and the 10 bits after the first one, which is nearly
as telling as the whole hash at any size of set.  An empty bucket copies a filled one, chosen by an
order of its own that all texts share.  Sets with an equal band of registers are brought together.
The share of equal registers, less what chance makes equal, then estimates their similarity, and
pairs that may reach the threshold are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.common import documents, lookup, stored
from keelson.llm.components import components, linked_groups
from keelson.llm.words import column_shingles, mix, text_blocks

#: Registers in a band, and the chance that a pair right at the threshold shares no band.
ROWS, MISSED = 6, 1e-8
#: Bits kept of a hash after its first one, and bits of the hash that a register describes.
MANTISSA, BITS = 10, 53
#: Standard errors by which an estimate may fall short before a pair is ruled out.
ERRORS = 6
#: Sets compared with each other in one piece; so many shingles count as another set.
BLOCK, SET_SHINGLES = 4096, 1000


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISSED) / math.log1p(-((percent / 100) ** ROWS)))


@lru_cache
def _donors(buckets: int) -> np.ndarray:
    """For each bucket an order of all buckets, in which it looks for a filled one."""
    return np.random.default_rng(613).random((buckets, buckets)).argsort(axis=1).argsort(axis=1).astype(np.uint16)


def registers(shingles: np.ndarray, buckets: int) -> tuple[np.ndarray, int]:
    """The registers of a sorted, non-empty array of hashes, and how many were filled by it."""
    own, least = np.unique(shingles & np.uint64(buckets - 1), return_index=True)
    own = own.astype(np.int64)
    part, exponent = np.frexp((shingles[least] >> np.uint64(64 - BITS)).astype(np.float64))
    found = (BITS - exponent) * 2**MANTISSA + np.maximum((2 * part - 1) * 2**MANTISSA, 0).astype(np.int64)
    out = np.empty(buckets, np.uint16)
    out[own] = found
    empty = np.setdiff1d(np.arange(buckets), own, assume_unique=True)
    out[empty] = found[_donors(buckets)[np.ix_(empty, own)].argmin(axis=1)]
    return out, len(own)


def similarity(equal: np.ndarray, size: float, sizes: np.ndarray, buckets: int) -> np.ndarray:
    """Estimated Jaccard similarity from the share of equal registers.

    With a and b hashes in a bucket, two different least ones get the same register with a chance
    of about 0.72 * 2^-10 * a * b / ((a + b) * (a + b - 1)).
    """
    a, b = max(1.0, size / buckets), np.maximum(1, sizes / buckets)
    chance = 0.72 * 2.0**-MANTISSA * a * b / ((a + b) * (a + b - 1))
    return (equal - chance) / (1 - chance)


def join_similar(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) between sets that connect all with a similarity of ``percent`` or more.

    Sets with an equal label count as connected already.
    """
    bands, least = band_count(percent), percent / 100
    buckets = 1 << (bands * ROWS - 1).bit_length()
    made = [registers(own, buckets) for own in sets]
    prints, filled = np.stack([m[0] for m in made]), np.array([m[1] for m in made])
    banded = np.ascontiguousarray(prints[:, : bands * ROWS]).view(f"V{2 * ROWS}")
    banded = np.unique(banded, return_inverse=True)[1].reshape(len(sets), bands).astype(np.int32)
    sizes = np.array([len(own) for own in sets])
    ends = np.cumsum(sizes)
    words, flat = np.unique(np.concatenate(sets), return_inverse=True)
    held, labels, links = np.zeros(len(words), bool), labels.copy(), []
    for i in range(len(sets) - 1):
        rest = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
        rest = rest[(np.minimum(sizes[rest], sizes[i]) >= least * np.maximum(sizes[rest], sizes[i]) - 1e-9)]
        rest = rest[(banded[rest] == banded[i]).any(axis=1)]
        if not len(rest):
            continue
        error = np.sqrt(least * (1 - least) / np.minimum(filled[rest], filled[i]))
        equal = (prints[rest] == prints[i]).mean(axis=1)
        rest = rest[similarity(equal, sizes[i], sizes[rest], buckets) >= least - ERRORS * error]
        own = flat[ends[i] - sizes[i] : ends[i]]
        held[own] = True
        common = np.array([np.count_nonzero(held[flat[ends[j] - sizes[j] : ends[j]]]) for j in rest], np.int64)
        held[own] = False
        for j in rest[100 * common >= percent * (sizes[i] + sizes[rest] - common)].tolist():
            if labels[j] != labels[i]:
                labels[labels == labels[j]] = labels[i]
                links.append((i, j))
    return links


def _set_key(shingles: np.ndarray) -> int:
    """Equal sets have equal keys."""
    total = mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))
    return int(mix(total).view(np.int64)[0])


def _sketches(texts: DataFrame, words: int, buckets: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            sets = list(column_shingles(batch["text"], words))
            columns = [
                batch["id"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([registers(s, buckets)[0].tobytes() if len(s) else None for s in sets], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["id", "n_shingles", "node", "registers"])

    return texts.mapInArrow(read, "id long, n_shingles long, node long, registers binary")


def _links(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between the sets of every (family, block), read again from one text each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches, "text"):
            sets = list(column_shingles(batch["text"], words))
            mine = [len(s) > 0 and _set_key(s) == node for s, node in zip(sets, batch["node"].to_pylist())]
            shingles = pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))
            columns = [batch["node"], batch["label"], batch["family"], batch["block"], shingles]
            yield pa.record_batch(columns, names=["node", "label", "family", "block", "shingles"]).filter(pa.array(mine, pa.bool_()))

    def match(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        table = table.take(first)
        sets = [s.values.to_numpy().view(np.uint64) for s in table["shingles"]]
        links = np.array(join_similar(sets, table["label"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})

    side = lookup(members.select(F.col("id").alias("_id"), "node", "label", "family", "block"))
    found = texts.join(side, F.col("id").eqNullSafe(F.col("_id"))).select("text", "node", "label", "family", "block")
    kind = "node long, label long, family long, block long, shingles array<long>"
    return found.mapInArrow(read, kind).groupBy("family", "block").applyInArrow(match, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block: int = BLOCK,
) -> DataFrame:
    """One row per input row: id, n_shingles and component_id, the smallest id that links lead to.

    Two documents link when their sets of ``words``-word shingles, A-Z in lower case, have a
    Jaccard similarity of ``percent`` % or more.  A text with fewer words has its word sequence as
    the one shingle.  Null, empty and blank texts have none, link with nothing and keep their own
    id.  Null ids are never the smallest; a group without any other stays null.  Repeated rows and
    equal texts are one set and link.  Very long texts are compared whole, in smaller blocks.  An
    empty table gives no rows.  Other columns are left out.
    """
    bands = band_count(percent)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = stored(_sketches(texts, words, 1 << (bands * ROWS - 1).bit_length()), "register-sketches")
    sets = rows.where("n_shingles > 0").groupBy("node", "n_shingles")
    sets = stored(sets.agg(F.min("id").alias("id"), F.count("*").alias("rows"), F.first("registers").alias("registers")), "register-sets")

    cuts = [F.xxhash64(F.lit(k), F.substring("registers", 2 * ROWS * k + 1, 2 * ROWS)) for k in range(bands)]
    banded = sets.select("node", F.explode(F.array(*cuts)).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    near = banded.join(stored(shared.select("band", "a"), "register-bands"), "band").select("a", F.col("node").alias("b"))
    families = stored(components(near).withColumnRenamed("component", "family"), "register-families")
    members = stored(sets.select("node", "n_shingles", "id").join(families, "node"), "register-members")
    size: Column = F.greatest(F.lit(1.0), F.col("n_shingles") / SET_SHINGLES)
    groups = linked_groups(members, lambda found: _links(found, texts, words, percent), block, size)

    named = sets.select("node", "id", "rows").join(groups, "node", "left").where("rows > 1 or component is not null")
    named = stored(named.select("node", "id", F.coalesce("component", "node").alias("component")), "register-groups")
    least = stored(named.groupBy("component").agg(F.min("id").alias("component_id")), "group-ids")
    known = stored(named.join(lookup(least), "component").select("node", "component_id"), "set-ids")
    return rows.join(lookup(known), "node", "left").select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, and the one that stays of each."""
    found = near_duplicates(documents(spark, folder), percent=85).withColumnRenamed("id", "doc_id")
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
